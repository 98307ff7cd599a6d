"""Test validated PII spans against reference regexes, and the extra spans the classifier detects.

All names, addresses, numbers and keys here are synthetic.
"""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from tallymill.llm import queries
from tallymill.llm.label_model import ABSTAIN, NO, YES, LabelModel
from tallymill.llm.pii import PersonalDataModel
from tallymill.sources.tables import load_table
from tests.comparison import assert_same_rows
from tests.llm.brute_force import checked_spans

CHECKED_PII_TYPES = ("email", "ip", "card", "phone")
MASKING_CASES = {
    None: None,
    "": "",
    "😀é \x01 write to a.b@example.org.": "😀é \x01 write to <EMAIL>.",
    "from 192.0.2.1, not 192.0.2.256": "from <IP>, not 192.0.2.256",
    "4111 1111 1111 1111 but not 4111111111111112": "<CARD> but not 4111111111111112",
    "+1 (212) 555-0142 or (212) 555-0143": "<PHONE> or <LOCAL_PHONE>",
    "+1 (212) 555-0142 4111111111111111": "+1 <LOCAL_PHONE> <ACCOUNT_NUMBER>",
    "me@192.0.2.1.example.org!": "<EMAIL>!",
    "SSN: 219-09-9999": "SSN: <SSN>",
    "pay GB82 WEST 1234 5698 7654 32 now": "pay <IBAN> now",
    "she was born on 4 May 1970": "she was born on <BIRTH_DATE>",
    "he lives at 12 Example Street": "he lives at <ADDRESS>",
    'token = "0123abcd0123abcd0123abcd"': 'token = "<SECRET>"',
    "ask someone [at] example [dot] org": "ask <SPELLED_EMAIL>",
    "we met Jane Doe and Dr. Xyla Qwerty": "we met <NAME> and Dr. <NAME>",
}
NON_PII_TEXTS = [
    "Released under the General Public License by Example University",
    "The fair opens on 4 May 1970 in New Exampleton",
    "invoice 123 456 7890",
    "commit: 0123abcd0123abcd0123abcd",
    "part GB00WEST12345698765432",
    "000-00-0000",
]


def listed(spans):
    return ",".join(f"{pii_type}:{start}:{end}" for pii_type, start, end in spans)


def test_label_model_identifies_unreliable_labeler_from_agreement():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.3
    is_correct = rng.random((20_000, 5)) < [0.95, 0.9, 0.9, 0.8, 0.5]
    votes = np.where(is_correct == true_labels[:, None], YES, NO)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(
        *np.unique(votes, axis=0, return_counts=True), prevalence=0.5
    )
    weights = model.evidence()[:, YES]
    assert weights[0] > weights[1] > weights[3] > 1 and abs(weights[4]) < 0.3
    assert model.prevalence == pytest.approx(0.3, abs=0.05)
    majority_vote = (votes == YES).sum(axis=1) > (votes == NO).sum(axis=1)
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > (
        majority_vote == true_labels
    ).mean()


def test_masks_pii_and_preserves_non_pii_text(table):
    expected = {**MASKING_CASES, **dict(zip(NON_PII_TEXTS, NON_PII_TEXTS))}
    docs_df = table([(None, text) for text in expected] * 2)
    masked_df = docs_df.select("text", PersonalDataModel.fit(docs_df).masked())
    assert_same_rows(masked_df, list(expected.items()) * 2)


def test_validated_spans_match_reference_regexes_on_edge_cases_and_long_texts(table):
    rng = random.Random(0)
    fragments = [
        *"a_%@@...--++ ()019é😀\n",
        "255",
        "256",
        "00",
        "b.c",
        "1.2.",
        "4111111111111111",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0000000255.1.1.1", "a@b.c " * 3000]
    expected = dict(enumerate(map(checked_spans, texts)))
    long_texts = [
        "7 " * 100_000,
        "1" * 200_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 100_000,
    ]
    expected |= dict(enumerate([[], [], [], [("email", 0, 200_003)]], len(texts)))
    assert {pii_type for spans in expected.values() for pii_type, *_ in spans} == set(
        CHECKED_PII_TYPES
    )

    model = PersonalDataModel.fit(table([]))
    actual = (
        table(enumerate(texts + long_texts)).select("doc_id", model.spans()).collect()
    )
    assert {
        doc_id: [span[:3] for span in spans if span.kind in CHECKED_PII_TYPES]
        for doc_id, spans in actual
    } == expected


def test_pii_query_matches_reference_on_sample_documents(spark, typical_dir):
    texts = dict(
        load_table(spark, typical_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.personal_data_spans(spark, typical_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        validated_spans = checked_spans(texts[doc_id])
        assert counts == [
            sum(span[0] == pii_type for span in validated_spans)
            for pii_type in CHECKED_PII_TYPES
        ]
        assert digest == sha256(listed(validated_spans).encode()).hexdigest()
        assert spans.startswith(listed(validated_spans))
        extra_types = [
            span.split(":")[0]
            for span in spans.split(",")[len(validated_spans) :]
            if span
        ]
        card_matches = [
            match
            for match in re.finditer(r"\b4\d{15}\b", texts[doc_id])
            if checked_spans(match[0])
        ]
        fallback_types = [
            "account_number"
            for match in card_matches
            if ("card", *match.span()) not in validated_spans
        ]
        assert extra_types == fallback_types + ["secret"] * texts[doc_id].lower().count(
            'token = "'
        )
