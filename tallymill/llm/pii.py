"""Detect and mask personal data (PII) with weak supervision, using only DataFrame operations.

High-recall patterns extract candidate spans, and regex, gazetteer and context labelers vote on
each. Spark counts the distinct vote patterns across the corpus; their cardinality is bounded by the
labelers, not the data size. From these counts, expectation-maximisation estimates each labeler's
reliability and produces soft labels to train a logistic span classifier. The classifier runs as a
column expression, so text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import index_range, let, exclusive_scan, text_or_empty
from tallymill.llm.label_model import ABSTAIN, NO, YES, LabelModel
from tallymill.llm.logistic import fit_logistic
from tallymill.llm.pii_labelers import (
    CONTEXT_CHARACTERS,
    PII_KINDS,
    PiiKind,
    extract_shape_features,
    apply_labelers,
)
from tallymill.parallelism import repartition_small_input

# The control character that delimits matches, and its replacement if the text already contains it.
FENCE, STAND_IN = "\x01", "\x02"
# Each signal is one of ABSTAIN, NO or YES.
N_VALUES = 3
# Prior probability that a candidate is PII. Below 0.5, so tied votes are classified as negative.
PREVALENCE = 0.4
PENALTY = 1.0


@dataclass(frozen=True)
class SpanClassifier:
    """Classifier for one PII kind: a log-odds weight per signal value, plus an ``intercept``."""

    labelers: LabelModel
    weights: np.ndarray
    intercept: float


@dataclass(frozen=True)
class PersonalDataModel:
    """The PII ``kinds`` to detect and their classifiers, keyed by kind name."""

    kinds: Sequence[PiiKind]
    classifiers: Mapping[str, SpanClassifier]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        kinds: Sequence[PiiKind] = PII_KINDS,
        text_column: str = "text",
    ) -> PersonalDataModel:
        """Fit on all candidates in the full text of every row, including duplicate rows.

        A kind with no candidates, for example on empty input, falls back to its priors.
        """
        # With plain ``inline``, Spark would scan each text again to filter out empty arrays.
        candidates = repartition_small_input(docs.select(text_column)).select(
            F.inline_outer(_extract_candidates(text_or_empty(text_column), kinds))
        )
        counts = candidates.groupBy("kind", "signals").count().collect()
        n_labelers = len(_get_labeler_names())
        n_shape_features = len(extract_shape_features(F.col("candidate")))
        classifiers = {}
        for kind in kinds:
            signal_counts = sorted(
                [*signals, n] for name, signals, n in counts if name == kind.name
            )
            matrix = np.array(signal_counts, np.int64).reshape(
                -1, n_labelers + n_shape_features + 1
            )
            classifiers[kind.name] = _fit_span_classifier(
                matrix[:, :-1], matrix[:, -1], n_labelers
            )
        return cls(kinds, classifiers)

    def spans(self, text_column: str = "text") -> Column:
        """Return the PII spans in a text, sorted by kind (in ``kinds`` order), then by position.

        Each span has a ``kind``, code point offsets ``start`` and ``end`` (exclusive), UTF-8
        offsets ``first_byte`` and ``end_byte``, and the classifier's ``probability``. Spans of a
        ``certain`` kind must pass their format check; others need a probability of at least 0.5.
        Spans of different kinds may overlap, but a classifier-detected span is dropped if it is
        nested in a span of a ``certain`` kind. A null or empty text has no spans.
        """
        rule_based_kinds = [kind.name for kind in self.kinds if kind.certain]
        format_vote_index = _get_labeler_names().index("regex_format")
        models = [self.classifiers[kind.name] for kind in self.kinds]
        weight_matrix = _matrix_literal(
            [[*model.weights.ravel(), model.intercept] for model in models]
        )

        def score_candidate(candidate: Column) -> Column:
            signals = candidate["signals"]
            weights = weight_matrix[candidate["number"]]
            terms = F.transform(signals, lambda value, i: weights[i * N_VALUES + value])
            log_odds = F.aggregate(
                terms, F.element_at(weights, -1), lambda acc, x: acc + x
            )
            return candidate.withField("probability", 1 / (1 + F.exp(-log_odds)))

        def is_pii(span: Column) -> Column:
            passes_check = span["signals"][format_vote_index] == YES
            rule_result = F.when(span["kind"].isin(rule_based_kinds), passes_check)
            return rule_result.otherwise(span["probability"] >= 0.5)

        def drop_nested_spans(spans: Column) -> Column:
            ends = F.transform(
                spans, lambda span: F.when(span.kind.isin(rule_based_kinds), span.end)
            )
            return let(
                exclusive_scan(ends, F.greatest),
                lambda max_ends: F.filter(
                    spans,
                    lambda span, i: span.kind.isin(rule_based_kinds)
                    | (span.end > max_ends[i]),
                ),
            )

        candidates = _extract_candidates(text_or_empty(text_column), self.kinds)
        pii_spans = F.filter(F.transform(candidates, score_candidate), is_pii)
        keyed_by_start = F.transform(
            pii_spans, lambda span: F.struct(span.start, span.alias("span"))
        )
        sorted_spans = F.sort_array(
            let(F.sort_array(keyed_by_start)["span"], drop_nested_spans)
        )
        return F.transform(
            sorted_spans, lambda span: span.dropFields("number", "signals")
        )

    def masked(self, text_column: str = "text") -> Column:
        """Replace each PII span with a mask for its kind, such as ``<EMAIL>``. Nulls are preserved.

        Overlapping spans are merged into one mask, using the kind of the span that starts first.
        """

        def to_sortable_mask(span: Column) -> Column:
            return F.struct(
                span["first_byte"].alias("start"),
                (-span["end_byte"]).alias("longest_first"),
                span["end_byte"].alias("end"),
                F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")).alias("mask"),
            )

        def rebuild_text(text_bytes: Column, spans: Column, max_ends: Column) -> Column:
            def build_segment(span: Column, i: Column) -> Column:
                gap = F.substring(
                    text_bytes, max_ends[i] + 1, span["start"] - max_ends[i]
                ).cast("string")
                return F.when(span["start"] >= max_ends[i], F.concat(gap, span["mask"]))

            tail = F.substr(
                text_bytes, F.coalesce(F.array_max(spans["end"]), F.lit(0)) + 1
            )
            return F.concat(
                F.array_join(F.transform(spans, build_segment), ""), tail.cast("string")
            )

        def apply_masks(spans: Column) -> Column:
            max_ends = exclusive_scan(spans["end"], F.greatest)
            text_bytes = F.col(text_column).cast("binary")
            return let(
                max_ends,
                lambda ends: let(
                    text_bytes, lambda text: rebuild_text(text, spans, ends)
                ),
            )

        return let(
            F.sort_array(F.transform(self.spans(text_column), to_sortable_mask)),
            apply_masks,
        )


def _get_labeler_names() -> list[str]:
    return list(apply_labelers(F.col("candidate"), kinds=()))


def _fit_span_classifier(
    signals: np.ndarray, counts: np.ndarray, n_labelers: int
) -> SpanClassifier:
    """Fit a logistic regression with a label model prior, which dominates where data is sparse."""
    votes = signals[:, :n_labelers]
    label_model = LabelModel.fit(votes, counts, PREVALENCE)
    prior = np.zeros((signals.shape[1], N_VALUES))
    prior[:n_labelers] = label_model.evidence()
    prior[0] += label_model.prior_odds()
    feature_indices = list(signals + N_VALUES * np.arange(signals.shape[1]))
    positives = counts * label_model.posterior(votes)
    weights, intercept = fit_logistic(
        feature_indices, counts, positives, np.ones(prior.size), PENALTY, prior.ravel()
    )
    return SpanClassifier(label_model, weights.reshape(prior.shape), intercept)


def _extract_candidates(text: Column, kinds: Sequence[PiiKind]) -> Column:
    """Extract candidate spans with offsets and ``signals`` (labeler votes, then shape features)."""

    def encode_signal(vote: Column) -> Column:
        return F.coalesce(vote.cast("int") + NO, F.lit(ABSTAIN))

    def with_signals(candidate: Column) -> Column:
        signals = [
            *apply_labelers(candidate, kinds).values(),
            *extract_shape_features(candidate).values(),
        ]
        enriched = candidate.withField("signals", F.array(*map(encode_signal, signals)))
        return enriched.dropFields("value", "before", "after")

    sanitised = F.replace(text, F.lit(FENCE), F.lit(STAND_IN))
    splits = let(sanitised, lambda clean_text: _split_at_matches(clean_text, kinds))
    return F.transform(F.flatten(F.transform(splits, _locate_matches)), with_signals)


def _split_at_matches(text: Column, kinds: Sequence[PiiKind]) -> Column:
    """Split the text into ``pieces`` (gap, match, gap, ..., match, gap) for each matching kind."""

    def split_for_kind(kind: PiiKind) -> Column:
        delimited = F.regexp_replace(text, kind.pattern, f"{FENCE}$0{FENCE}")
        return F.struct(
            F.lit(kinds.index(kind)).alias("number"),
            F.lit(kind.name).alias("kind"),
            F.split(delimited, FENCE).alias("pieces"),
        )

    get_hint = attrgetter("hint")
    splits_by_hint = [
        F.when(text.rlike(pattern), F.array(*map(split_for_kind, group))).otherwise(
            F.array()
        )
        for pattern, group in groupby(sorted(kinds, key=get_hint), get_hint)
    ]
    return F.filter(
        F.concat(*splits_by_hint), lambda split: F.size(split["pieces"]) > 1
    )


def _locate_matches(cut: Column) -> Column:
    """Return the matches in a split text with their offsets and surrounding context."""
    pieces = cut["pieces"]

    def compute_offsets(length_fn: Callable[[Column], Column]) -> Column:
        return exclusive_scan(
            F.transform(pieces, lambda piece: length_fn(piece)), lambda a, b: a + b
        )

    def build_match(i: Column, char_offsets: Column, byte_offsets: Column) -> Column:
        return F.struct(
            cut["number"].alias("number"),
            cut["kind"].alias("kind"),
            char_offsets[i].alias("start"),
            char_offsets[i + 1].alias("end"),
            byte_offsets[i].alias("first_byte"),
            byte_offsets[i + 1].alias("end_byte"),
            pieces[i].alias("value"),
            F.right(pieces[i - 1], F.lit(CONTEXT_CHARACTERS)).alias("before"),
            F.left(pieces[i + 1], F.lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    match_indices = index_range(F.lit(1), F.size(pieces), 2)
    return let(
        F.array(compute_offsets(F.length), compute_offsets(F.octet_length)),
        lambda offsets: F.transform(
            match_indices, lambda i: build_match(i, offsets[0], offsets[1])
        ),
    )


def _matrix_literal(rows: Sequence[Sequence[float]]) -> Column:
    """Build a matrix literal from one SQL expression to avoid a JVM call per element."""
    arrays = (", ".join(f"{float(number)!r}D" for number in row) for row in rows)
    return F.expr(f"array({', '.join(f'array({numbers})' for numbers in arrays)})")
