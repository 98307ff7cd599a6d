"""Tests that cached tokenization matches the reference tokenizer and that packing is lossless."""

import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import queries, tokens
from tallymill.llm.packing import assemble_sequences, pack_documents
from tallymill.sources.tables import load_table

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1f\x85\xa0\u2003\u3000\ufeffaZ7é'.ж語😀",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def load_reference_tokenizer(path):
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def validate_and_sort_chunks(chunks, sequence_length):
    """Return chunks sorted by position, asserting they are contiguous and fit their sequences."""
    chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    position = 0
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(position, sequence_length)
        assert 0 < chunk.length <= sequence_length - chunk.offset
        position += chunk.length
    return chunks


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    ref_encode = load_reference_tokenizer(tokenizer_dir / name)
    encoder = tokens.Encoder((tokenizer_dir / name).read_text("utf-8"))

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
            max_size=4,
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
            map(ref_encode, texts)
        )

    assert_matches_reference()


@pytest.mark.usefixtures("as_if_large")
def test_packing_round_trips_edge_case_rows(table, prose, tokenizer_dir):
    path = tokenizer_dir / "byte_bpe_50k.json"
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, prose(3000)),
        *[(4, "twice 😀")] * 2,
    ]
    rows += [(10 + n, prose(n)) for n in range(40)]
    packed = pack_documents(table(rows), str(path), end_id=50256, sequence_length=100)
    documents, token_bytes = [], b""
    for chunk in validate_and_sort_chunks(packed.collect(), 100):
        if chunk.start == 0:
            documents.append([chunk.doc_id, chunk.doc_tokens])
        assert chunk.start == len(documents[-1]) - 2
        documents[-1] += np.frombuffer(chunk.token_ids, "<u4").tolist()
        token_bytes += chunk.token_ids
    ref_encode = load_reference_tokenizer(path)
    expected = [
        (doc_id, len(ref_encode(text)) + 1, *ref_encode(text), 50256)
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, documents)) == Counter(expected)

    sequences = assemble_sequences(packed, 7, 100).orderBy("sequence_id").collect()
    assert (
        b"".join(row.token_ids[: 4 * row.n_tokens] for row in sequences) == token_bytes
    )


@pytest.mark.parametrize(("n_tokens", "ids"), [(4, [1] * 4), (5, [1] * 5 + [9] * 3)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    table, tokenizer_dir, n_tokens, ids
):
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    chunks = pack_documents(
        table([(n, "") for n in range(n_tokens)]), path, 1, sequence_length=8
    )
    [sequence] = assemble_sequences(chunks, pad_id=9, sequence_length=8).collect()
    assert np.frombuffer(sequence.token_ids, "<u4").tolist() == ids
    assert [chunk.offset for chunk in sequence.boundaries] == list(range(n_tokens))


def test_packed_pieces_on_sample_documents(spark, small_dir, tokenizer_dir):
    ref_encode = load_reference_tokenizer(tokenizer_dir / "byte_bpe_50k.json")
    rows = load_table(spark, small_dir, "documents").collect()
    ids_by_doc = {
        row.doc_id: np.array([*ref_encode(row.text), 1], "<u4") for row in rows
    }
    token_counts = Counter()
    for chunk in validate_and_sort_chunks(
        queries.packed_pieces(spark, small_dir).collect(), 2048
    ):
        assert (chunk.start, chunk.doc_tokens) == (
            token_counts[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start :][: chunk.length]
        )
        token_counts[chunk.doc_id] += chunk.length
    assert token_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
