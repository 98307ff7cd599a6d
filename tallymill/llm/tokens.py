"""Batch tokenization with a cache, so that each distinct word is tokenized once per task.

A byte-level BPE tokenizer with the usual split pattern always starts a new token at a space or line
break before a visible character, after such a line break, and where punctuation follows a letter.
Splitting at these positions preserves the token ids and turns a corpus into a stream of words with
a high cache hit rate. Any other tokenizer receives whole texts.
"""

from __future__ import annotations

import string
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

ID_BYTES = 4
TOKEN_IDS_TYPE = pa.list_(pa.uint32())
CACHE_BYTES = 32 << 20
WORDS_PER_BATCH = 2048

# Byte lookup tables. The first marks UTF-8 lead bytes that never start a whitespace character.
IS_VISIBLE_LEAD_BYTE = np.isin(
    range(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
IS_LETTER = np.isin(range(256), list(string.ascii_letters.encode()))
IS_PUNCTUATION = np.isin(range(256), list(string.punctuation.encode()))


class Encoder:
    """A ``tokenizers`` tokenizer loaded from its JSON definition, with a bounded cache.

    Special token strings in the input are encoded as plain text. Truncation and padding are disabled.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._splits_at_spaces = _splits_at_spaces(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        texts = texts.cast(pa.large_string())
        _, offsets_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        content = np.frombuffer(data_buffer, np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._splits_at_spaces:
            is_boundary[_find_token_boundaries(content)] = True
        # Ignore a boundary at a text's last byte, since the lookahead byte belongs to the next text.
        is_boundary[text_offsets - text_offsets[0] - 1] = False
        is_boundary[text_offsets - text_offsets[0]] = True
        word_offsets = np.flatnonzero(is_boundary) + text_offsets[0]
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), data_buffer
        )
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.values.to_numpy(), id_offsets.astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        # Building the hash table on the batch and probing with the cache is cheaper than the reverse.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[cache_hits]] = cache_hits
        is_miss = cache_indices < 0
        cache_indices[is_miss] = len(self._words) + np.arange(is_miss.sum())
        new_words = words.filter(is_miss)
        encoded = new_words.cast("large_binary").to_numpy(zero_copy_only=False)
        decoded = (word.decode(errors="replace") for word in encoded)
        id_batches = [
            self._tokenize(list(batch)) for batch in batched(decoded, WORDS_PER_BATCH)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *id_batches])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], TOKEN_IDS_TYPE
        )


def _find_token_boundaries(content: np.ndarray) -> np.ndarray:
    """Return the positions where a token always starts, regardless of the wider context."""
    candidates = np.flatnonzero(content[1:-1] < ord("A")) + 1
    prev_byte = content[candidates - 1]
    current_byte = content[candidates]
    next_byte = content[candidates + 1]
    is_newline = (current_byte == ord("\n")) & IS_VISIBLE_LEAD_BYTE[next_byte]
    is_space = (current_byte == ord(" ")) & IS_VISIBLE_LEAD_BYTE[next_byte]
    ends_word = IS_PUNCTUATION[current_byte] & IS_LETTER[prev_byte]
    return np.concatenate(
        [candidates[is_newline | is_space | ends_word], candidates[is_newline] + 1]
    )


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(tokenizer.model, models.BPE)
        and not tokenizer.model.dropout
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
