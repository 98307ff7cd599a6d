"""Detect licence statements with a positional inverted index of rare words.

The first pass computes the document frequency of each template word. Each template is then indexed
by its words with the highest inverse document frequency (IDF), along with their offsets. The second
pass looks up those words in each text. Each hit implies a start position for its template; where
hits from different words align, the template's key phrases are verified and the match is scored.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallymill.llm.columns import encode_utf8
from tallymill.llm.license_templates import TEMPLATES, Template
from tallymill.parallelism import repartition_small_input

# Lowercase A-Z and treat non-alphanumeric ASCII characters as word delimiters.
WORD_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
INDEXED_WORDS = 6
# Allow one position of slop (deviation from a word's expected offset) per this many template words.
WORDS_PER_SHIFT = 5
SCAN_SCHEMA = (
    "n_words long, "
    "matches array<struct<start: long, end: long, template: int, label: string, score: double>>"
)


class Match(NamedTuple):
    """A match of the word span ``[start, end)`` against the template at index ``template``."""

    start: int
    end: int
    template: int
    label: str
    score: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``n_words`` and template ``matches`` sorted by position.

    A match must contain all of its template's key phrases and at least ``min_coverage`` of its
    words, weighted by IDF. The score is coverage times template relevance. Every occurrence of a
    template consisting of one key phrase is found, regardless of the corpus. Matches may overlap.

    Null or empty text has no words and no matches. Ids may be null or duplicated. Empty input
    produces empty output.
    """
    texts = repartition_small_input(
        docs.select(
            F.col(id_column).alias("id"), encode_utf8(text_column).alias("text")
        )
    )
    vocabulary = frozenset(
        word for template in templates for word in split_words(template.text.encode())
    )
    index = TemplateIndex(templates, compute_idf(texts, vocabulary), min_coverage)
    schema = StructType.fromDDL(SCAN_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def scan(column: pa.Array) -> pa.Array:
        word_lists = (split_words(text.as_py()) for text in column)
        return pa.array(
            [(len(words), index.find(words)) for words in word_lists], arrow_type
        )

    return texts.withColumn("scan", scan("text")).select(
        F.col("id").alias(id_column), "scan.*"
    )


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words, lowercasing A-Z. Non-ASCII characters count as letters."""
    return text.translate(WORD_TRANSLATION_TABLE).split()


def compute_idf(texts: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, float]:
    """Compute the smoothed IDF of each word in ``vocabulary`` over the ``text`` column."""

    def count_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The empty byte string is a sentinel key for the total document count.
        counts = Counter({b"": 0})
        for batch in batches:
            counts[b""] += len(batch)
            for text in batch["text"]:
                counts.update(vocabulary.intersection(split_words(text.as_py())))
        yield pa.record_batch([list(counts), list(counts.values())], ["word", "n"])

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "word binary, n long"
    )
    doc_freqs = Counter(
        {
            bytes(word): n
            for word, n in partial_counts.groupBy("word").sum("n").collect()
        }
    )
    return {
        word: 1 + math.log((1 + doc_freqs[b""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }


class TemplateIndex:
    """An inverted index from each template's rarest words to (template id, offset) postings."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[bytes, float],
        min_coverage: float,
    ) -> None:
        self._templates = templates
        self._idf = idf
        self._min_coverage = min_coverage
        self._words = [split_words(template.text.encode()) for template in templates]
        self._key_phrases = [_key_phrases(template.text) for template in templates]
        self._postings: dict[bytes, list[tuple[int, int]]] = {}
        for template_id, words in enumerate(self._words):
            words_by_idf = sorted(enumerate(words), key=lambda item: -idf[item[1]])
            for offset, word in words_by_idf[:INDEXED_WORDS]:
                self._postings.setdefault(word, []).append((template_id, offset))
        self._indexed = frozenset(self._postings)
        # Exact-match templates require hits on all their indexed words; others require two.
        self._needed = [
            min(len(words), INDEXED_WORDS if phrases == [(0, words)] else 2)
            for words, phrases in zip(self._words, self._key_phrases)
        ]

    def find(self, words: list[bytes]) -> list[Match]:
        """Return all template matches in ``words``, sorted by position."""
        hit_words = self._indexed.intersection(words)
        n_hits = Counter(
            template_id for word in hit_words for template_id, _ in self._postings[word]
        )
        candidates = {
            template_id
            for template_id, n in n_hits.items()
            if n >= self._needed[template_id]
        }
        if not candidates:
            return []
        hits = defaultdict(list)
        for position, word in enumerate(words):
            if word in hit_words:
                for template_id, offset in self._postings[word]:
                    hits[template_id].append((position - offset, offset))
        matches = {
            self._verified(words, template_id, start)
            for template_id in candidates
            for start in self._agreed_starts(template_id, sorted(hits[template_id]))
        }
        return sorted(matches - {None})

    def _agreed_starts(
        self, template_id: int, hits: list[tuple[int, int]]
    ) -> Iterator[int]:
        """Yield candidate start positions supported by enough distinct template words."""
        starts = [start for start, _ in hits]
        slop = self._shift(template_id)
        for start in set(starts):
            nearby_hits = hits[
                bisect_left(starts, start - slop) : bisect_right(starts, start + slop)
            ]
            if len({offset for _, offset in nearby_hits}) >= self._needed[template_id]:
                yield start

    def _verified(
        self, words: list[bytes], template_id: int, start: int
    ) -> Match | None:
        template_words = self._words[template_id]
        slop = self._shift(template_id)

        def find_shift(phrase: list[bytes], position: int) -> int | None:
            """Return the shift from ``position`` to the nearest ``phrase`` within the slop."""
            shifts = sorted(range(max(-slop, -position), slop + 1), key=abs)
            end = position + len(phrase)
            return next(
                (
                    shift
                    for shift in shifts
                    if words[position + shift : end + shift] == phrase
                ),
                None,
            )

        phrase_shifts = [
            find_shift(phrase, start + offset)
            for offset, phrase in self._key_phrases[template_id]
        ]
        if None in phrase_shifts:
            return None
        start += phrase_shifts[0]
        matched_words = [
            word
            for i, word in enumerate(template_words, start)
            if find_shift([word], i) is not None
        ]
        coverage = sum(map(self._idf.get, matched_words)) / sum(
            map(self._idf.get, template_words)
        )
        if coverage < self._min_coverage:
            return None
        label, _, relevance = self._templates[template_id]
        end = min(start + len(template_words), len(words))
        return Match(max(start, 0), end, template_id, label, coverage * relevance)

    def _shift(self, template_id: int) -> int:
        return len(self._words[template_id]) // WORDS_PER_SHIFT


def _key_phrases(text: str) -> list[tuple[int, list[bytes]]]:
    """Extract a template's key phrases as (word offset, words) pairs."""
    bracketed = [(match.start(), match[1]) for match in re.finditer(r"\[(.*?)\]", text)]
    return [
        (len(split_words(text[:start].encode())), split_words(phrase.encode()))
        for start, phrase in bracketed or [(0, text)]
    ]
