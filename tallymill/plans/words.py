"""Word counts and text statistics over ``text_lines`` and ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.words import letter_words
from tallymill.jobs import word_count
from tallymill.operators import words
from tallymill.sources.tables import load_table, table_path
from tallymill.sources.text import read_ordered_lines
from tallymill.workspace import new_workspace_path

LETTER_WORDS_SQL = """
    SELECT file_name, lower(unnest(regexp_extract_all(line, '[A-Za-z]+'))) AS word FROM text_lines
"""
# DuckDB lowercases the dotted capital I to a plain i, so add the combining dot explicitly.
CONTRACTED_WORDS_SQL = """
    SELECT unnest(regexp_extract_all(
        replace(lower(replace(line, chr(304), 'i' || chr(775))), '''', ''), '[a-z]+')) AS word
    FROM text_lines
"""
RAW_TOKEN_SQL = """
    unnest(CASE WHEN regexp_full_match(line, ' +') THEN []
                ELSE string_split(rtrim(line, ' '), ' ') END)
"""


def word_count_sorted_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with apostrophes stripped, write the counts as sorted text, and read it back."""
    output_path = new_workspace_path(spark, "sorted-word-counts")
    word_count.run_sorted(spark, table_path(data_dir, "text_lines"), output_path)
    return word_count.read_sorted(spark, output_path)


SORTED_WORD_COUNTS_SQL = f"""
    SELECT word, count(*) AS n, word || chr(9) || count(*) AS output_line,
           row_number() OVER (ORDER BY word) AS place
    FROM ({CONTRACTED_WORDS_SQL}) GROUP BY word
"""


def word_count_delimited_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words with apostrophes as separators, write ``word;count`` text, and read it back."""
    output_path = new_workspace_path(spark, "delimited-word-counts")
    word_count.run_delimited(spark, table_path(data_dir, "text_lines"), output_path)
    return word_count.read_delimited(spark, output_path)


DELIMITED_WORD_COUNTS_SQL = f"""
    SELECT word, count(*) AS n, word || ';' || count(*) AS output_line
    FROM ({LETTER_WORDS_SQL}) GROUP BY word
"""


def word_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose sorted and delimited job counts differ, with the difference."""
    return words.compare_tokenizers(load_table(spark, data_dir, "text_lines"))


WORD_COUNT_DIFFERENCES_SQL = f"""
    SELECT word, coalesce(d.n, 0) AS n_deleting, coalesce(s.n, 0) AS n_splitting,
           n_deleting - n_splitting AS difference
    FROM (SELECT word, count(*) AS n FROM ({CONTRACTED_WORDS_SQL}) GROUP BY word) d
    FULL JOIN (SELECT word, count(*) AS n FROM ({LETTER_WORDS_SQL}) GROUP BY word) s USING (word)
    WHERE d.n IS DISTINCT FROM s.n
"""


def unique_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total words, distinct words and words that occur only once."""
    lines = load_table(spark, data_dir, "text_lines")
    return words.vocabulary_size(words.count_words(lines, letter_words))


VOCABULARY_SIZE_SQL = f"""
    SELECT coalesce(sum(n), 0)::BIGINT AS n_words, count(*) AS n_unique_words,
           count(*) FILTER (n = 1) AS n_single_words
    FROM (SELECT count(*) AS n FROM ({LETTER_WORDS_SQL}) GROUP BY word)
"""


def text_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's first line, line and word counts, and most frequent word."""
    return words.profile_files(
        read_ordered_lines(spark, table_path(data_dir, "text_lines"))
    )


FILE_PROFILES_SQL = f"""
    WITH by_line AS (
        SELECT file_name, arg_min(line, line_no) AS first_line, count(*) AS n_lines,
               count(*) FILTER (NOT regexp_matches(line, '[A-Za-z]')) AS n_wordless_lines
        FROM text_lines GROUP BY file_name
    ), by_word AS (
        SELECT file_name, sum(n) AS n_words, count(*) AS n_unique_words,
               first(word ORDER BY n DESC, word) AS top_word
        FROM (SELECT file_name, word, count(*) AS n FROM ({LETTER_WORDS_SQL}) GROUP BY ALL)
        GROUP BY file_name
    )
    SELECT by_line.*, coalesce(n_words, 0)::BIGINT AS n_words,
           coalesce(n_unique_words, 0) AS n_unique_words, top_word
    FROM by_line LEFT JOIN by_word USING (file_name)
"""


def top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per document language, with their relative frequency."""
    documents = load_table(spark, data_dir, "documents").withColumnRenamed(
        "text", "line"
    )
    return words.top_words_per_group(documents, "lang")


TOP_WORDS_PER_LANGUAGE_SQL = """
    SELECT lang, (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word))::INT AS place,
           word, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY lang) AS word_share
    FROM (SELECT lang, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS word FROM documents)
    GROUP BY lang, word QUALIFY place <= 10
"""


def unique_word_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts per file and overall; the overall row has a null file name."""
    return words.estimate_vocabularies(load_table(spark, data_dir, "text_lines"))


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the text, using fixed memory."""
    return words.estimate_frequent_words(load_table(spark, data_dir, "text_lines"))
