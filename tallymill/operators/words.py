"""Word statistics over tables with a ``line`` column.

Word counts are partially aggregated within each task before the shuffle, so very frequent words
do not cause data skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.words import (
    Tokenizer,
    contracted_words,
    has_letters,
    has_ambiguous_characters,
    letter_words,
    word_spans,
)
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.sketches import (
    distinct_sketch,
    estimate_union,
    frequent_values,
)
from tallymill.parallelism import repartition_small_input


def explode_words(
    lines_df: DataFrame, tokenizer: Tokenizer, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode lines into one row per ``word`` occurrence, retaining ``keep_cols``."""
    words = F.explode(tokenizer("line")).alias("word")
    return repartition_small_input(lines_df.select(*keep_cols, "line")).select(
        *keep_cols, words
    )


def count_words(
    lines_df: DataFrame, tokenizer: Tokenizer, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each ``word`` per group. Supports streaming input."""
    words_df = explode_words(lines_df, tokenizer, group_by)
    return words_df.groupBy(*group_by, "word").agg(F.count("*").alias("n"))


def vocabulary_size(counts_df: DataFrame) -> DataFrame:
    """Summarise word counts in one row: total words, distinct words and words that occur once."""
    return counts_df.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_words"),
        F.count("*").alias("n_unique_words"),
        F.count_if(F.col("n") == 1).alias("n_single_words"),
    )


def top_words_per_group(lines_df: DataFrame, group_col: str, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words per group, with their relative frequency in the group.

    Null keys form their own group. The top-k ranking and the group totals reuse the same shuffle
    of word counts, so the input is scanned once.
    """
    counts_df = count_words(lines_df, letter_words, [group_col])
    top_words_df = top_k_per_group(
        counts_df, [group_col], [F.desc("n"), F.asc("word")], k
    )
    totals_df = counts_df.groupBy(F.col(group_col).alias("_group")).agg(
        F.sum("n").alias("n_words")
    )
    return top_words_df.join(
        totals_df, F.col(group_col).eqNullSafe(F.col("_group"))
    ).select(
        group_col,
        "place",
        "word",
        "n",
        (F.col("n") / F.col("n_words")).alias("word_share"),
    )


def compare_tokenizers(lines_df: DataFrame) -> DataFrame:
    """Return words whose counts differ between removing apostrophes and splitting on them.

    The input is scanned once to extract spans whose boundaries both tokenizers share. Each
    tokenizer then only needs to process the distinct spans.
    """
    spans_df = count_words(lines_df, word_spans).withColumnRenamed("word", "span")
    n, zero = F.col("n"), F.lit(0).cast("bigint")
    word_counts = F.when(
        has_ambiguous_characters("span"),
        F.concat(
            F.transform(
                contracted_words("span"), lambda word: _word_count_struct(word, n, zero)
            ),
            F.transform(
                letter_words("span"), lambda word: _word_count_struct(word, zero, n)
            ),
        ),
    ).otherwise(F.array(_word_count_struct(F.lower("span"), n, n)))
    return (
        spans_df.select(F.inline(word_counts))
        .groupBy("word")
        .agg(
            F.sum("n_deleting").alias("n_deleting"),
            F.sum("n_splitting").alias("n_splitting"),
        )
        .withColumn("difference", F.col("n_deleting") - F.col("n_splitting"))
        .filter(F.col("difference") != 0)
    )


def _word_count_struct(word: Column, n_deleting: Column, n_splitting: Column) -> Column:
    return F.struct(
        word.alias("word"),
        n_deleting.alias("n_deleting"),
        n_splitting.alias("n_splitting"),
    )


def profile_files(lines_df: DataFrame) -> DataFrame:
    """Return each file's first line, line and word counts, vocabulary size and most frequent word.

    Lines are grouped by ``file_name`` and ordered by ``position``.
    """
    line_stats_df = lines_df.groupBy("file_name").agg(
        F.min_by("line", "position").alias("first_line"),
        F.count("*").alias("n_lines"),
        F.count_if(~has_letters("line")).alias("n_wordless_lines"),
    )
    word_stats_df = (
        count_words(lines_df, letter_words, ["file_name"])
        .groupBy("file_name")
        .agg(
            F.sum("n").alias("n_words"),
            F.count("*").alias("n_unique_words"),
            F.min(F.struct(-F.col("n"), "word"))["word"].alias("top_word"),
        )
    )
    return line_stats_df.join(word_stats_df, "file_name", "left").fillna(
        0, ["n_words", "n_unique_words"]
    )


def estimate_vocabularies(lines_df: DataFrame) -> DataFrame:
    """Compute exact word totals and approximate vocabulary sizes, per file and overall.

    Only one sketch per file and task is shuffled. The overall row merges the per-file sketches
    and has a null ``file_name``.
    """
    file_sketches_df = (
        repartition_small_input(lines_df.select("file_name", "line"))
        .select("file_name", F.explode_outer(letter_words("line")).alias("word"))
        .groupBy("file_name")
        .agg(F.count("word").alias("n_words"), distinct_sketch("word").alias("sketch"))
    )
    overall_df = file_sketches_df.agg(
        F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words"),
        estimate_union("sketch").alias("n_unique_words"),
    )
    per_file_df = file_sketches_df.select(
        "file_name", "n_words", F.hll_sketch_estimate("sketch").alias("n_unique_words")
    )
    return per_file_df.unionByName(overall_df, allowMissingColumns=True)


def estimate_frequent_words(lines_df: DataFrame, one_in: int = 1000) -> DataFrame:
    """Estimate which words make up at least ``1 / one_in`` of all words, in bounded memory."""
    return frequent_values(explode_words(lines_df, letter_words), "word", one_in)
