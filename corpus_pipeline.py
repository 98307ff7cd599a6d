"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py DATA OUTPUT

Each stage takes the session, the previous stage's output and the data directory. Its result is
written to Parquet and read back, so losing an executor recomputes at most the current stage.
Every stage except the last preserves its input columns, regardless of their names.

Null text is treated as empty, and a null source is treated as its own source. The second stage
deduplicates repeated rows, including those with a null id. Long texts are never truncated. Empty
input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import queries
from tallymill.llm.mixing import apply_mix
from tallymill.llm.pii import PersonalDataModel
from tallymill.llm.simhash import drop_near_duplicates
from tallymill.parallelism import repartition_small_input
from tallymill.sources.folders import Folder
from tallymill.sources.tables import load_table, write_table
from tallymill.workspace import new_workspace_path, temporary_folders


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``sf_dir`` and drop documents scoring 0.5 or more."""
    return queries.fit_standard_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document of each group.

    All documents without words form a single group.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and update ``n_chars`` where the text changed. No documents are dropped."""
    masked = PersonalDataModel.fit(docs).masked()
    masked_df = repartition_small_input(docs).select(
        F.struct("*").alias("row"), masked.alias("masked")
    )
    row = F.col("row").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        masked_length = F.when(F.col("masked") != F.col("row.text"), F.length("masked"))
        row = row.withField("n_chars", masked_length.otherwise(F.col("row.n_chars")))
    return masked_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix. A document appears up to three times, with the same id."""
    return apply_mix(docs, queries.plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including duplicates, and return the packed segments with their tokens."""
    return queries.pack_standard_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = load_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        output = Folder(spark, new_workspace_path(spark, name))
        with temporary_folders(spark):
            docs = write_table(stage(spark, docs, sf_dir), output.path)
        if previous_output is not None:
            previous_output.remove()
        previous_output = output
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    with temporary_folders(spark):
        write_table(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
