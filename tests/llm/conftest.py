"""Fixtures that build small document tables for the corpus operators. All text is synthetic."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = (
    "id key row data size label n node value vector spans score start place copies fingerprint "
    "host path rule masked a b"
).split()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and adds conflicting column names."""

    def create_df(rows, schema=DOCUMENTS_SCHEMA):
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        records = [dict(zip(arrow_schema.names, row)) for row in rows]
        df = spark.createDataFrame(
            pa.Table.from_pylist(records, arrow_schema)
        ).coalesce(3)
        return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))

    return create_df


@pytest.fixture(scope="session")
def tokenizer_dir():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def prose():
    """Return a function that generates a text of ``n`` random synthetic words."""
    rng = random.Random(0)
    syllables = [consonant + vowel for consonant in "bdfklmnrstw" for vowel in "aeiouä"]

    def generate_text(n):
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n)
        )

    return generate_text
