"""Predefined queries that each apply one corpus operator to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.embedding_dedup import group_similar_embeddings
from tallymill.llm.license_templates import COMMON_NAMES, TEMPLATES
from tallymill.llm.licenses import scan_licenses
from tallymill.llm.mixing import assign_cyclic_weights, plan_mix
from tallymill.llm.packing import pack_documents
from tallymill.llm.pii import PersonalDataModel
from tallymill.llm.repeats import remove_repeats
from tallymill.llm.simhash import group_near_duplicates
from tallymill.llm.toxicity import ToxicityModel, fit_toxicity
from tallymill.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from tallymill.llm.vector_search import PivotIndex
from tallymill.llm.vectors import finite_or_null
from tallymill.parallelism import repartition_small_input
from tallymill.sources.tables import load_table

SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
MIN_REPEAT_BYTES = 400
N_FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_LENGTH = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
MIN_COSINE = 0.95
QUANTISATION_SCALE = 256
QUERY_STRIDE = 50
N_NEIGHBOURS = 5
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 5, 2, 1 that targets the input's total word count."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        share=1.0,
        max_copies=MAX_COPIES,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and its sampled words."""
    return plan_standard_mix(load_table(spark, data_dir, "documents")).drop("key")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 400+ bytes; return per-document removal counts and a hash of the result."""
    deduplicated = remove_repeats(
        load_table(spark, data_dir, "documents"), MIN_REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set, which must be excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def fit_standard_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Fit the classifier on ``docs`` with the labels in ``data_dir``, excluding the holdout set."""
    return fit_toxicity(
        docs, load_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score from 0 to 1, and predicted label."""
    docs = load_table(spark, data_dir, "documents")
    score = fit_standard_toxicity_model(spark, docs, data_dir).score()
    return (
        repartition_small_input(docs.select("doc_id", "text"))
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def pack_standard_sequences(docs: DataFrame) -> DataFrame:
    """Return the segments of 2048-token sequences, using the tokenizer in ``TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_documents(docs, tokenizer_file, END_ID, SEQUENCE_LENGTH).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document segment's position in a training sequence and its token checksum."""
    return pack_standard_sequences(load_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster by Hamming distance <= 2; return each document's SimHash and first cluster member."""
    docs = load_table(spark, data_dir, "documents")
    groups = group_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links at cosine >= 0.95, its group, and whether it is first in it."""
    return group_similar_embeddings(
        load_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the rule-based ones."""
    docs = load_table(spark, data_dir, "documents")
    model = PersonalDataModel.fit(docs)
    rule_based_kinds = [kind.name for kind in model.kinds if kind.certain]

    def filter_by_kind(*names: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    doc_spans = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", model.spans().alias("spans")
    )
    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in rule_based_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*rule_based_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licences and where it mentions the three most common ones.

    ``score`` is the document's highest match score, or 0 if there are no matches.
    """
    common_template_ids = [TEMPLATES.index(template) for template in COMMON_NAMES]
    common_matches = F.filter(
        "matches", lambda match: match["template"].isin(common_template_ids)
    )

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    return scan_licenses(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(common_matches).cast("long").alias("n_base"),
        F.array_min(common_matches["start"]).alias("first_word"),
        F.array_max(common_matches["start"]).alias("last_word"),
        format_labels(common_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's matching URL rule and whether that rule or a blocked alias excludes it."""
    return classify_urls(
        load_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector by inner product after quantisation."""
    quantised = F.transform(
        finite_or_null("embedding"), lambda x: F.floor(QUANTISATION_SCALE * x)
    )
    vectors = load_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantised
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    neighbours = PivotIndex.build(vectors).search(queries, N_NEIGHBOURS)
    return neighbours.withColumn("score", F.col("score").try_cast("long"))


NEAREST_VECTORS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""
