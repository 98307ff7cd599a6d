"""Exact ROC curves and AUC, without binning.

Rows are first counted per distinct score. Rows whose label is not 0 or 1, or whose score is not
finite, are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import is_finite
from tallymill.operators.running import with_running_totals


def roc_curve(df: DataFrame, score_col: str, label_col: str) -> DataFrame:
    """Return confusion counts, TPR and FPR, using each distinct score as an inclusive threshold."""
    counts = _count_by_threshold(df, score_col, label_col, (), F.lit(1))
    true_pos = F.col("running_pos")
    false_pos = F.col("running_neg")
    return counts.select(
        "threshold",
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        (F.col("total_pos") - true_pos).alias("false_neg"),
        (F.col("total_neg") - false_pos).alias("true_neg"),
        F.try_divide(true_pos, "total_pos").alias("tpr"),
        F.try_divide(false_pos, "total_neg").alias("fpr"),
    )


def area_under_roc(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_by: Sequence[str] = (),
    copies: str | None = None,
) -> DataFrame:
    """Return ``n_pos``, ``n_neg`` and ``auc`` per group. AUC is null unless both classes occur.

    AUC is the probability that a positive row outscores a negative one, with ties counting half.
    ``copies`` names an optional frequency weight column.
    """
    counts = _count_by_threshold(
        df,
        score_col,
        label_col,
        group_by,
        F.lit(1) if copies is None else F.col(copies),
    )
    u_statistic = F.sum(F.col("neg") * (F.col("running_pos") - F.col("pos") / 2))
    return counts.groupBy(*group_by).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.try_divide(u_statistic, F.sum("pos").cast("double") * F.sum("neg")).alias(
            "auc"
        ),
    )


def compare_scores(
    df: DataFrame, score_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute ``area_under_roc`` for all ``score_cols`` in one pass, keyed by ``score_name``."""
    numeric_df = df.select(
        label_col, *(F.col(column).cast("double") for column in score_cols)
    )
    unpivoted = numeric_df.unpivot(label_col, list(score_cols), "score_name", "score")
    names = df.sparkSession.range(1).select(
        F.explode(F.lit(list(score_cols))).alias("score_name")
    )
    auc_by_score = area_under_roc(unpivoted, "score", label_col, ["score_name"])
    return names.join(auc_by_score, "score_name", "left").fillna(0, ["n_pos", "n_neg"])


def _count_by_threshold(
    df: DataFrame,
    score_col: str,
    label_col: str,
    group_by: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Count positives and negatives per ``threshold``, with descending running sums and totals."""
    label = F.col(label_col).cast("int")
    histogram = (
        df.filter(F.col(label_col).isin(0, 1) & is_finite(score_col))
        .groupBy(*group_by, F.col(score_col).cast("double").alias("threshold"))
        .agg(
            F.sum(weight * label).alias("pos"), F.sum(weight * (1 - label)).alias("neg")
        )
    )
    return with_running_totals(histogram, ["pos", "neg"], F.desc("threshold"), group_by)
