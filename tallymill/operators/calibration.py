"""Calibration of predicted probabilities against observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_calibration_table(
    scored: DataFrame, label_col: str, n_bands: int = 10
) -> DataFrame:
    """Return the predicted and observed positive rate per equal-width ``probability`` bin.

    ``band`` is the zero-based bin index. For a well-calibrated model, the two rates are close in
    every bin. Unscored rows are excluded.
    """
    if n_bands < 1:
        raise ValueError(f"expected at least one band, not {n_bands}")
    bin_index = F.least(F.floor(F.col("probability") * n_bands), F.lit(n_bands - 1))
    return (
        scored.filter(F.isnotnull("probability"))
        .groupBy(bin_index.cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("probability").alias("predicted_rate"),
            F.avg(label_col).alias("observed_rate"),
        )
    )
