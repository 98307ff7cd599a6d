"""Missing value imputation, with fill values fixed at training time and reused on new data."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import fill_missing


class FillRule(NamedTuple):
    """A rule that replaces nulls and ``placeholder`` in ``column`` with ``value``."""

    column: str
    placeholder: Any
    value: Any


def fit_mean_fill(train_df: DataFrame, column: str, placeholder: float = 0) -> FillRule:
    """Fit a mean imputation rule. The mean covers all non-null values, including placeholders."""
    return FillRule(
        column, placeholder, train_df.agg(F.avg(column).cast("double")).first()[0]
    )


def apply_fills(df: DataFrame, rules: Iterable[FillRule]) -> DataFrame:
    """Impute missing values, replacing each rule's column."""
    return df.withColumns({rule.column: fill_missing(*rule) for rule in rules})


def count_missing_values(df: DataFrame, rules: Iterable[FillRule]) -> DataFrame:
    """Count the null or placeholder values for each rule, as ``column_name`` and ``n_gaps``."""
    counts = df.agg(
        *(
            (F.count("*") - F.count_if(F.col(column) != placeholder)).alias(column)
            for column, placeholder, _ in rules
        )
    )
    return counts.unpivot([], counts.columns, "column_name", "n_gaps")
