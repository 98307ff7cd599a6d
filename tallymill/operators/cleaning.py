"""Table cleaning driven by declarative rules."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import (
    all_true,
    any_true,
    lacks_prefixes,
    plausible_date,
    positive_or_null,
    presence_flag,
    recode,
    total,
)


@dataclass(frozen=True)
class CleaningRules:
    """Cleaning steps for a table, applied in field order.

    Attributes:
        exclude_prefixes: per column, the prefixes whose rows are dropped; nulls are dropped too.
        positive: columns in which zero and negative numbers become null.
        dates: columns in which implausible dates become null.
        presence: (column, flag name) pairs; the flag is computed from the cleaned value.
        recodings: per new column, its source column and (key, value) pairs.
        totals: per new column, the columns to sum.
        all_flags: per new column, the boolean columns to combine with AND.
        any_flags: per new column, the boolean columns to combine with OR.
        renames: (old name, new name) pairs.
        output: the columns to select, in order; all columns if empty.
    """

    exclude_prefixes: Mapping[str, Sequence[str]] = field(default_factory=dict)
    positive: Sequence[str] = ()
    dates: Sequence[str] = ()
    presence: Sequence[tuple[str, str]] = ()
    recodings: Mapping[str, tuple[str, Sequence[tuple[Any, Any]]]] = field(
        default_factory=dict
    )
    totals: Mapping[str, Sequence[str]] = field(default_factory=dict)
    all_flags: Mapping[str, Sequence[str]] = field(default_factory=dict)
    any_flags: Mapping[str, Sequence[str]] = field(default_factory=dict)
    renames: Sequence[tuple[str, str]] = ()
    output: Sequence[str] = ()

    @classmethod
    def from_json(cls, text: str) -> CleaningRules:
        """Parse rules from a JSON object keyed by attribute name."""
        return cls(**json.loads(text))


def clean(df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Apply ``rules`` row by row, without a shuffle."""
    for column, prefixes in rules.exclude_prefixes.items():
        df = df.filter(lacks_prefixes(column, prefixes))
    cleaned_cols = {
        **{column: positive_or_null(column) for column in rules.positive},
        **{column: plausible_date(column) for column in rules.dates},
    }
    derived_cols = {
        **{name: presence_flag(column) for column, name in rules.presence},
        **{
            name: recode(column, pairs)
            for name, (column, pairs) in rules.recodings.items()
        },
        **{name: total(columns) for name, columns in rules.totals.items()},
        **{name: all_true(columns) for name, columns in rules.all_flags.items()},
        **{name: any_true(columns) for name, columns in rules.any_flags.items()},
    }
    cleaned_df = df.withColumns(cleaned_cols).withColumns(derived_cols)
    return cleaned_df.withColumnsRenamed(dict(rules.renames)).select(
        *(rules.output or ["*"])
    )


def conform_to_schema(
    df: DataFrame, column_specs: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Select, cast and rename columns by (source, target, type). Failed casts become null."""
    return df.select(
        *(
            F.col(source).try_cast(sql_type).alias(target)
            for source, target, sql_type in column_specs
        )
    )


def compute_completeness(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each row's key, a 0/1 ``has_<column>`` flag per column and their sum ``n_present``."""
    flags = {f"has_{column}": presence_flag(column) for column in columns}
    return df.withColumns(flags).select(key, *flags, total(flags).alias("n_present"))


def report_cleaning_losses(
    df: DataFrame, positive_cols: Sequence[str], date_cols: Sequence[str]
) -> DataFrame:
    """Count the values in each column that are already null, fail its rule or pass it.

    All columns are counted in one pass. An empty table gives zero counts.
    """
    checks = [
        (column, "positive", positive_or_null(column)) for column in positive_cols
    ]
    checks += [(column, "date_range", plausible_date(column)) for column in date_cols]
    if not checks:
        raise ValueError("name at least one column to check")
    reports = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule_name).alias("rule_name"),
            (F.count("*") - F.count(column)).alias("n_null"),
            (F.count(column) - F.count(cleaned)).alias("n_rejected"),
            F.count(cleaned).alias("n_kept"),
        )
        for column, rule_name, cleaned in checks
    ]
    return df.agg(F.array(*reports).alias("reports")).select(F.inline("reports"))
