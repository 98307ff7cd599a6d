"""Column rules, and combinators that apply a rule to a list of names or pairs.

A rule transforms one column into another. ``fold`` reduces the results to a single column, and
``apply_to_pairs`` returns them as separate aliased columns::

    fold(["age", "income"], presence_flag, operator.add)
    apply_to_pairs([("age", "age_pos"), ("income", "income_pos")], positive_or_null)
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import partial, reduce
from typing import Any, TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Item = TypeVar("Item")
ColumnOrName = Column | str

# Inclusive bounds for valid dates; dates outside this range are treated as placeholders.
EARLIEST_DATE = "1910-01-01"
LATEST_DATE = "2200-01-01"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def fold(
    items: Iterable[Item],
    rule: Callable[[Item], Column],
    merge: Callable[[Column, Column], Column],
) -> Column:
    """Map each item (e.g. a name, prefix or pair) to a column and reduce from left to right."""
    return reduce(merge, map(rule, _to_list(items)))


def apply_to_pairs(
    pairs: Iterable[tuple[str, str]], rule: Callable[[str], Column] = as_column
) -> list[Column]:
    """Apply ``rule`` to each (input name, output name) pair. The default rule only renames."""
    return [rule(source).alias(target) for source, target in pairs]


def all_true(columns: Iterable[ColumnOrName]) -> Column:
    """Return false if any column is false, otherwise null if any is null, otherwise true."""
    return fold(columns, as_column, operator.and_)


def any_true(columns: Iterable[ColumnOrName]) -> Column:
    """Return true if any column is true, otherwise null if any is null, otherwise false."""
    return fold(columns, as_column, operator.or_)


def total(columns: Iterable[ColumnOrName]) -> Column:
    """Sum the columns from left to right. The result is null if any input is null."""
    return fold(columns, as_column, operator.add)


def lacks_prefix(column: ColumnOrName, prefix: str) -> Column:
    """Check that the string does not start with the literal ``prefix``. Nulls propagate."""
    return ~as_column(column).startswith(prefix)


def lacks_prefixes(column: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check that the string starts with none of the literal ``prefixes``. Nulls propagate."""
    return fold(prefixes, partial(lacks_prefix, column), operator.and_)


def recode(column: ColumnOrName, pairs: Iterable[tuple[Any, Any]]) -> Column:
    """Map the column using the first matching (key, value) pair, or to null if no key matches.

    Chain ``.otherwise(default)`` to the result to set a default for unmatched rows.
    """
    source = as_column(column)
    (key, value), *remaining_pairs = _to_list(pairs)
    recoded = F.when(source == key, value)
    for key, value in remaining_pairs:
        recoded = recoded.when(source == key, value)
    return recoded


def positive_or_null(column: ColumnOrName) -> Column:
    """Replace zero and negative numbers with null. Other values, including NaN, are unchanged."""
    number = as_column(column)
    return F.when(number > 0, number)


def presence_flag(column: ColumnOrName) -> Column:
    """Return 0 if the column is null and 1 otherwise."""
    return as_column(column).isNotNull().cast("int")


def plausible_date(
    column: ColumnOrName, earliest: str = EARLIEST_DATE, latest: str = LATEST_DATE
) -> Column:
    """Null out dates, timestamps or strings outside the inclusive range ``[earliest, latest]``.

    Timestamp bounds are midnight UTC regardless of the session time zone. Strings are compared
    lexicographically without parsing, which matches chronological order for ISO dates.
    """
    date_col = as_column(column)
    time_suffix = F.when(F.typeof(date_col) == "timestamp", " 00:00:00Z").otherwise("")
    bounds = [F.concat(F.lit(day), time_suffix) for day in (earliest, latest)]
    return F.when(date_col.between(*bounds), date_col)


def fill_missing(column: ColumnOrName, placeholder: Any, default: Any) -> Column:
    """Replace nulls and the ``placeholder`` sentinel value with ``default``."""
    value = as_column(column)
    return F.when(value != placeholder, value).otherwise(default)


def is_finite(column: ColumnOrName) -> Column:
    """Check that the number is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    number = as_column(column)
    return (number > float("-inf")) & (number < float("inf"))


def _to_list(items: Iterable[Item]) -> list[Item]:
    if isinstance(items, str):
        raise TypeError(f"expected a list, got the single text {items!r}")
    item_list = list(items)
    if not item_list:
        raise ValueError("the list must hold at least one item")
    return item_list
