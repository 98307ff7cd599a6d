"""Arithmetic on short ``array<double>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import ColumnOrName

# Beyond this many terms, the generated method gets too long for the JVM to compile.
MAX_UNROLLED_LENGTH = 24


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two named columns, unrolling short vectors to enable codegen."""
    if length > MAX_UNROLLED_LENGTH:
        products = F.zip_with(left, right, lambda x, y: x * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
    return F.expr(
        " + ".join(f"get(`{left}`, {i}) * get(`{right}`, {i})" for i in range(length))
    )


def norm(vector: ColumnOrName) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def divide_or_zero(vector: ColumnOrName, divisor: Column) -> Column:
    """Divide the vector by a scalar, returning a zero vector if the divisor is zero."""
    return F.transform(
        vector, lambda x: F.coalesce(F.try_divide(x, divisor), F.lit(0.0))
    )
