"""Numeric column helpers shared by every operator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return col.cast("double")


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; NULL when either side is NULL or den is 0."""
    return F.try_divide(as_double(num), as_double(den))


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double half to even at ``digits`` decimals, as NumPy does.

    Spark's ``round``/``bround`` work on the decimal text of the double, so
    1.015 becomes 1.02; scaling and ``rint`` keeps the binary value (1.01).
    Adding 0.0 turns a negative zero into zero.
    """
    scale = float(10 ** digits)
    return F.rint(col * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def poly(x: Column, coefficients: list[float]) -> Column:
    """Polynomial with ascending-power coefficients, in Horner form."""
    acc = F.lit(coefficients[-1])
    for c in reversed(coefficients[:-1]):
        acc = acc * x + F.lit(c)
    return acc
