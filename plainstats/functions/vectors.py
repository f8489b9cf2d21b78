"""Column expressions for fixed-width numeric vectors (``ARRAY<DOUBLE>``).

Checks are written element by element for a width known when the plan is
built, so Spark compiles them into plain comparisons inside whole-stage code
generation instead of interpreting higher-order array functions per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_WIDTH = 8


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def element(vector: str | Column, i: int) -> Column:
    """Element ``i`` (0-based) of a vector, null when out of range."""
    return F.get(_col(vector), i)


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != float("inf"))


def reject_reason(vector: str | Column, width: int = POINT_WIDTH) -> Column:
    """Why a vector is unfit as a point, or null when it is fit.

    The first that applies of ``null`` (no vector), ``width`` (not ``width``
    elements), ``null_value`` (an element is null) and ``not_finite`` (an
    element is NaN or infinite).
    """
    v = _col(vector)
    elements = [element(v, i) for i in range(width)]
    any_null = reduce(lambda a, b: a | b, [e.isNull() for e in elements])
    any_not_finite = reduce(lambda a, b: a | b, [~_finite(e) for e in elements])
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) != width, F.lit("width"))
        .when(any_null, F.lit("null_value"))
        .when(any_not_finite, F.lit("not_finite"))
    )


def is_valid(vector: str | Column, width: int = POINT_WIDTH) -> Column:
    """True for a non-null vector of exactly ``width`` finite, non-null elements."""
    return reject_reason(vector, width).isNull()
