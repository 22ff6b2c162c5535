"""Column expressions over embedding arrays.

All of them are built-in Spark expressions, so they run inside the JVM next to the
Parquet scan; none ships rows to Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIM = 384

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_element(x: Column) -> Column:
    """True for a non-null, non-NaN, finite number."""
    return x.isNotNull() & ~F.isnan(x) & (x != F.lit(_INF)) & (x != F.lit(-_INF))


def is_valid_vector(c: Column | str, dim: int = DIM) -> Column:
    """True when the array is not null, has exactly ``dim`` elements and all are finite."""
    v = _col(c)
    return F.coalesce(
        v.isNotNull() & (F.size(v) == dim) & F.forall(v, finite_element), F.lit(False)
    )


def vector_class(c: Column | str, dim: int = DIM) -> Column:
    """One of 'null', 'wrong_length', 'non_finite' or 'valid'; the classes are disjoint."""
    v = _col(c)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.size(v) != dim, F.lit("wrong_length"))
        .when(~F.forall(v, finite_element), F.lit("non_finite"))
        .otherwise(F.lit("valid"))
    )


def to_float32(c: Column | str) -> Column:
    """Narrow an array of numbers to ``array<float>``."""
    return _col(c).cast("array<float>")


def squared_l2(a: Column | str, b: Column | str) -> Column:
    """Sum of squared element differences, accumulated in double.

    Null when either side is null or the lengths differ.
    """
    left, right = _col(a), _col(b)
    diffs = F.zip_with(
        left, right, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))
    )
    return F.when(F.size(left) == F.size(right), F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x))


def l2_normalize(c: Column | str) -> Column:
    """Scale a vector to unit length in double and store it as float.

    The norm is computed once, in the ``finish`` step of the fold. A zero vector has
    no direction and gives null.
    """
    v = _col(c)
    return F.aggregate(
        v,
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x.cast("double"),
        lambda s: F.when(
            s > 0, F.transform(v, lambda x: (x.cast("double") / F.sqrt(s)).cast("float"))
        ),
    )
