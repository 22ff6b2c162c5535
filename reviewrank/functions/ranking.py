"""Column expressions for the Bayesian average rating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Turn NaN into null so that aggregates skip it and scores come out null."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def bayes_average(
    rating: Column | str, count: Column | str, prior_mean: Column, prior_weight: Column
) -> Column:
    """``(R*v + C*m) / (v + m)``: a rating pulled towards the prior by few votes.

    ``R`` is the shown rating, ``v`` the number of ratings behind it, ``C`` the prior
    mean and ``m`` the prior weight. Null when ``R`` is null or NaN, ``v`` is null or
    ``v + m`` is zero.
    """
    r = nan_to_null(rating)
    v = _col(count).cast("double")
    return F.try_divide(r * v + prior_mean * prior_weight, v + prior_weight)


def score_order(score: Column | str, key: Column | str = "parent_asin") -> list[Column]:
    """Ranking order: best score first, missing scores last, then the product key."""
    return [_col(score).desc_nulls_last(), _col(key).asc_nulls_last()]
