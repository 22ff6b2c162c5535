"""Bayesian ranking of candidate products.

The score is ``(R*v + C*m) / (v + m)`` with two priors taken from the candidates
themselves: ``C``, the exact 25th percentile (linear interpolation) of the shown
ratings, and ``m``, the exact median of the rating counts. NaN ratings count as
missing. Three shapes of input are handled, each with its own plan:

* many small groups of candidates (one per search): copies are collapsed with a
  count, then one window per group computes the weighted priors, the score and the
  rank;
* one table ranked as a whole: the priors are two scalars found by counting (no
  shuffle of rows) and the rank is a skew-safe dense numbering;
* a table ranked within a few large groups (categories): priors from a grouped
  aggregate joined back by key, and the same skew-safe numbering per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewrank.functions.ranking import bayes_average, nan_to_null, score_order
from reviewrank.operators.numbering import sorted_row_number
from reviewrank.operators.quantiles import exact_percentiles

SCORE = "bayes_average_rating"

# Largest table of per-group priors that is broadcast back to the rows.
_BROADCAST_GROUPS = 1_000_000


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names that collide are an error."""
    lowered = [c.lower() for c in df.columns]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide when lower-cased: {df.columns}")
    return df.toDF(*lowered)


def prior_aggregates(
    rating: str = "average_rating", count: str = "rating_number", q: float = 0.25
):
    """Aggregate expressions for the prior mean ``C`` and prior weight ``m``."""
    return (
        F.percentile(nan_to_null(rating), q).alias("prior_mean"),
        F.percentile(F.col(count).cast("double"), 0.5).alias("prior_weight"),
    )


def rank_within_queries(
    candidates: DataFrame,
    by: str = "query_id",
    n: int | None = 5,
    q: float = 0.25,
    key: str = "parent_asin",
    rating: str = "average_rating",
    count: str = "rating_number",
) -> DataFrame:
    """Score and rank each group of ``by`` (a search's candidates).

    Adds ``rank`` and ``bayes_average_rating``; keeps ``rank <= n`` unless ``n`` is
    None. Candidate rows sharing a key are copies, so they are first collapsed to one
    row with a copy count (partially, before the shuffle): however many copies a
    product has, each search's window holds at most one row per distinct product.
    The priors are exact percentiles weighted by the copy counts, and the copies come
    back as consecutive ranks only for the rows that are kept.
    """
    # Copies are equal in every column, so grouping on all of them collapses exactly
    # the copies, with a hash aggregate (partial before the shuffle).
    flat = candidates.groupBy(*candidates.columns).agg(F.count(F.lit(1)).alias("_copies"))
    whole = Window.partitionBy(by)
    scored = flat.withColumn(
        SCORE,
        bayes_average(
            rating,
            count,
            F.percentile(nan_to_null(rating), q, F.col("_copies")).over(whole),
            F.percentile(F.col(count).cast("double"), 0.5, F.col("_copies")).over(whole),
        ),
    )
    ordered = Window.partitionBy(by).orderBy(*score_order(SCORE, key))
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    first_rank = F.coalesce(F.sum("_copies").over(before), F.lit(0)) + F.lit(1)
    placed = scored.withColumn("_first", first_rank)
    copies = F.col("_copies")
    if n is not None:
        placed = placed.where(F.col("_first") <= n)
        copies = F.least(copies, F.lit(n) - F.col("_first") + F.lit(1))
    expanded = placed.withColumn("_i", F.explode(F.sequence(F.lit(0), copies - F.lit(1))))
    return expanded.withColumn("rank", (F.col("_first") + F.col("_i")).cast("int")).drop(
        "_first", "_i", "_copies"
    )


def global_priors(
    df: DataFrame, rating: str = "average_rating", count: str = "rating_number", q: float = 0.25
) -> tuple[float | None, float | None]:
    """``(C, m)`` over the whole table, by counting: no task holds all distinct values."""
    prior_mean, prior_weight = exact_percentiles(df, [(F.col(rating), q), (F.col(count), 0.5)])
    return prior_mean, prior_weight


def bayesian_rank(
    df: DataFrame,
    q: float = 0.25,
    key: str = "parent_asin",
    rating: str = "average_rating",
    count: str = "rating_number",
    n: int | None = None,
) -> DataFrame:
    """Rank every row of ``df`` by Bayesian average, priors from ``df`` itself.

    Adds ``rank`` (int, 1, 2, ... by score descending, nulls last, then ``key``) and
    ``bayes_average_rating``. With ``n``, only the top ``n`` rows are kept and the
    plan is a single top-k (``TakeOrderedAndProject``) instead of a full numbering.
    """
    prior_mean, prior_weight = global_priors(df, rating, count, q)
    scored = df.withColumn(
        SCORE,
        bayes_average(
            rating,
            count,
            F.lit(prior_mean).cast("double"),
            F.lit(prior_weight).cast("double"),
        ),
    )
    if n is not None:
        top = scored.orderBy(*score_order(SCORE, key)).limit(n)
        w = Window.orderBy(*score_order(SCORE, key))
        return top.withColumn("rank", F.row_number().over(w))
    numbered = sorted_row_number(scored, score_order(SCORE, key), name="rank")
    return numbered.withColumn("rank", F.col("rank").cast("int"))


def bayesian_rank_by_group(
    df: DataFrame,
    group: str,
    q: float = 0.25,
    key: str = "parent_asin",
    rating: str = "average_rating",
    count: str = "rating_number",
    n: int | None = None,
) -> DataFrame:
    """Rank rows within each exact value of ``group`` (null is one group), priors per group.

    The priors come from a grouped aggregate, whose partial aggregation keeps a hot
    group from landing in one task, and are joined back on the (null-safe) key.
    With ``n``, ``row_number() <= n`` lets Spark cut every partition to ``n`` rows
    per group before the shuffle; without it the full numbering is skew-safe too.
    """
    priors = (
        df.groupBy(group)
        .agg(*prior_aggregates(rating, count, q))
        .withColumnRenamed(group, "_group")
    )
    if priors.count() <= _BROADCAST_GROUPS:
        priors = F.broadcast(priors)
    joined = df.join(priors, df[group].eqNullSafe(priors["_group"]), "inner").drop("_group")
    scored = joined.withColumn(
        SCORE, bayes_average(rating, count, F.col("prior_mean"), F.col("prior_weight"))
    ).drop("prior_mean", "prior_weight")
    if n is not None:
        w = Window.partitionBy(group).orderBy(*score_order(SCORE, key))
        return scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    numbered = sorted_row_number(scored, score_order(SCORE, key), partition_by=[group], name="rank")
    return numbered.withColumn("rank", F.col("rank").cast("int"))
