"""Review maintenance: collapse re-deliveries, recompute ratings from reviews, find
orphans and unembedded reviews, profile texts, slice by position.

Reviews concentrate on a few products (one may hold a large share of all rows), so
every per-product result is built from a grouped aggregate whose partial (map-side)
aggregation shrinks a hot product to one row per task before any shuffle on the
product key; joins happen after that, on one row per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewrank.functions.ranking import bayes_average, nan_to_null, score_order
from reviewrank.functions.vectors import is_valid_vector
from reviewrank.operators.numbering import sorted_row_number
from reviewrank.operators.ranking import SCORE, global_priors
from reviewrank.session import materialize
from reviewrank.sources.tables import REVIEW_COLUMNS


def dedupe_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review id; re-deliveries are exact copies, so any one is kept."""
    return reviews.dropDuplicates(["review_id"]).select(*REVIEW_COLUMNS)


def per_review(reviews: DataFrame) -> DataFrame:
    """``(parent_asin, review_id, rating)`` with re-delivered copies collapsed.

    Grouping on both keys spreads a hot product over many tasks.
    """
    return reviews.groupBy("parent_asin", "review_id").agg(F.max("rating").alias("rating"))


def rating_from_reviews(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, reviews with a rating, and their mean rating."""
    return per_review(reviews).groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.count("rating").alias("rated_count"),
        F.avg("rating").alias("average_rating"),
    )


def rank_from_reviews(reviews: DataFrame, q: float = 0.25) -> DataFrame:
    """All reviewed products ranked by Bayesian average of their recomputed ratings.

    ``C`` is the exact ``q`` percentile of the products' mean ratings, ``m`` the exact
    median of their rated counts (all products). The reviews are aggregated once, into a
    stored row per product; the rank is a skew-safe dense numbering.
    """
    stats = materialize(rating_from_reviews(reviews).select("parent_asin", "rated_count", "average_rating"))
    prior_mean, prior_weight = global_priors(stats, "average_rating", "rated_count", q)
    scored = stats.withColumn(
        SCORE,
        bayes_average(
            "average_rating",
            "rated_count",
            F.lit(prior_mean).cast("double"),
            F.lit(prior_weight).cast("double"),
        ),
    )
    ranked = sorted_row_number(scored, score_order(SCORE), name="rank", tiebreak=False)
    return ranked.select(
        F.col("rank").cast("int"), "parent_asin", "rated_count", "average_rating", SCORE
    )


def catalog_rating_check(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Shown rating and count next to those recomputed from reviews, per catalog product."""
    shown = catalog.dropDuplicates(["parent_asin"]).select(
        "parent_asin",
        nan_to_null("average_rating").alias("catalog_rating"),
        F.col("rating_number").alias("catalog_count"),
    )
    recomputed = rating_from_reviews(reviews).select(
        "parent_asin",
        F.col("average_rating").alias("review_rating"),
        F.col("rated_count").alias("review_count"),
    )
    joined = shown.join(recomputed, "parent_asin", "left")
    return joined.select(
        "parent_asin",
        "catalog_rating",
        "catalog_count",
        "review_rating",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        (F.col("catalog_rating") - F.col("review_rating")).alias("rating_gap"),
    )


def orphan_products(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviewed products without a catalog row: their reviews and review dates."""
    per_id = reviews.groupBy("parent_asin", "review_id").agg(
        F.min("reviewed_at").alias("first_at"), F.max("reviewed_at").alias("last_at")
    )
    per_product = per_id.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("first_at").alias("first_reviewed_at"),
        F.max("last_at").alias("last_reviewed_at"),
    )
    known = catalog.select("parent_asin").where(F.col("parent_asin").isNotNull()).distinct()
    return per_product.join(known, "parent_asin", "left_anti")


def text_class(c: str = "text"):
    """'null', 'empty', 'blank' (only spaces, tabs, CR, LF) or 'text'."""
    t = F.col(c)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(F.length(t) == 0, F.lit("empty"))
        .when(t.rlike("^[ \\t\\n\\r]+\\z"), F.lit("blank"))
        .otherwise(F.lit("text"))
    )


def review_text_quality(reviews: DataFrame) -> DataFrame:
    """Rows, distinct reviews and longest text (in code points) per text class."""
    return (
        reviews.select(text_class().alias("text_class"), "review_id", F.char_length("text").alias("n"))
        .groupBy("text_class")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("review_id").alias("reviews"),
            F.coalesce(F.max("n"), F.lit(0)).cast("int").alias("max_chars"),
        )
    )


def reviews_without_vectors(reviews: DataFrame, vectors: DataFrame, dim: int = 384) -> DataFrame:
    """Distinct reviews with text that no stored row holds a valid vector for."""
    todo = (
        reviews.where(F.col("text").isNotNull() & (F.length("text") > 0))
        .select("review_id", "parent_asin", "text")
        .dropDuplicates(["review_id"])
    )
    done = vectors.where(is_valid_vector("embedding", dim)).select("review_id")
    return todo.join(done, "review_id", "left_anti")


def with_row_index(reviews: DataFrame, order_by: str = "review_id", name: str = "row_index") -> DataFrame:
    """Add a dense 0-based position in ``order_by`` order, computed without one-task sorts."""
    return sorted_row_number(reviews, [F.col(order_by).asc_nulls_first()], name=name, start=0)


# Slices of up to this many rows broadcast their id positions to the fetched rows.
_BROADCAST_SLICE = 2_000_000


def id_positions(reviews: DataFrame, key: str = "review_id") -> DataFrame:
    """``key, copies, first``: each distinct key's number of rows and the 0-based
    position of its first row when all rows are ordered by ``key``.

    Only the narrow table of distinct keys (copies collapsed map-side) is numbered,
    so the wide rows are never sorted or written to find positions.
    """
    ids = reviews.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
    return sorted_row_number(
        ids, [F.col(key).asc_nulls_first()], name="first", start=0, weight="copies", tiebreak=False
    )


def row_slice(reviews: DataFrame, start: int, end: int, key: str = "review_id") -> DataFrame:
    """Rows at positions ``[start, end)`` in ``key`` order, with ``row_index``.

    The positions of the distinct keys locate the slice; its key span becomes a
    ``BETWEEN`` filter pushed into the scan, so only that span is read. Copies of a
    key are identical, so one copy is kept and expanded into the positions the slice
    covers, however many copies there are.
    """
    if end <= start:
        return reviews.where(F.lit(False)).select(F.lit(0).cast("bigint").alias("row_index"), *reviews.columns)
    pos = id_positions(reviews, key)
    wanted = pos.where((F.col("first") < end) & (F.col("first") + F.col("copies") > start))
    span = wanted.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if span["n"] == 0:
        return reviews.where(F.lit(False)).select(F.lit(0).cast("bigint").alias("row_index"), *reviews.columns)
    rows = reviews.where(F.col(key).between(span["lo"], span["hi"])).dropDuplicates([key])
    if span["n"] <= _BROADCAST_SLICE:
        wanted = F.broadcast(wanted)
    joined = rows.join(wanted, key)
    lo = F.greatest(F.col("first"), F.lit(start))
    hi = F.least(F.col("first") + F.col("copies"), F.lit(end)) - F.lit(1)
    return joined.select(F.explode(F.sequence(lo, hi)).alias("row_index"), *reviews.columns)


def review_row_range(reviews: DataFrame, start: int, end: int) -> DataFrame:
    """Rows at positions ``[start, end)`` in review_id order, with their position."""
    return row_slice(reviews.select(*REVIEW_COLUMNS), start, end).select("row_index", *REVIEW_COLUMNS)



def products_without_vectors(reviews: DataFrame, vectors: DataFrame, catalog: DataFrame, dim: int = 384) -> DataFrame:
    """Catalog products with reviews but no stored vector fit for search.

    A search only reaches a product through a review vector, so these products can
    never be recommended until their reviews are embedded. Per product: its distinct
    reviews, those with text (which the embedding job would encode) and the stored
    vector rows that exist but are unfit. Grouping happens on (product, review) first,
    so a hot product is spread before the per-product step.
    """
    per_id = reviews.groupBy("parent_asin", "review_id").agg(
        F.max(F.when(F.col("text").isNotNull() & (F.length("text") > 0), 1).otherwise(0)).alias("has_text")
    )
    per_product = per_id.groupBy("parent_asin").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("has_text").cast("bigint").alias("reviews_with_text")
    )
    known = catalog.select("parent_asin").where(F.col("parent_asin").isNotNull()).distinct()
    vector_rows = vectors.groupBy("parent_asin").agg(
        F.count_if(is_valid_vector("embedding", dim)).alias("valid"),
        F.count(F.lit(1)).alias("unfit_vectors"),
    )
    searchable = vector_rows.where(F.col("valid") > 0).select("parent_asin")
    return (
        per_product.join(known, "parent_asin", "left_semi")
        .join(searchable, "parent_asin", "left_anti")
        .join(vector_rows.select("parent_asin", "unfit_vectors"), "parent_asin", "left")
        .select(
            "parent_asin",
            "reviews",
            "reviews_with_text",
            F.coalesce("unfit_vectors", F.lit(0)).cast("bigint").alias("unfit_vectors"),
        )
    )


# Reference SQL (DuckDB dialect) for the review jobs, over views named after the tables.

_REVIEW_COLUMNS_SQL = (
    "review_id, rating, title, text, images, asin, parent_asin, user_id, reviewed_at, "
    "ingested_at, helpful_vote, verified_purchase"
)

DEDUPE_REVIEWS_SQL = f"SELECT DISTINCT {_REVIEW_COLUMNS_SQL} FROM review_records"

RATING_FROM_REVIEWS_SQL = """
WITH r AS (SELECT DISTINCT review_id, parent_asin, rating FROM review_records)
SELECT parent_asin, count(*)::BIGINT AS review_count, count(rating)::BIGINT AS rated_count,
       avg(rating) AS average_rating
FROM r GROUP BY parent_asin
"""

RANK_FROM_REVIEWS_SQL = f"""
WITH s AS ({RATING_FROM_REVIEWS_SQL}),
p AS (SELECT quantile_cont(average_rating, 0.25) AS c, median(rated_count::DOUBLE) AS m FROM s),
b AS (
    SELECT s.*, (average_rating * rated_count + c * m) / NULLIF(rated_count + m, 0) AS score
    FROM s CROSS JOIN p
)
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, parent_asin)::INTEGER AS rank,
       parent_asin, rated_count, average_rating, score AS bayes_average_rating
FROM b
"""

CATALOG_RATING_CHECK_SQL = f"""
WITH c AS (
    SELECT DISTINCT parent_asin,
           CASE WHEN isnan(average_rating) THEN NULL ELSE average_rating END AS catalog_rating,
           rating_number AS catalog_count
    FROM product_records
),
s AS ({RATING_FROM_REVIEWS_SQL})
SELECT c.parent_asin, c.catalog_rating, c.catalog_count, s.average_rating AS review_rating,
       coalesce(s.rated_count, 0)::BIGINT AS review_count,
       c.catalog_rating - s.average_rating AS rating_gap
FROM c LEFT JOIN s USING (parent_asin)
"""

ORPHAN_PRODUCTS_SQL = """
SELECT parent_asin, count(DISTINCT review_id)::BIGINT AS reviews,
       min(reviewed_at) AS first_reviewed_at, max(reviewed_at) AS last_reviewed_at
FROM review_records
WHERE parent_asin NOT IN (SELECT parent_asin FROM product_records WHERE parent_asin IS NOT NULL)
GROUP BY parent_asin
"""

REVIEW_TEXT_QUALITY_SQL = """
WITH c AS (
    SELECT review_id, length(text) AS n,
           CASE WHEN text IS NULL THEN 'null'
                WHEN length(text) = 0 THEN 'empty'
                WHEN regexp_full_match(text, '[ \\t\\n\\r]+') THEN 'blank'
                ELSE 'text' END AS text_class
    FROM review_records
)
SELECT text_class, count(*)::BIGINT AS rows, count(DISTINCT review_id)::BIGINT AS reviews,
       coalesce(max(n), 0)::INTEGER AS max_chars
FROM c GROUP BY text_class
"""

REVIEWS_WITHOUT_VECTORS_SQL = """
SELECT DISTINCT review_id, parent_asin, text FROM review_records
WHERE text IS NOT NULL AND length(text) > 0
  AND review_id NOT IN (
    SELECT review_id FROM review_vectors
    WHERE embedding IS NOT NULL AND len(embedding) = 384
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0)
"""

REVIEW_ROW_RANGE_SQL = f"""
WITH i AS (
    SELECT (row_number() OVER (ORDER BY review_id) - 1)::BIGINT AS row_index, {_REVIEW_COLUMNS_SQL}
    FROM review_records
)
SELECT * FROM i WHERE row_index >= 0 AND row_index < 50000
"""

PRODUCTS_WITHOUT_VECTORS_SQL = """
WITH r AS (
    SELECT parent_asin, review_id,
           max(CASE WHEN text IS NOT NULL AND length(text) > 0 THEN 1 ELSE 0 END) AS has_text
    FROM review_records GROUP BY parent_asin, review_id
),
p AS (
    SELECT parent_asin, count(*)::BIGINT AS reviews, sum(has_text)::BIGINT AS reviews_with_text
    FROM r GROUP BY parent_asin
),
v AS (
    SELECT parent_asin,
           count_if(embedding IS NOT NULL AND len(embedding) = 384
                    AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0) AS valid,
           count(*) AS unfit_vectors
    FROM review_vectors GROUP BY parent_asin
)
SELECT p.parent_asin, p.reviews, p.reviews_with_text, coalesce(v.unfit_vectors, 0)::BIGINT AS unfit_vectors
FROM p LEFT JOIN v USING (parent_asin)
WHERE p.parent_asin IN (SELECT parent_asin FROM product_records)
  AND coalesce(v.valid, 0) = 0
"""


LATE_REVIEWS_SQL = """
WITH r AS (
    SELECT DISTINCT review_id, reviewed_at, ingested_at FROM review_records
), d AS (
    SELECT CAST(date_trunc('month', reviewed_at) AS DATE) AS written_month,
           CAST(floor((epoch_us(ingested_at) - epoch_us(reviewed_at)) / 604800000000) AS INTEGER) AS delay_weeks
    FROM r
), m AS (
    SELECT written_month, count(*) AS month_reviews FROM d GROUP BY written_month
)
SELECT written_month, delay_weeks, count(*) AS reviews, any_value(month_reviews) AS month_reviews
FROM d JOIN m USING (written_month) WHERE delay_weeks >= 1 GROUP BY written_month, delay_weeks
"""


def late_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews by month written and whole weeks until arrival, from one week on.

    Re-delivered copies count once. ``month_reviews`` counts all reviews of the month. One
    pass counts every delay; the monthly totals are sums over those few rows.
    """
    micros = F.unix_micros("ingested_at") - F.unix_micros("reviewed_at")
    # Counted in days since 1970, which do not depend on the session's time zone.
    written = F.date_from_unix_date(F.floor(F.unix_micros("reviewed_at") / 86_400_000_000).cast("int"))
    delays = (
        reviews.select("review_id", "reviewed_at", "ingested_at")
        .distinct()
        .groupBy(
            F.trunc(written, "month").alias("written_month"),
            F.floor(micros / (7 * 86_400 * 1_000_000)).cast("int").alias("delay_weeks"),
        )
        .agg(F.count("*").alias("reviews"))
    )
    month = Window.partitionBy("written_month")
    return delays.withColumn("month_reviews", F.sum("reviews").over(month)).where("delay_weeks >= 1")


SEARCH_TEXT_QUALITY_SQL = r"""
SELECT CASE WHEN text IS NULL THEN 'null' WHEN text = '' THEN 'empty'
            WHEN regexp_full_match(text, '[ \t\n\r]+') THEN 'blank'
            WHEN length(text) > 1000 THEN 'long' ELSE 'text' END AS text_class,
       count(*) AS requests, count(DISTINCT text) AS distinct_texts, coalesce(max(length(text)), 0) AS max_chars
FROM search_requests GROUP BY ALL
"""


def search_text_quality(searches: DataFrame, long_chars: int = 1000) -> DataFrame:
    """Requests, distinct texts and longest text (in code points) per text class.

    Ordinary texts of more than ``long_chars`` characters form the class ``long``.
    """
    kind = F.when((text_class() == "text") & (F.char_length("text") > long_chars), "long").otherwise(text_class())
    per_text = searches.groupBy(kind.alias("text_class"), "text").agg(F.count("*").alias("n"))
    return per_text.groupBy("text_class").agg(
        F.sum("n").alias("requests"),
        F.count("text").alias("distinct_texts"),
        F.coalesce(F.max(F.char_length("text")), F.lit(0)).alias("max_chars"),
    )
