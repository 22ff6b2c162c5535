"""Search reviews by vector and rank the products behind the nearest ones.

The pipeline, for one search or a whole table of searches at once::

    search vectors --exact kNN over review vectors--> hits (query, review, product)
    hits --distinct products--> keys --semi join--> catalog candidates (duplicates kept)
    candidates --priors, score and rank per search--> top n products

``k`` counts reviews, not products; the priors come from each search's own
candidates; similarity only picks the candidates and takes no part in the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewrank.functions.vectors import DIM, is_valid_vector
from reviewrank.operators.knn import exact_knn
from reviewrank.operators.ranking import SCORE, rank_within_queries
from reviewrank.session import materialize
from reviewrank.sources.tables import CATALOG_COLUMNS

K = 100
TOP_N = 5


def valid_queries(searches: DataFrame, dim: int = DIM) -> DataFrame:
    """Searches whose vector is a finite ``dim``-vector, as ``(query_id, embedding)``."""
    return searches.where(is_valid_vector("embedding", dim)).select("query_id", "embedding")


def knn_hits(queries: DataFrame, vectors: DataFrame, k: int = K, dim: int = DIM) -> DataFrame:
    """Exact ``k`` nearest valid review vectors of every query vector."""
    return exact_knn(
        vectors.select("review_id", "parent_asin", "embedding"),
        queries,
        k,
        id_col="review_id",
        carry_col="parent_asin",
        dim=dim,
    )


def attach_reviews(hits: DataFrame, reviews: DataFrame) -> DataFrame:
    """Hits with the rating, title, text, author and date of their review.

    Only the hit ids are looked up: the review table is semi-joined against the hit
    ids before copies are collapsed. A hit
    whose review is missing keeps its row with nulls. The hits (at most queries x k
    rows) are written once to the checkpoint folder, as both sides of the join use
    them.
    """
    hits = materialize(hits)
    ids = hits.select("review_id").distinct()
    found = (
        reviews.join(ids, "review_id", "left_semi")
        .select("review_id", "rating", "title", "text", "user_id", "reviewed_at")
        .dropDuplicates(["review_id"])
    )
    return hits.join(found, "review_id", "left").select(
        "query_id",
        "hit_rank",
        "review_id",
        "parent_asin",
        "distance",
        "rating",
        "title",
        "text",
        "user_id",
        "reviewed_at",
    )


def distinct_products(hits: DataFrame) -> DataFrame:
    """Distinct products per search, in order of their first hit.

    Hits are already clustered by ``query_id`` after the search, so the grouping
    and the ordering window reuse that partitioning.
    """
    per_product = hits.groupBy("query_id", "parent_asin").agg(
        F.min("hit_rank").cast("int").alias("first_hit_rank"),
        F.count(F.lit(1)).cast("int").alias("hits"),
    )
    w = Window.partitionBy("query_id").orderBy("first_hit_rank")
    return per_product.withColumn("product_order", F.row_number().over(w))


def candidate_products(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows of each search's hit products: duplicates kept, unknown keys gone."""
    keys = hits.where(F.col("parent_asin").isNotNull()).select("query_id", "parent_asin").distinct()
    return catalog.join(keys, "parent_asin", "inner").select("query_id", *CATALOG_COLUMNS)


def rating_priors(hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per search: distinct hit products, candidate rows, rated rows and the two priors.

    The hits are written once to the checkpoint folder, since both the product counts
    and the candidates read them.
    """
    hits = materialize(hits)
    cands = candidate_products(hits, catalog)
    rating = F.when(~F.isnan("average_rating"), F.col("average_rating"))
    per_query = cands.groupBy("query_id").agg(
        F.count(F.lit(1)).cast("int").alias("candidates"),
        F.count(rating).cast("int").alias("rated"),
        F.percentile(rating, 0.25).alias("prior_mean"),
        F.percentile(F.col("rating_number").cast("double"), 0.5).alias("prior_weight"),
    )
    products = hits.groupBy("query_id").agg(
        F.count_distinct("parent_asin").cast("int").alias("hit_products")
    )
    return products.join(per_query, "query_id", "left").select(
        "query_id",
        "hit_products",
        F.coalesce("candidates", F.lit(0)).cast("int").alias("candidates"),
        F.coalesce("rated", F.lit(0)).cast("int").alias("rated"),
        "prior_mean",
        "prior_weight",
    )


def rank_candidates(cands: DataFrame, n: int | None = TOP_N, by: str = "query_id") -> DataFrame:
    """Score and rank each search's candidates; ``by``, rank, score and the 13 columns."""
    ranked = rank_within_queries(cands, by=by, n=n)
    return ranked.select(
        F.col(by),
        F.col("rank").cast("int"),
        F.col(SCORE).cast("double"),
        *CATALOG_COLUMNS,
    )


def recommend_batch(
    searches: DataFrame,
    vectors: DataFrame,
    catalog: DataFrame,
    k: int = K,
    n: int | None = TOP_N,
    dim: int = DIM,
) -> DataFrame:
    """Top ``n`` products for every search that carries a valid vector."""
    hits = knn_hits(valid_queries(searches, dim), vectors, k, dim)
    cands = candidate_products(hits, catalog)
    return rank_candidates(cands, n)


def explain_recommendations(
    searches: DataFrame,
    vectors: DataFrame,
    catalog: DataFrame,
    reviews: DataFrame,
    k: int = K,
    n: int = TOP_N,
    dim: int = DIM,
) -> DataFrame:
    """Each search's top ``n`` products with their evidence: the number of hits that are their
    reviews, and the nearest of these with its text (null if the review is missing)."""
    hits = materialize(knn_hits(valid_queries(searches, dim), vectors, k, dim))
    top = rank_candidates(candidate_products(hits, catalog), n)
    evidence = hits.groupBy("query_id", "parent_asin").agg(
        F.count(F.lit(1)).cast("int").alias("hits"),
        F.min(F.struct("distance", "review_id")).alias("_nearest"),
    )
    shown = materialize(
        top.select("query_id", "rank", "parent_asin", "title", SCORE)
        .join(evidence, ["query_id", "parent_asin"])
        .select("query_id", "rank", "parent_asin", "title", SCORE, "hits", "_nearest.review_id", "_nearest.distance")
    )
    ids = shown.select("review_id").distinct()
    texts = reviews.join(ids, "review_id", "left_semi").groupBy("review_id").agg(F.first("text").alias("review_text"))
    return shown.join(texts, "review_id", "left").select(*shown.columns, "review_text")


def compare_catalogs(
    searches: DataFrame, vectors: DataFrame, old: DataFrame, new: DataFrame, k: int = K, n: int = TOP_N, dim: int = DIM
) -> DataFrame:
    """Rank and score of each search's top ``n`` products under two catalogs of distinct products.

    One search serves both. A side where the product is not among the ``n`` is null.
    """
    hits = materialize(knn_hits(valid_queries(searches, dim), vectors, k, dim))

    def side(catalog: DataFrame, name: str) -> DataFrame:
        top = rank_candidates(candidate_products(hits, catalog), n)
        return top.select("query_id", "parent_asin", F.col("rank").alias(f"{name}_rank"), F.col(SCORE).alias(f"{name}_score"))

    both = side(old, "old").join(side(new, "new"), ["query_id", "parent_asin"], "full")
    return both.select("query_id", "parent_asin", "old_rank", "new_rank", "old_score", "new_score")


def recommend(
    searches: DataFrame,
    vectors: DataFrame,
    catalog: DataFrame,
    query_id,
    k: int = K,
    n: int | None = TOP_N,
    dim: int = DIM,
) -> DataFrame:
    """Top ``n`` products for one search (an id or an id ``Column``); an invalid vector
    gives no rows."""
    one = searches.where(F.col("query_id") == F.lit(query_id))
    return recommend_batch(one, vectors, catalog, k, n, dim)


def recommend_like_review(
    vectors: DataFrame,
    catalog: DataFrame,
    review_id,
    k: int = K,
    n: int | None = TOP_N,
    dim: int = DIM,
) -> DataFrame:
    """Use a stored review's vector (an id or an id ``Column``) as the query; it may
    find itself."""
    query = (
        vectors.where((F.col("review_id") == F.lit(review_id)) & is_valid_vector("embedding", dim))
        .select(F.col("review_id").alias("query_id"), "embedding")
        .limit(1)
    )
    hits = knn_hits(query, vectors, k, dim)
    cands = candidate_products(hits, catalog)
    ranked = rank_candidates(cands, n)
    return ranked.withColumnRenamed("query_id", "query_review_id")


def first_valid_query_id(searches: DataFrame, dim: int = DIM):
    """Smallest ``query_id`` whose vector is valid, as a scalar subquery ``Column``
    (null when there is none); it is evaluated inside the plan that uses it."""
    return valid_queries(searches, dim).agg(F.min("query_id")).scalar()


def first_valid_review_id(vectors: DataFrame, dim: int = DIM):
    """Smallest ``review_id`` with a valid stored vector, as a scalar subquery ``Column``."""
    return vectors.where(is_valid_vector("embedding", dim)).agg(F.min("review_id")).scalar()


# Reference SQL (DuckDB dialect) for the search jobs, over views named after the
# tables. It states each result by brute force: every query against every stored
# vector, so it is only meant for small test tables.

_VALID_SQL = (
    "({v} IS NOT NULL AND len({v}) = 384 AND "
    "len(list_filter({v}, lambda x: x IS NULL OR NOT isfinite(x))) = 0)"
)

_HITS_SQL = f"""
q AS (
    SELECT query_id, embedding FROM search_requests WHERE {_VALID_SQL.format(v="embedding")}
),
v AS (
    SELECT review_id, parent_asin, embedding FROM review_vectors
    WHERE {_VALID_SQL.format(v="embedding")}
),
d AS (
    SELECT q.query_id, v.review_id, v.parent_asin,
           list_sum(list_transform(list_zip(q.embedding, v.embedding),
               lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE))) AS distance
    FROM q CROSS JOIN v
),
hits AS (
    SELECT query_id, review_id, parent_asin, distance,
           row_number() OVER (PARTITION BY query_id ORDER BY distance, review_id) AS hit_rank
    FROM d QUALIFY hit_rank <= 100
)"""

_CATALOG_COLUMNS_SQL = (
    "parent_asin, main_category, title, average_rating, rating_number, features, description, "
    "price, images, videos, store, categories, details"
)

_RANK_SQL = f"""
keys AS (SELECT DISTINCT query_id, parent_asin FROM hits),
cands AS (
    SELECT k.query_id, p.* FROM keys k JOIN product_records p ON p.parent_asin = k.parent_asin
),
priors AS (
    SELECT query_id,
           quantile_cont(CASE WHEN isnan(average_rating) THEN NULL ELSE average_rating END, 0.25) AS c,
           median(rating_number::DOUBLE) AS m
    FROM cands GROUP BY query_id
),
scored AS (
    SELECT cands.*,
           (CASE WHEN isnan(average_rating) THEN NULL ELSE average_rating END * rating_number
             + priors.c * priors.m) / NULLIF(rating_number + priors.m, 0) AS score
    FROM cands JOIN priors USING (query_id)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id
                                 ORDER BY score DESC NULLS LAST, parent_asin) AS rank
    FROM scored
)"""

KNN_BATCH_SQL = f"""
WITH {_HITS_SQL}
SELECT query_id, hit_rank::INTEGER AS hit_rank, review_id, parent_asin, distance FROM hits
"""

KNN_SINGLE_SQL = f"""
WITH {_HITS_SQL}
SELECT query_id, hit_rank::INTEGER AS hit_rank, review_id, parent_asin, distance FROM hits
WHERE query_id = (SELECT min(query_id) FROM q)
"""

RECOMMEND_BATCH_SQL = f"""
WITH {_HITS_SQL}, {_RANK_SQL}
SELECT query_id, rank::INTEGER AS rank, score AS bayes_average_rating, {_CATALOG_COLUMNS_SQL}
FROM ranked WHERE rank <= 5
"""

RECOMMEND_SQL = f"""
WITH {_HITS_SQL}, {_RANK_SQL}
SELECT query_id, rank::INTEGER AS rank, score AS bayes_average_rating, {_CATALOG_COLUMNS_SQL}
FROM ranked WHERE rank <= 5 AND query_id = (SELECT min(query_id) FROM q)
"""

DISTINCT_HIT_PRODUCTS_SQL = f"""
WITH {_HITS_SQL},
per AS (
    SELECT query_id, parent_asin, min(hit_rank)::INTEGER AS first_hit_rank,
           count(*)::INTEGER AS hits
    FROM hits GROUP BY query_id, parent_asin
)
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY first_hit_rank)::INTEGER
       AS product_order
FROM per
"""

CANDIDATE_PRODUCTS_SQL = f"""
WITH {_HITS_SQL}, {_RANK_SQL}
SELECT query_id, {_CATALOG_COLUMNS_SQL} FROM cands
"""

RATING_PRIORS_SQL = f"""
WITH {_HITS_SQL}, {_RANK_SQL},
hp AS (SELECT query_id, count(DISTINCT parent_asin)::INTEGER AS hit_products FROM hits GROUP BY 1),
cp AS (
    SELECT query_id, count(*)::INTEGER AS candidates,
           count(CASE WHEN isnan(average_rating) THEN NULL ELSE average_rating END)::INTEGER AS rated,
           quantile_cont(CASE WHEN isnan(average_rating) THEN NULL ELSE average_rating END, 0.25)
               AS prior_mean,
           median(rating_number::DOUBLE) AS prior_weight
    FROM cands GROUP BY 1
)
SELECT hp.query_id, hp.hit_products, coalesce(cp.candidates, 0)::INTEGER AS candidates,
       coalesce(cp.rated, 0)::INTEGER AS rated, cp.prior_mean, cp.prior_weight
FROM hp LEFT JOIN cp USING (query_id)
"""

ATTACH_HIT_REVIEWS_SQL = f"""
WITH {_HITS_SQL},
r AS (
    SELECT DISTINCT review_id, rating, title, text, user_id, reviewed_at FROM review_records
)
SELECT h.query_id, h.hit_rank::INTEGER AS hit_rank, h.review_id, h.parent_asin, h.distance,
       r.rating, r.title, r.text, r.user_id, r.reviewed_at
FROM hits h LEFT JOIN r USING (review_id)
"""

RECOMMEND_LIKE_REVIEW_SQL = f"""
WITH v AS (
    SELECT review_id, parent_asin, embedding FROM review_vectors
    WHERE {_VALID_SQL.format(v="embedding")}
),
q AS (
    SELECT DISTINCT review_id AS query_id, embedding FROM v
    WHERE review_id = (SELECT min(review_id) FROM v)
),
d AS (
    SELECT q.query_id, v.review_id, v.parent_asin,
           list_sum(list_transform(list_zip(q.embedding, v.embedding),
               lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE))) AS distance
    FROM q CROSS JOIN v
),
hits AS (
    SELECT query_id, review_id, parent_asin, distance,
           row_number() OVER (PARTITION BY query_id ORDER BY distance, review_id) AS hit_rank
    FROM d QUALIFY hit_rank <= 100
), {_RANK_SQL}
SELECT query_id AS query_review_id, rank::INTEGER AS rank, score AS bayes_average_rating,
       {_CATALOG_COLUMNS_SQL}
FROM ranked WHERE rank <= 5
"""
