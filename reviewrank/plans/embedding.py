"""Embedding jobs: review texts and search texts to vectors, stored in batches, and
text search end to end.

Review vectors are unit length (the search compares them by squared L2 distance,
which for unit vectors orders like cosine similarity); query vectors are left
unscaled, since scaling the query does not change which reviews are nearest.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reviewrank.functions.encoders import embed_text, hash_embed
from reviewrank.operators.partitioning import spread
from reviewrank.plans import search
from reviewrank.plans.reviews import row_slice, with_row_index
from reviewrank.sources.parquet import write_parquet, write_vector_batch
from reviewrank.sources.tables import VECTOR_SCHEMA

BATCH_SIZE = 50_000

_log = logging.getLogger(__name__)

VECTOR_COLUMNS = [f.name for f in VECTOR_SCHEMA.fields]


def embed_reviews_hashing(reviews: DataFrame, dim: int = 384) -> DataFrame:
    """Every review row as ``review_id, parent_asin`` and its unit hashing vector."""
    rows = spread(reviews.select("review_id", "parent_asin", "text"))
    return rows.select("review_id", "parent_asin", hash_embed("text", dim, True).alias("embedding"))


def embed_queries_hashing(searches: DataFrame, dim: int = 384) -> DataFrame:
    """Every search as ``query_id`` and its hashing token counts, not normalised."""
    return searches.select("query_id", hash_embed("text", dim, False).alias("embedding"))


def recommend_text_hashing(
    searches: DataFrame,
    reviews: DataFrame,
    catalog: DataFrame,
    k: int = search.K,
    n: int | None = search.TOP_N,
    dim: int = 384,
) -> DataFrame:
    """Text search with the hashing encoder on both sides, then the Bayesian ranking."""
    # Null vectors (no tokens) are skipped by the search itself.
    corpus = embed_reviews_hashing(reviews, dim)
    queries = embed_queries_hashing(searches, dim).where(F.col("embedding").isNotNull())
    hits = search.knn_hits(queries, corpus, k, dim)
    cands = search.candidate_products(hits, catalog)
    return search.rank_candidates(cands, n)


def batched_reviews(reviews: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """``review_id, parent_asin, text, batch`` with ``batch = row_index div batch_size``,
    ``row_index`` counting all rows (re-deliveries included) in review_id order."""
    indexed = with_row_index(reviews.select("review_id", "parent_asin", "text"))
    return indexed.select(
        "review_id",
        "parent_asin",
        "text",
        F.floor(F.col("row_index") / F.lit(batch_size)).cast("int").alias("batch"),
        "row_index",
    )


def embed_reviews(
    reviews: DataFrame,
    encoder_factory,
    path: str,
    batch_size: int = BATCH_SIZE,
    observation: Observation | None = None,
) -> DataFrame:
    """Embed every review text into unit vectors and store them partitioned by batch.

    All batches run in one job; rows keep the range partitioning of the numbering, so
    the encoder runs on every executor at once. The rows processed and the null
    vectors are counted by the same pass that writes (in ``observation`` if given)
    and logged. Returns the store read back.
    """
    embedded = embed_text(batched_reviews(reviews, batch_size), encoder_factory, normalize=True)
    observation = observation or Observation("embedded_reviews")
    out = embedded.select(*VECTOR_COLUMNS).observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("embedding").isNull()).alias("null_vectors"),
    )
    write_parquet(out, path, partition_by=["batch"])
    counts = observation.get
    _log.info("embedded %s rows, %s null vectors", counts.get("rows"), counts.get("null_vectors"))
    return reviews.sparkSession.read.parquet(path).select(*VECTOR_COLUMNS)


def embed_review_batch(
    reviews: DataFrame, encoder_factory, path: str, b: int, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Embed the rows of batch ``b`` and overwrite that batch only.

    Only the batch's key span of the review table is read (see ``row_slice``).
    Dynamic partition overwrite replaces ``batch=b`` and leaves every other batch's
    files untouched, so a stopped run restarts batch by batch. A batch past the last
    row writes nothing. Returns batch ``b`` read back.
    """
    rows = row_slice(
        reviews.select("review_id", "parent_asin", "text"), b * batch_size, (b + 1) * batch_size
    ).withColumn("batch", F.lit(b).cast("int"))
    spark = reviews.sparkSession
    if rows.isEmpty():
        return spark.createDataFrame([], VECTOR_SCHEMA)
    embedded = embed_text(rows, encoder_factory, normalize=True).select(*VECTOR_COLUMNS)
    write_parquet(embedded, path, partition_by=["batch"], dynamic=True)
    return spark.read.parquet(path).where(F.col("batch") == F.lit(b)).select(*VECTOR_COLUMNS)


def embed_review_batch_hashing(
    reviews: DataFrame, path: str, b: int, batch_size: int = BATCH_SIZE, dim: int = 384
) -> DataFrame:
    """Store the hashing vectors of batch ``b`` and leave the files of other batches as they are.

    Returns batch ``b`` read back; one past the last row gives no rows and writes nothing.
    """
    spark, observation = reviews.sparkSession, Observation("embedded_batch")
    rows = row_slice(reviews.select("review_id", "parent_asin", "text"), b * batch_size, (b + 1) * batch_size)
    if rows.isEmpty():
        return spark.createDataFrame([], VECTOR_SCHEMA)
    embedded = embed_reviews_hashing(rows, dim).observe(observation, F.count(F.lit(1)).alias("rows"))
    write_vector_batch(embedded, path, b)
    _log.info("embedded %s rows of batch %s", observation.get["rows"], b)
    return spark.read.parquet(path).where(F.col("batch") == F.lit(b)).select(*VECTOR_COLUMNS)


def embed_queries(searches: DataFrame, encoder_factory) -> DataFrame:
    """Every search as ``query_id`` and the model vector of its text, not normalised."""
    rows = spread(searches.select("query_id", "text"))
    return embed_text(rows, encoder_factory, normalize=False).select(
        "query_id", "embedding"
    )


def recommend_text(
    searches: DataFrame,
    vectors: DataFrame,
    catalog: DataFrame,
    encoder_factory,
    k: int = search.K,
    n: int | None = search.TOP_N,
) -> DataFrame:
    """Encode each search text with the model, then search and rank as for vectors."""
    queries = embed_queries(searches, encoder_factory).where(F.col("embedding").isNotNull())
    return search.recommend_batch(queries, vectors, catalog, k, n)


# Reference SQL (DuckDB dialect) for the hashing encoder jobs, over views named after
# the tables.

_BUCKETS_SQL = (
    "list_transform(regexp_extract_all(lower({t}), '[a-z0-9]+'), "
    "lambda w: ('0x' || substr(md5(w), 1, 8))::BIGINT % 384)"
)

# Token count per bucket from a histogram of the row's buckets.
_COUNTS_SQL = "list_transform(range(0, 384), lambda i: coalesce(h[i], 0)::DOUBLE)"

EMBED_QUERIES_HASHING_SQL = f"""
WITH b AS (SELECT query_id, list_histogram({_BUCKETS_SQL.format(t="text")}) AS h FROM search_requests),
c AS (SELECT query_id, {_COUNTS_SQL} AS v, h IS NOT NULL AS n FROM b)
SELECT query_id, CASE WHEN n THEN list_transform(v, lambda x: x::FLOAT) END AS embedding
FROM c
"""

_UNIT_SQL = """
    CASE WHEN n THEN list_transform(v, lambda x: (x / sqrt(list_sum(list_transform(v, lambda y: y * y))))::FLOAT) END"""

EMBED_REVIEWS_HASHING_SQL = f"""
WITH b AS (
    SELECT review_id, parent_asin, list_histogram({_BUCKETS_SQL.format(t="text")}) AS h
    FROM review_records
),
c AS (SELECT review_id, parent_asin, {_COUNTS_SQL} AS v, h IS NOT NULL AS n FROM b)
SELECT review_id, parent_asin, {_UNIT_SQL} AS embedding FROM c
"""

RECOMMEND_TEXT_HASHING_SQL = f"""
WITH rb AS (
    SELECT review_id, parent_asin, list_histogram({_BUCKETS_SQL.format(t="text")}) AS h
    FROM review_records
),
rc AS (SELECT review_id, parent_asin, {_COUNTS_SQL} AS v, h IS NOT NULL AS n FROM rb),
corpus AS (SELECT review_id, parent_asin, {_UNIT_SQL} AS embedding FROM rc WHERE n),
qb AS (SELECT query_id, list_histogram({_BUCKETS_SQL.format(t="text")}) AS h FROM search_requests),
qc AS (SELECT query_id, {_COUNTS_SQL} AS v, h IS NOT NULL AS n FROM qb),
q AS (SELECT query_id, list_transform(v, lambda x: x::FLOAT) AS embedding FROM qc WHERE n),
d AS (
    SELECT q.query_id, corpus.review_id, corpus.parent_asin,
           list_sum(list_transform(list_zip(q.embedding, corpus.embedding),
               lambda p: (p[1]::DOUBLE - p[2]::DOUBLE) * (p[1]::DOUBLE - p[2]::DOUBLE))) AS distance
    FROM q CROSS JOIN corpus
),
hits AS (
    SELECT query_id, review_id, parent_asin, distance,
           row_number() OVER (PARTITION BY query_id ORDER BY distance, review_id) AS hit_rank
    FROM d QUALIFY hit_rank <= 100
), {search._RANK_SQL}
SELECT query_id, rank::INTEGER AS rank, score AS bayes_average_rating,
       parent_asin, main_category, title, average_rating, rating_number, features, description,
       price, images, videos, store, categories, details
FROM ranked WHERE rank <= 5
"""
