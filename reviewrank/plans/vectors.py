"""Jobs over the stored review vectors: validity, per-batch counts, normalisation,
batch reads and overlaps between embedding runs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.functions.vectors import DIM, is_valid_vector, l2_normalize, vector_class
from reviewrank.sources.parquet import read_back, write_parquet

VECTOR_COLUMNS = ["review_id", "parent_asin", "embedding", "batch"]


def valid_vectors(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """Rows whose embedding has exactly ``dim`` finite, non-null elements; unchanged."""
    return vectors.where(is_valid_vector("embedding", dim))


def vector_stats(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """Per batch: rows, and how many are null, of the wrong length, non-finite or valid."""
    cls = vector_class("embedding", dim)

    def n(name: str):
        return F.count_if(cls == F.lit(name)).alias(name)

    return vectors.groupBy("batch").agg(
        F.count(F.lit(1)).alias("rows"),
        n("null").alias("null_vectors"),
        n("wrong_length").alias("wrong_length"),
        n("non_finite").alias("non_finite"),
        n("valid").alias("valid_rows"),
    )


def normalize_vectors(searches: DataFrame, dim: int = DIM) -> DataFrame:
    """Valid search vectors scaled to unit length; a zero vector gives null."""
    return searches.where(is_valid_vector("embedding", dim)).select(
        "query_id", l2_normalize("embedding").alias("embedding")
    )


def read_vector_batches(vectors: DataFrame, batches: Iterable[int] | None = None) -> DataFrame:
    """Rows of the chosen batches (all by default), unchanged; a partition filter on
    ``batch`` prunes the other batches' files when the store is partitioned."""
    if batches is None:
        return vectors.select(*VECTOR_COLUMNS)
    wanted = sorted(set(int(b) for b in batches))
    return vectors.where(F.col("batch").isin(wanted)).select(*VECTOR_COLUMNS)


def vector_batch_overlaps(vectors: DataFrame) -> DataFrame:
    """Reviews stored in two or more rows: copies, their batches and whether all
    copies hold the same vector (null equals null, NaN equals NaN)."""
    grouped = vectors.groupBy("review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_set("batch")).alias("batches"),
        F.count("embedding").alias("_present"),
        F.min("embedding").alias("_lo"),
        F.max("embedding").alias("_hi"),
    )
    same = (F.col("_present") == 0) | (
        (F.col("_present") == F.col("copies")) & F.col("_lo").eqNullSafe(F.col("_hi"))
    )
    return grouped.where(F.col("copies") >= 2).select(
        "review_id", "copies", "batches", same.alias("same_vector")
    )


def repair_vector_store(vectors: DataFrame, path: str, dim: int = DIM) -> DataFrame:
    """Store one row per review at ``path``, split by batch, and read it back.

    Of a review's rows, one with a valid vector is preferred, then the smallest batch.
    """
    order = F.struct(~is_valid_vector("embedding", dim), "batch", "parent_asin", "embedding")
    best = vectors.groupBy("review_id").agg(F.min_by(F.struct("parent_asin", "embedding", "batch"), order).alias("_b"))
    rows = best.select("review_id", "_b.*").repartitionByRange("batch", "review_id")
    write_parquet(rows, path, partition_by=["batch"])
    return read_back(vectors.sparkSession, path, VECTOR_COLUMNS)


REPAIR_VECTOR_STORE_SQL = """
SELECT review_id, parent_asin, embedding, batch FROM review_vectors
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY
    coalesce(len(embedding) = 384 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0, false) DESC,
    batch) = 1
"""

# Reference SQL (DuckDB dialect) for the vector jobs, over views named after the tables.

_VALID = (
    "embedding IS NOT NULL AND len(embedding) = 384 "
    "AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"
)

VALID_VECTORS_SQL = f"SELECT review_id, parent_asin, embedding, batch FROM review_vectors WHERE {_VALID}"

VECTOR_STATS_SQL = f"""
SELECT batch, count(*)::BIGINT AS rows,
       count_if(embedding IS NULL)::BIGINT AS null_vectors,
       count_if(embedding IS NOT NULL AND len(embedding) <> 384)::BIGINT AS wrong_length,
       count_if(embedding IS NOT NULL AND len(embedding) = 384 AND NOT ({_VALID}))::BIGINT
           AS non_finite,
       count_if({_VALID})::BIGINT AS valid_rows
FROM review_vectors GROUP BY batch
"""

NORMALIZE_VECTORS_SQL = f"""
WITH q AS (
    SELECT query_id, embedding,
           sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS norm
    FROM search_requests WHERE {_VALID}
)
SELECT query_id,
       CASE WHEN norm > 0 THEN list_transform(embedding, lambda x: (x::DOUBLE / norm)::FLOAT) END
           AS embedding
FROM q
"""

READ_VECTOR_BATCHES_SQL = "SELECT review_id, parent_asin, embedding, batch FROM review_vectors"

VECTOR_BATCH_OVERLAPS_SQL = """
SELECT review_id, count(*)::BIGINT AS copies, list_sort(list_distinct(list(batch))) AS batches,
       count(DISTINCT coalesce(embedding::VARCHAR, '<null>')) = 1 AS same_vector
FROM review_vectors GROUP BY review_id HAVING count(*) >= 2
"""
