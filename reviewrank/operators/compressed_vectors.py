"""Vectors stored as 8-bit codes, and an exact search that needs few full vectors.

An element is a whole number from -127 to 127 times the vector's scale. The distance between
a vector and this stand-in is stored as its error, so a search vector's distance to the
stand-in, less or plus the error, bounds its distance to the vector. A search first reads
the codes, a quarter of the vectors' size. Only rows that may be nearer than the k-th
smallest upper bound can be hits, and only for them exact distances are computed.

The store keeps the codes in blocks, as the search uses them, so each search reads them as
they are. A new store is a new version that counts once it is in the log.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewrank.functions.vectors import DIM, is_valid_vector, squared_l2
from reviewrank.operators.knn import BLOCK_ROWS, _matrix, pack_queries
from reviewrank.session import materialize

_BLOCKS = (
    "review_id array<bigint>, batch array<int>, parent_asin array<string>, codes array<array<tinyint>>,"
    " scale array<double>, error array<double>"
)
_COLUMNS = ["review_id", "batch", "parent_asin", "codes", "scale", "error"]


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, scales and errors of the rows of ``x``, in double."""
    scale = np.abs(x).max(axis=1) / 127
    codes = np.rint(x / np.where(scale > 0, scale, 1)[:, None])
    # Rounded up, so that the bound holds for the exact distance.
    error = np.sqrt(np.square(x - codes * scale[:, None]).sum(axis=1)) * (1 + 1e-9)
    return codes.astype(np.int8), scale, error


def write_codes(vectors: DataFrame, path: str, dim: int = DIM) -> DataFrame:
    """Store the valid vectors' codes at ``path``, in place of an earlier version there, and read them back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in (whole.slice(at, BLOCK_ROWS) for at in range(0, whole.num_rows, BLOCK_ROWS)):
                x = b["embedding"].flatten().to_numpy().astype(np.float64).reshape(-1, dim)
                codes, scale, error = encode(x)
                ends = pa.array(np.arange(0, codes.size + 1, dim), pa.int32())
                columns = [b["review_id"], b["batch"], b["parent_asin"], pa.ListArray.from_arrays(ends, pa.array(codes.ravel()))]
                one = pa.array([0, b.num_rows], pa.int32())
                lists = [pa.ListArray.from_arrays(one, c) for c in [*columns, pa.array(scale), pa.array(error)]]
                yield pa.RecordBatch.from_arrays(lists, names=_COLUMNS)

    spark, version = vectors.sparkSession, time.time_ns()
    rows = vectors.where(is_valid_vector("embedding", dim)).select("review_id", "batch", "parent_asin", "embedding")
    rows.mapInArrow(run, _BLOCKS).write.parquet(f"{path}/version={version}")
    spark.createDataFrame([(version,)], "version bigint").coalesce(1).write.mode("append").parquet(f"{path}/log")
    return read_codes(spark, path)


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    version = spark.read.schema("version bigint").parquet(f"{path}/log").agg(F.max("version")).first()[0]
    return spark.read.schema(_BLOCKS).parquet(f"{path}/version={version}")


def read_codes(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version at ``path``, one row per vector."""
    return _read_blocks(spark, path).select(F.inline(F.arrays_zip(*_COLUMNS))).select(*_COLUMNS)


class _Bounds:
    """Rows that may be among the ``k`` nearest of each of ``queries``, by the bounds seen so far."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.upper = np.full((queries, k), np.inf)
        self.rows: list[tuple[np.ndarray, ...]] = []
        self.held = 0

    def offer(self, low: np.ndarray, high: np.ndarray, ids: np.ndarray, batches: np.ndarray) -> None:
        self.upper = np.partition(np.hstack([self.upper, high]), self.k - 1, axis=1)[:, : self.k]
        q, r = np.nonzero(low <= self.upper[:, -1:])
        self.rows.append((q, ids[r], batches[r], low[q, r], high[q, r]))
        self.held += len(q)
        if self.held > 4 * self.upper.size:
            self.rows = [self.found()]
            self.held = len(self.rows[0][0])

    def found(self) -> tuple[np.ndarray, ...]:
        columns = tuple(map(np.concatenate, zip(*self.rows)))
        near = columns[3] <= self.upper[columns[0], -1]
        return tuple(c[near] for c in columns)


def candidates(spark: SparkSession, path: str, queries: DataFrame, k: int = 100, dim: int = DIM) -> DataFrame:
    """Stored rows that may be among the ``k`` nearest of each query: ``query_id``, ``review_id`` and ``batch``.

    ``queries`` has ``query_id`` and a valid ``embedding``. All true hits are among the rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, bounds, query_ids, queries, squares = None, None, None, None, None

        def found() -> pa.RecordBatch:
            q, ids, batch, low, high = bounds.found()
            columns = [query_ids[q], ids, batch, low, high]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "review_id", "batch", "low", "high"])

        for b in batches:
            for i in range(b.num_rows):
                if b["block"][i].as_py() != block:
                    if bounds:
                        yield found()
                    block, query_ids = b["block"][i].as_py(), b["query_ids"].slice(i, 1).flatten().to_numpy()
                    queries = _matrix(b["queries"][i].as_py(), len(query_ids), dim).astype(np.float64)
                    squares, bounds = np.square(queries).sum(1)[:, None], _Bounds(len(queries), k)
                ids, rows, scale, error = (b[c].slice(i, 1).flatten().to_numpy() for c in ("review_id", "batch", "scale", "error"))
                x = b["codes"].slice(i, 1).flatten().flatten().to_numpy().reshape(-1, dim) * scale[:, None]
                own = np.square(x).sum(1)
                distance = np.sqrt(np.maximum(squares + own - 2 * (queries @ x.T), 0))
                # The slack covers rounding where vectors are close.
                slack = error + 1e-7 * (1 + np.sqrt(squares) + np.sqrt(own))
                bounds.offer(distance - slack, distance + slack, ids, rows)
        if bounds:
            yield found()

    blocks = pack_queries(queries, "query_id", "embedding", dim).drop("group")
    # The hint keeps Spark from broadcasting a side, whose size is not known to be small.
    pairs = blocks.hint("shuffle_replicate_nl").crossJoin(_read_blocks(spark, path).drop("parent_asin"))
    near = pairs.mapInArrow(run, "query_id bigint, review_id bigint, batch int, low double, high double")
    by_query = Window.partitionBy("query_id")
    place = F.row_number().over(by_query.orderBy("high"))
    limit = F.max(F.when(F.col("_place") == k, F.col("high"))).over(by_query)
    near = near.withColumn("_place", place).withColumn("_limit", limit)
    return near.where("_limit is null or low <= _limit").select("query_id", "review_id", "batch").distinct()


def search_codes(path: str, vectors: DataFrame, queries: DataFrame, k: int = 100, dim: int = DIM) -> DataFrame:
    """The exact ``k`` nearest rows of every query, from the codes at ``path`` and few of the ``vectors`` behind them.

    Returns what the search over full vectors returns, ties included.
    """
    queries = materialize(queries.where(is_valid_vector("embedding", dim)).select("query_id", "embedding"))
    near = candidates(vectors.sparkSession, path, queries, k, dim)
    full = vectors.where(is_valid_vector("embedding", dim)).select("review_id", "batch", "parent_asin", F.col("embedding").alias("_stored"))
    pairs = near.join(full, ["review_id", "batch"]).join(queries, "query_id")
    hits = pairs.select("query_id", "review_id", "parent_asin", squared_l2("_stored", "embedding").alias("distance"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "review_id"))
    return hits.withColumn("hit_rank", rank).where(F.col("hit_rank") <= k).select(
        "query_id", "hit_rank", "review_id", "parent_asin", "distance"
    )
