"""A store of review vectors in which batches are replaced as a whole.

Each write puts its batches into a folder of its own and then lists them in a log. Readers
take every batch's newest listed version. No file is ever replaced or removed, so a reader
sees an old or a new batch whole, also while a write runs or after one that stopped midway,
and can go back to an earlier state of the store.
"""

from __future__ import annotations

import time
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.sources.parquet import write_parquet
from reviewrank.sources.tables import VECTOR_SCHEMA

_LOG = "version bigint, batch int, rows bigint"
_COLUMNS = VECTOR_SCHEMA.fieldNames()


def replace_batches(rows: DataFrame, root: str, emptied: Iterable[int] = ()) -> int:
    """Store ``rows``, whole batches, in place of the batches with their numbers; returns the new version.

    All batches of one call change at once. ``emptied`` names batches that have no rows any
    more. A null ``batch`` is an error, as no later write could replace it.
    """
    spark, version = rows.sparkSession, time.time_ns()
    path = f"{root}/version={version}"
    known = F.when(F.col("batch").isNull(), F.raise_error(F.lit("a vector row has no batch"))).otherwise(F.col("batch"))
    # Rebalancing gives a small batch one file and splits a large one.
    dealt = rows.select(*[F.col(c) for c in _COLUMNS if c != "batch"], known.cast("int").alias("batch"))
    write_parquet(dealt.hint("rebalance", F.col("batch")), path, partition_by=["batch"])
    written = spark.read.schema(VECTOR_SCHEMA).parquet(path).groupBy("batch").agg(F.count(F.lit(1)).alias("rows"))
    none = spark.createDataFrame([(b, 0) for b in emptied], "batch int, rows bigint").join(written, "batch", "left_anti")
    entries = written.unionByName(none).select(F.lit(version).alias("version"), "batch", "rows")
    # One file, which appears at once, makes the write count.
    entries.coalesce(1).write.mode("append").parquet(f"{root}/log")
    return version


def history(spark: SparkSession, root: str) -> DataFrame:
    """Every listed write: ``version``, ``batch`` and ``rows``."""
    return spark.read.schema(_LOG).parquet(f"{root}/log")


def read(spark: SparkSession, root: str, batches: Iterable[int] | None = None, version: int | None = None) -> DataFrame:
    """Rows of the chosen ``batches`` (all by default), as the store was after ``version`` (now by default).

    The files are chosen when this is called; later writes do not change the result.
    """
    log = history(spark, root)
    if version is not None:
        log = log.where(F.col("version") <= version)
    if batches is not None:
        log = log.where(F.col("batch").isin([int(b) for b in batches]))
    newest = log.groupBy("batch").agg(F.max_by(F.struct("version", "rows"), "version").alias("last"))
    # One row for each batch, which holds tens of thousands of vectors.
    found = newest.where("last.rows > 0").select("batch", "last.version").collect()
    if not found:
        return spark.createDataFrame([], VECTOR_SCHEMA)
    paths = [f"{root}/version={r.version}/batch={r.batch}" for r in found]
    return spark.read.option("basePath", root).schema(VECTOR_SCHEMA).parquet(*paths).select(*_COLUMNS)
