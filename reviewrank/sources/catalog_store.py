"""A stored catalog that feeds are merged into, one part at a time.

A hash of its key puts a product into a part. A merge writes the parts that a feed touches
anew, as a version of its own, and then lists them in a log. Readers take each part's newest
listed version. No file is ever replaced, so a crash at any point leaves the catalog as it
was, and parts without new lines are neither read nor written.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewrank.session import materialize
from reviewrank.sources import feed as feed_source
from reviewrank.sources.parquet import write_parquet
from reviewrank.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA

#: Parts of a new store. More parts leave more of a large catalog untouched by a small feed.
PARTS = 64

_LOG = "version bigint, parts int, touched array<int>"
_STORED = T.StructType(
    [*CATALOG_SCHEMA.fields, T.StructField("_received_at", T.TimestampType()), T.StructField("_line_no", T.LongType())]
)
_REST = [c for c in CATALOG_COLUMNS if c != "parent_asin"]


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("parent_asin"), F.lit(parts)).cast("int")


def _versions(spark: SparkSession, root: str) -> tuple[int, dict[int, int]]:
    """The store's number of parts, and the newest version of each part that has rows."""
    log = spark.read.schema(_LOG).parquet(f"{root}/log")
    listed = log.select("version", "parts", F.explode_outer("touched").alias("part"))
    # At most one row for each part, however many versions there are.
    rows = listed.groupBy("parts", "part").agg(F.max("version").alias("version")).collect()
    return rows[0].parts, {r.part: r.version for r in rows if r.part is not None}


def _read(spark: SparkSession, root: str, versions: dict[int, int]) -> DataFrame:
    """Catalog rows of the given parts, with the arrival and number of the feed line behind each."""
    if not versions:
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).parquet(*[f"{root}/version={v}/part={p}" for p, v in versions.items()])


def _write(rows: DataFrame, root: str, parts: int) -> None:
    """Write ``rows``, whole parts, as a new version, which counts once it is in the log."""
    spark, version = rows.sparkSession, time.time_ns()
    path = f"{root}/version={version}"
    # Rebalancing gives a small part one file and splits a large one.
    write_parquet(rows.withColumn("part", _part(parts)).hint("rebalance", F.col("part")), path, partition_by=["part"])
    touched = [r.part for r in spark.read.schema("part int").parquet(path).distinct().collect()]
    spark.createDataFrame([(version, parts, touched)], _LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def stage(catalog: DataFrame, root: str, parts: int = PARTS) -> None:
    """Start a store at ``root`` from ``catalog``, one row per product; any feed line is newer than these rows."""
    rows = catalog.dropDuplicates(["parent_asin"]).select(
        *CATALOG_COLUMNS,
        F.lit(None).cast("timestamp").alias("_received_at"),
        F.lit(None).cast("bigint").alias("_line_no"),
    )
    _write(rows, root, parts)


def read(spark: SparkSession, root: str) -> DataFrame:
    """The stored catalog: one row per product, 13 columns."""
    return _read(spark, root, _versions(spark, root)[1]).select(*CATALOG_COLUMNS)


def merge(spark: SparkSession, root: str, lines: DataFrame) -> None:
    """Merge good feed lines into the store: per product the newest line replaces or inserts its row.

    A line older than the one behind the stored row changes nothing, so the order of
    merges does not matter and merging the same lines again changes nothing.
    """
    parts, versions = _versions(spark, root)
    newest = feed_source.newest_per_product(lines).select(
        *CATALOG_COLUMNS, F.col("received_at").alias("_received_at"), F.col("line_no").alias("_line_no")
    )
    newest = materialize(newest)
    touched = {r.part for r in newest.select(_part(parts).alias("part")).distinct().collect()}
    if not touched:
        return
    stored = _read(spark, root, {p: v for p, v in versions.items() if p in touched})
    row = F.struct(*_REST, "_received_at", "_line_no")
    age = F.struct(F.col("_received_at").isNotNull(), "_received_at", "_line_no")
    best = stored.unionByName(newest).groupBy("parent_asin").agg(F.max_by(row, age).alias("row"))
    _write(best.select("parent_asin", "row.*").select(*newest.columns), root, parts)
