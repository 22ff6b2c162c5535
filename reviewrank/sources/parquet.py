"""Parquet sinks: compressed stores, range shards and per-batch overwrites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def parquet_options(level: int = 5, page_bytes: int = 1_048_576, group_rows: int = 100_000) -> dict:
    """Writer options: zstd at ``level``, data pages of ``page_bytes`` and row groups of
    at most ``group_rows`` rows."""
    return {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": str(level),
        "parquet.page.size": str(page_bytes),
        "parquet.block.row.count.limit": str(group_rows),
    }


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    level: int = 5,
    page_bytes: int = 1_048_576,
    group_rows: int = 100_000,
    dynamic: bool = False,
) -> None:
    """Write ``df`` as Parquet under one schema for every file.

    ``dynamic`` overwrites only the partitions present in ``df`` and leaves the others
    byte for byte as they were.
    """
    writer = df.write.mode(mode).options(**parquet_options(level, page_bytes, group_rows))
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_back(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a written store with ``columns`` in the given order."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c) for c in columns])


def write_vector_batch(df: DataFrame, path: str, batch: int) -> None:
    """Write ``df`` as batch ``batch`` of a vector store partitioned by ``batch``,
    replacing that batch only; the files of every other batch stay as they are."""
    rows = df.withColumn("batch", F.lit(batch).cast("int"))
    write_parquet(rows, path, partition_by=["batch"], dynamic=True)
