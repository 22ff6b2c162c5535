"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Spread rows over every core before a compute-heavy step (an encoder, a search).

    Small inputs often arrive as one or two large file splits and would run on as
    many cores. When ``df`` has fewer partitions than ``per_core`` times the
    cluster's default parallelism it is repartitioned round-robin to that many; a
    large input already has more splits than cores and is left as it is, with no
    shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism * per_core
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
