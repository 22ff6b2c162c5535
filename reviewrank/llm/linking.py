"""Linking similar rows into components without a group that one task must hold.

Candidate rows share a bucket. A bucket with more rows than a limit is cut into parts,
and each pair of parts is a task's work of its own, so no pair is lost and none is
compared twice. A task returns a row per linked member, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewrank.session import materialize

#: Rows of a bucket that are compared in one piece.
PART_ROWS = 4096


def large_buckets(rows: DataFrame, bucket: list[str], part_rows: int = PART_ROWS) -> DataFrame:
    """Buckets with more than ``part_rows`` rows, and the ``_parts`` to cut them into."""
    large = rows.groupBy(*bucket).count().where(F.col("count") > part_rows)
    return large.select(*bucket, F.ceil(F.col("count") / part_rows).cast("int").alias("_parts"))


def deal_buckets(
    rows: DataFrame, bucket: list[str], node: str, part_rows: int = PART_ROWS, large: DataFrame | None = None
) -> DataFrame:
    """Shuffle ``rows`` by ``bucket``, sorted, adding ``_low``, ``_high`` (a pair of parts) and ``_part``.

    ``large`` is the result of ``large_buckets``, if it is stored. Then Spark knows its size, and
    need not shuffle wide rows to join them with it.
    """
    large = large_buckets(rows, bucket, part_rows) if large is None else large
    parts = F.coalesce("_parts", F.lit(1))
    dealt = (
        rows.join(large, bucket, "left")
        .withColumn("_part", F.pmod(F.xxhash64(node), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("_low", F.least("_part", "_other"))
        .withColumn("_high", F.greatest("_part", "_other"))
    )
    group = [*bucket, "_low", "_high"]
    return dealt.select(*rows.columns, "_low", "_high", "_part").repartition(*group).sortWithinPartitions(*group)


def whole_buckets(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut sorted batches into tables of complete buckets, with the end of each row's bucket."""
    held: list[pa.RecordBatch] = []

    def table(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
        t = pa.Table.from_batches(batches).combine_chunks()
        return t, _ends(t)

    def _ends(t: pa.Table) -> np.ndarray:
        keys = [t[c].to_numpy() for c in group]
        change = np.zeros(t.num_rows, bool)
        for k in keys:
            change[1:] |= k[1:] != k[:-1]
        starts = np.flatnonzero(change)
        return np.append(starts, t.num_rows)[np.cumsum(change)]

    for batch in batches:
        if not batch.num_rows:
            continue
        last = [batch.column(c)[batch.num_rows - 1].as_py() for c in group]
        if held and [held[0].column(c)[0].as_py() for c in group] == last:
            held.append(batch)
            continue
        t, ends = table([*held, batch])
        cut = int(np.searchsorted(ends, t.num_rows))
        if cut:
            yield t.slice(0, cut), ends[:cut]
        held = t.slice(cut).to_batches()
    if held:
        yield table(held)


def pairs_within(ends: np.ndarray, low: np.ndarray, high: np.ndarray, part: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of rows of a bucket, as arrays of row numbers; pairs of two parts only where the parts differ."""
    i, step = np.arange(len(ends)), 1
    while len(i := i[i + step < ends[i]]):
        keep = (low[i] == high[i]) | (part[i] != part[i + step])
        yield i[keep], i[keep] + step
        step += 1


def forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest row number that each of ``n`` rows reaches over the links ``a``-``b``."""
    root = np.arange(n)
    while True:
        x, y = root[a], root[b]
        if not (apart := x != y).any():
            return root
        np.minimum.at(root, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (root != (further := root[root])).any():
            root = further


def connected_components(links: DataFrame) -> DataFrame:
    """Components of the graph ``links`` (``a``, ``b``): ``node`` and ``component``, its smallest node.

    Links are rewired towards smaller neighbours in turns until every component is a star.
    Only aggregates and joins with one row per node are used, and each turn is written to
    the checkpoint folder. Nodes without links to others are not returned.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m"))
        large = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(nearest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = materialize(small.select("e.a", F.col("e.m").alias("b")).where("a != b").distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
