"""Dense row numbers over a sort order, without funnelling a group into one task.

``row_number()`` over a window holds a whole partition-by group in one task, and with
no partition-by clause the whole table. Here the table is sorted globally on the
full sort key instead (a range exchange), so a hot group is spread over many tasks;
each task numbers its rows locally and adds the row count of all earlier tasks (per
group), which is taken from a table of one row per (task, group).

The range-partitioned, locally sorted table is written to the shared checkpoint
folder first: range bounds are sampled, so the numbering and the counts must read
the same materialised layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewrank.session import materialize

# Largest (task, group) count table that is broadcast back to the rows.
_BROADCAST_ROWS = 2_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sorted_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "row_number",
    num_partitions: int | None = None,
    start: int = 1,
    weight: str | None = None,
    tiebreak: bool = True,
) -> DataFrame:
    """Add ``name``: ``start, start + 1, ...`` within each ``partition_by`` group in ``order_by`` order.

    Rows that tie on the whole order are numbered in either order. Group keys compare
    null-safely, so a null key forms one group. With ``weight`` (a count column) each
    row stands for that many positions and gets the first of them.

    ``tiebreak`` adds a unique last sort key so the range exchange can split rows
    that tie on the whole order (copies). It is taken from the row's position, which
    is stable when ``df`` reads files directly; pass ``tiebreak=False`` when the
    order is already unique, as for aggregated inputs coming out of a shuffle.
    """
    # A unique last key lets the range partitioner split rows that tie on the whole
    # order (copies of one row), however many there are.
    keys = [F.col(c).asc_nulls_first() for c in partition_by] + [_as_col(c) for c in order_by]
    tagged = df
    if tiebreak:
        keys.append(F.col("_tiebreak"))
        tagged = df.withColumn("_tiebreak", F.monotonically_increasing_id())
    if num_partitions is None:
        # A global sort: its range exchange is sized by the session (and coalesced by
        # adaptive execution), so the partition count follows the data.
        ordered = tagged.orderBy(*keys)
    else:
        ordered = tagged.repartitionByRange(num_partitions, *keys).sortWithinPartitions(*keys)
    ranged = ordered.withColumn("_task", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    ranged = materialize(ranged)
    groups = list(partition_by)
    size = F.lit(1) if weight is None else F.col(weight)
    if weight is not None:
        # Positions taken by the rows before each row within its own task.
        within = Window.partitionBy("_task", *groups).orderBy("_pos").rowsBetween(
            Window.unboundedPreceding, -1
        )
        ranged = ranged.withColumn("_pos", F.coalesce(F.sum(size).over(within), F.lit(0)))
    counts = ranged.groupBy("_task", *groups).agg(
        F.sum(size).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*[F.col(g) for g in groups]).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    renamed = {g: f"_group{i}" for i, g in enumerate(groups)}
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))
    ).select(
        F.col("_task").alias("_otask"),
        *[F.col(g).alias(r) for g, r in renamed.items()],
        "_offset",
        "_first",
    )
    # Without groups the table has one row per task; with groups it is checked.
    if not groups or counts.count() <= _BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    cond = [F.col("_task") == F.col("_otask")] + [
        F.col(g).eqNullSafe(F.col(r)) for g, r in renamed.items()
    ]
    joined = ranged.join(offsets, cond, "inner")
    number = (F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(start)).cast("bigint")
    return joined.select(*df.columns, number.alias(name))
