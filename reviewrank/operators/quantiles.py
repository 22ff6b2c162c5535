"""Exact percentiles of large tables by distributed selection.

Spark's own exact percentile gathers every distinct value in one task. Here each turn
splits the values in question at a few estimated percentiles, counts the parts and keeps
the part that holds the wanted rank. Estimates only decide where to split, so the result
is exact however far off they are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Values that may be sorted in one task.
FEW = 100_000
#: Accuracy of the estimates, and the distance of the outer splits from the wanted rank, as a share.
ACCURACY, MARGIN = 10_000, 0.001


@dataclass
class _Search:
    """The search for the value at ``rank`` (from 0) among the values between ``low`` and ``high``, both outside."""

    column: Column
    rank: int
    size: int
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def inside(self) -> Column:
        kept = F.lit(True)
        if self.low is not None:
            kept = kept & (self.column > self.low)
        if self.high is not None:
            kept = kept & (self.column < self.high)
        return F.when(kept, self.column)

    def narrow(self, splits: list[float], below: list[int], equal: list[int]) -> None:
        """Keep the part that holds the rank, given the values below and equal to each ascending split."""
        before = 0
        for split, less, same in zip(splits, below, equal):
            if self.rank < less:
                self.high, self.size = split, less - before
                break
            if self.rank < less + same:
                self.value = split
                return
            self.low, before = split, less + same
        else:
            self.size -= before
        self.rank -= before


def _row(df: DataFrame, columns: list[Column]) -> list:
    return list(df.agg(*[c.alias(f"c{i}") for i, c in enumerate(columns)]).first())


def _estimates(column: Column, share: float) -> Column:
    shares = [max(0.0, share - MARGIN), share, min(1.0, share + MARGIN)]
    return F.percentile_approx(column, shares, ACCURACY)


def exact_percentiles(df: DataFrame, wanted: list[tuple[Column, float]], few: int = FEW) -> list[float | None]:
    """The percentile of each (column, share) in ``wanted``, interpolated between neighbours.

    Equals Spark's ``percentile``. Nulls and NaNs do not count, and a column without other
    values gives None. ``df`` is read two to four times, so store it first if it is costly. No
    task holds more than ``few`` values.
    """
    columns = [F.nanvl(c.cast("double"), F.lit(None).cast("double")) for c, _ in wanted]
    shares = [share for _, share in wanted]
    first = _row(df, [*map(F.count, columns), *map(_estimates, columns, shares)])
    sizes, splits = first[: len(wanted)], first[len(wanted) :]
    searches: list[list[_Search]] = []
    for column, share, size in zip(columns, shares, sizes):
        place = (size - 1) * share
        ranks = sorted({math.floor(place), math.ceil(place)}) if size else []
        searches.append([_Search(column, rank, size) for rank in ranks])
    asked = [(s, sorted(set(found))) for group, found in zip(searches, splits) for s in group]
    while asked:
        counts = iter(_row(df, [
            F.count_if(test)
            for s, points in asked for p in points for test in (s.inside() < p, s.inside() == p)
        ]))
        for s, points in asked:
            pairs = [(next(counts), next(counts)) for _ in points]
            s.narrow(points, [a for a, _ in pairs], [b for _, b in pairs])
        left = [s for s, _ in asked if s.value is None]
        short = [s for s in left if s.size <= few]
        if short:
            found = _row(df, [F.sort_array(F.collect_list(s.inside()))[s.rank] for s in short])
            for s, value in zip(short, found):
                s.value = value
        left = [s for s in left if s.value is None]
        asked = []
        if left:
            found = _row(df, [_estimates(s.inside(), (s.rank + 0.5) / s.size) for s in left])
            asked = [(s, sorted(set(points))) for s, points in zip(left, found)]
    return [_between(group, size, share) for group, size, share in zip(searches, sizes, shares)]


def _between(found: list[_Search], size: int, share: float) -> float | None:
    """Interpolate between the values at the two ranks around a share."""
    if not found:
        return None
    low, high = found[0].value, found[-1].value
    if low == high:
        return low
    place = (size - 1) * share
    return (math.ceil(place) - place) * low + (place - math.floor(place)) * high
