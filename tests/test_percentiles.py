"""Percentiles by counting equal Spark's own, whatever the values look like."""

import random

import pytest
from pyspark.sql import functions as F

from reviewrank.operators.quantiles import exact_percentiles

_RNG = random.Random(5)
COLUMNS = {
    "spread": [_RNG.lognormvariate(0, 9) * _RNG.choice((-1, 1)) for _ in range(3000)],
    "two_values": [1.0] * 1500 + [2.0] * 1500,
    "one_value": [4.5] * 2500 + [_RNG.random() for _ in range(500)],
    "gaps": [None if i % 3 else float("nan") if i % 2 else float(i) for i in range(3000)],
    "infinite": [float("inf")] * 10 + [float(i % 700) for i in range(2980)] + [float("-inf")] * 10,
    "nothing": [None] * 3000,
    "single": [None] * 2999 + [7.0],
}


@pytest.mark.parametrize("few", [5, 100_000])
def test_percentiles_equal_the_built_in_ones(spark, few):
    rows = spark.createDataFrame(list(zip(*COLUMNS.values())), ", ".join(f"{c} double" for c in COLUMNS)).repartition(5)
    wanted = [(c, q) for c in COLUMNS for q in (0.0, 0.25, 0.5, 0.999, 1.0)]
    known = [F.percentile(F.when(~F.isnan(c), F.col(c)), q).alias(f"p{i}") for i, (c, q) in enumerate(wanted)]
    expected = list(rows.agg(*known).first())
    assert exact_percentiles(rows, [(F.col(c), q) for c, q in wanted], few) == expected


def test_percentiles_of_an_empty_table(spark):
    assert exact_percentiles(spark.createDataFrame([], "v int"), [(F.col("v"), 0.5)]) == [None]
