"""The published catalog table: lookups by key read few row groups, joins do not shuffle it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reviewrank.plans import catalog
from reviewrank.sources.tables import CATALOG_SCHEMA


@pytest.fixture()
def published(spark, scratch):
    # Made-up products, without anything but a key and a rating.
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in CATALOG_SCHEMA.fields if f.name not in ("parent_asin", "average_rating")]
    rows = spark.range(400_000).select(F.format_string("B%09d", "id").alias("parent_asin"), F.lit(4.5).alias("average_rating"), *empty)
    yield catalog.publish_catalog(rows, "made_up_catalog", scratch)
    spark.sql("DROP TABLE made_up_catalog")


def test_a_lookup_skips_most_row_groups(published):
    keys = [f"B{i:09d}" for i in range(0, 400_000, 8_000)] + ["missing"]
    found = catalog.lookup_catalog(published, keys)
    assert sorted(r.parent_asin for r in found.collect()) == keys[:-1]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 51 * catalog.GROUP_ROWS


def test_a_join_does_not_shuffle_the_table(spark, published):
    keys = published.select("parent_asin").limit(1000).withColumn("query_id", F.lit(1)).repartition(3)
    joined = published.hint("merge").join(keys, "parent_asin")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    side = next(part for part in plan.split("Sort [parent_asin")[1:] if "average_rating" in part)
    assert "Bucketed: true" in plan and "Exchange" not in side.split("FileScan")[0]
    assert joined.count() == 1000
