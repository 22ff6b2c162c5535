"""Feed parsing, quarantine reasons, schema inference, drift and upserts.

The feed lines below are made up for the test.
"""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from reviewrank.plans import ingest
from reviewrank.sources import catalog_store, feed
from reviewrank.sources.tables import CATALOG_SCHEMA, FEED_SCHEMA

T0 = dt.datetime(2023, 7, 1)

LINES = [
    (1, '{"parent_asin": "P1", "title": "One", "rating_number": 12, "average_rating": 4}'),
    (2, '{"parent_asin": "P2", "rating_number": "1,204"}'),
    (3, '{"parent_asin": "P3", "average_rating": "4.5"}'),
    (4, '{"parent_asin": "P4", "title": "trunc'),
    (5, "   "),
    (6, '[{"parent_asin": "P6"}]'),
    (7, '{"parent_asin": "P7", "details": {"b": 1, "a": [1, 2]}, "price": 12.5, "author": null}'),
    (8, '{"parent_asin": "P1", "title": "One again", "bought_together": ["x"]}'),
    (9, '{"parent_asin": "P9", "rating_number": 3.0}'),
    (10, '{"title": "no key"}'),
]


@pytest.fixture(scope="module")
def feed_df(spark):
    rows = [(n, T0 + dt.timedelta(hours=n), "f.jsonl", line) for n, line in LINES]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_reasons(feed_df):
    got = {r.line_no: r.reason for r in feed.quarantined_lines(feed_df).collect()}
    assert got == {2: "bad_value", 3: "bad_value", 4: "not_json", 5: "empty", 6: "not_object", 9: "bad_value"}


def test_good_lines_parse_under_schema(feed_df):
    good = {r.line_no: r for r in feed.good_lines(feed_df).collect()}
    assert sorted(good) == [1, 7, 8, 10]
    assert good[1].average_rating == 4.0 and good[1].rating_number == 12
    assert good[7].details == '{"b":1,"a":[1,2]}' and good[7].price == "12.5"
    assert good[10].parent_asin is None


def test_schema_inference_and_drift(feed_df):
    schema = {r.field: (r.data_type, r.position) for r in feed.schema_rows(feed_df).collect()}
    assert schema["rating_number"][0] == "string"  # integers and strings mix to string
    assert schema["average_rating"][0] == "string"
    assert schema["bought_together"][0] == "array<string>"
    assert schema["author"][0] == "string"  # only ever null
    assert [f for f, _ in sorted(schema.items(), key=lambda kv: kv[1][1])] == sorted(schema)
    drift = {r.field: (r.lines, r.first_line_no, r.last_line_no) for r in feed.schema_drift(feed_df).collect()}
    assert drift == {"author": (1, 7, 7), "bought_together": (1, 8, 8)}


def test_upsert_newest_line_wins_and_is_idempotent(spark, feed_df, scratch):
    catalog = spark.createDataFrame(
        [
            ("P1", None, "Old", 3.0, 5, None, None, None, None, [], None, [], None),
            ("P1", None, "Old", 3.0, 5, None, None, None, None, [], None, [], None),
            ("P5", None, "Kept", 2.0, 1, None, None, None, None, [], None, [], None),
        ],
        CATALOG_SCHEMA,
    )
    path = f"{scratch}/catalog"
    catalog_store.stage(catalog, path)
    first = {r.parent_asin: r.title for r in ingest.upsert_catalog(spark, path, feed_df).collect()}
    assert first == {"P1": "One again", "P5": "Kept", "P7": None}
    again = sorted(map(tuple, ingest.upsert_catalog(spark, path, feed_df).collect()))
    assert again == sorted(map(tuple, catalog_store.read(spark, path).collect()))
    assert len(again) == 3


def test_a_merge_reads_and_writes_only_the_parts_it_touches(spark, scratch):
    row = lambda key, title: (key, None, title, None, None, None, None, None, None, [], None, [], None)
    root = f"{scratch}/catalog"
    catalog_store.stage(spark.createDataFrame([row(f"P{i}", "old") for i in range(200)], CATALOG_SCHEMA), root)
    line = spark.createDataFrame([row("P7", "new")], CATALOG_SCHEMA).select(
        "*", F.lit(T0).alias("received_at"), F.lit(1).cast("bigint").alias("line_no")
    )
    before = set(glob.glob(f"{root}/version=*/part=*"))
    catalog_store.merge(spark, root, line)
    assert len(before) > 50 and len(set(glob.glob(f"{root}/version=*/part=*")) - before) == 1
    titles = {r.parent_asin: r.title for r in catalog_store.read(spark, root).collect()}
    assert titles == {f"P{i}": "new" if i == 7 else "old" for i in range(200)}
    catalog_store.merge(spark, root, line.withColumn("title", F.lit("older")).withColumn("line_no", F.lit(0).cast("bigint")))
    catalog_store.merge(spark, root, line.limit(0))
    assert catalog_store.read(spark, root).where("title = 'new'").count() == 1


def test_a_store_may_start_empty(spark, feed_df, scratch):
    catalog_store.stage(spark.createDataFrame([], CATALOG_SCHEMA), f"{scratch}/catalog")
    assert catalog_store.read(spark, f"{scratch}/catalog").count() == 0
    assert {r.parent_asin for r in ingest.upsert_catalog(spark, f"{scratch}/catalog", feed_df).collect()} == {"P1", "P7"}


def test_catalog_changes(spark, feed_df):
    catalog = spark.createDataFrame(
        [("P7", None, None, None, None, None, None, "12.5", None, None, None, None, '{"b":1,"a":[1,2]}')],
        CATALOG_SCHEMA,
    )
    got = {r.parent_asin: (r.change, r.changed_columns) for r in ingest.catalog_changes(catalog, feed_df).collect()}
    assert got == {"P1": ("new", []), "P7": ("unchanged", [])}


def test_inferred_types_are_merged_over_all_lines(spark):
    # Made-up lines; the last is no object, and the one before is beyond the sample.
    lines = [
        '{"empty": {}, "Price": 1, "price": "x", "big": 123456789012345678901, "n": 1, "list": [], "none": null}',
        '{"n": 1.5, "nested": [{"b": 1}, {"a": [null]}], "flag": true}',
        '{"nested": [{"b": 2.5, "c": {"d": false}}], "mixed": 1}',
        '{"mixed": [1]}',
        '{"late": 1}',
        "[1]",
    ]
    rows = [(i, None, "f", line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(rows, "line_no long, received_at timestamp, source_file string, line string")
    assert list(feed.infer_schema(table, 4).items()) == [
        ("Price", "bigint"),
        ("big", "bigint"),
        ("empty", "struct<>"),
        ("flag", "boolean"),
        ("list", "array<string>"),
        ("mixed", "string"),
        ("n", "double"),
        ("nested", "array<struct<a:array<string>,b:double,c:struct<d:boolean>>>"),
        ("none", "string"),
        ("price", "string"),
    ]
    assert feed.infer_schema(table.where("line_no = 5")) == {}
