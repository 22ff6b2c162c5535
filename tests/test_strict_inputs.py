"""Odd inputs with exact expected results: broken feed lines, blank texts, few vectors, folder tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from reviewrank.plans.reviews import text_class
from reviewrank.sources import feed, tables
from reviewrank.streaming.jobs import table_stream

# Feed lines corrupted on purpose for this test.
LINES = {
    '{"parent_asin":"F"}': None,
    ' {"parent_asin":"F","parent_asin":"G"} ': None,
    '{"details":{"a":1,"a":2}}': None,
    '{"parent_asin":"F"} trailing': "not_json",
    '{"parent_asin":"F"}{"parent_asin":"G"}': "not_json",
    '{"parent_asin":"F"},{"parent_asin":"G"}': "not_json",
    '{"parent_asin":"F"}}': "not_json",
    '{"parent_asin":"F"': "not_json",
    "{'parent_asin':'F'}": "not_json",
    '{"average_rating":NaN}': "not_json",
    '[{"parent_asin":"F"}]': "not_object",
    " \t": "empty",
}


def test_feed_lines_are_judged_strictly(spark):
    rows = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "line_no bigint, line string")
    rows = rows.withColumns({"received_at": F.current_timestamp(), "source_file": F.lit("f")})
    assert {r.line: r.reason for r in feed.parse_feed(rows).collect()} == LINES


def test_only_plain_white_space_is_blank(spark):
    texts = {" \n": "blank", "  ": "text", " \u0085": "text", " ": "text", "": "empty"}
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", text_class().alias("c")).collect()
    assert {r.text: r.c for r in found} == texts


def test_table_stream_reads_a_folder_and_a_file(spark, data_dir, scratch):
    reviews = tables.reviews(spark, f"{data_dir}/sf0.001")
    reviews.repartition(3).write.parquet(f"{scratch}/review_records.parquet")
    for number, store in enumerate((scratch, f"{data_dir}/sf0.001")):
        stream = table_stream(spark, store, "review_records", tables.REVIEW_SCHEMA)
        query = stream.writeStream.format("memory").queryName(f"read{number}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"read{number}").count() == reviews.count()
