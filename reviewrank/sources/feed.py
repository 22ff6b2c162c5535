"""The raw catalog feed: one JSON object per line, parsed under the catalog schema.

A line is *good* when it is a JSON object whose catalog fields all hold a value of
the right kind; otherwise it is set aside with a reason:

* ``empty``      -- nothing but white space;
* ``not_json``   -- not valid JSON (a truncated line, a bare ``NaN``);
* ``not_object`` -- valid JSON that is not an object (a wrapped ``[...]``, a string);
* ``bad_value``  -- a catalog field of the wrong kind, such as a quoted number in
  ``rating_number`` or ``average_rating``, or a float in ``rating_number``.

Parsing is Spark's JSON reader in permissive mode with an explicit schema: missing
fields and JSON nulls give null, other fields are dropped, and a string column takes
a non-string JSON value as its compact JSON text. Everything runs in the JVM, line
by line, with no shuffle.
"""

from __future__ import annotations

import json
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewrank.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA

_CORRUPT = "_corrupt_record"

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowNonNumericNumbers": "false",
}


def _parse_schema(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(_CORRUPT, T.StringType())])


def is_json(line: Column) -> Column:
    """Whether a text is exactly one JSON value; an object may repeat a key.

    The text is parsed as the first of two array elements, so anything that follows the
    value, such as a second object or a stray brace, is an error or a further element.
    """
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), line, F.lit(",0]")), "array<string>", options)
    return F.coalesce(F.size(listed) == 2, F.lit(False))


def line_reason(line: Column, parsed: Column) -> Column:
    """Why a line is bad, or null for a good line. ``parsed`` is the permissive parse."""
    return (
        F.when(line.isNull() | line.rlike("^[ \\t\\n\\r]*\\z"), F.lit("empty"))
        .when(~is_json(line), F.lit("not_json"))
        .when(~line.rlike("^[ \\t\\n\\r]*\\{"), F.lit("not_object"))
        .when(parsed[_CORRUPT].isNotNull(), F.lit("bad_value"))
    )


def parse_feed(feed: DataFrame, schema: T.StructType = CATALOG_SCHEMA) -> DataFrame:
    """Every feed line with its parse: ``line_no, received_at, source_file, line,
    reason`` (null when good) and the catalog columns (null for bad lines)."""
    parsed = F.from_json(F.col("line"), _parse_schema(schema), _PARSE_OPTIONS)
    staged = feed.select("line_no", "received_at", "source_file", "line", parsed.alias("_p"))
    reason = line_reason(F.col("line"), F.col("_p"))
    fields = [
        F.when(reason.isNull(), F.col("_p")[f.name]).alias(f.name) for f in schema.fields
    ]
    return staged.select(
        "line_no", "received_at", "source_file", "line", reason.alias("reason"), *fields
    )


def good_lines(feed: DataFrame) -> DataFrame:
    """Parsed good lines: ``line_no, received_at`` and the 13 catalog columns."""
    return (
        parse_feed(feed)
        .where(F.col("reason").isNull())
        .select("line_no", "received_at", *CATALOG_COLUMNS)
    )


def quarantined_lines(feed: DataFrame) -> DataFrame:
    """Bad lines, unchanged, with the reason they were set aside."""
    return (
        parse_feed(feed)
        .where(F.col("reason").isNotNull())
        .select("line_no", "received_at", "source_file", "line", "reason")
    )


def newest_per_product(good: DataFrame) -> DataFrame:
    """Each product's newest good line: latest ``received_at``, ties to larger ``line_no``.

    ``max_by`` is aggregated map-side first, so a product updated very often does not
    pile its lines into one task.
    """
    keyed = good.where(F.col("parent_asin").isNotNull())
    best = keyed.groupBy("parent_asin").agg(
        F.max_by(
            F.struct("line_no", "received_at", *[c for c in CATALOG_COLUMNS if c != "parent_asin"]),
            F.struct("received_at", "line_no"),
        ).alias("_b")
    )
    return best.select(
        "parent_asin",
        "_b.line_no",
        "_b.received_at",
        *[F.col(f"_b.{c}").alias(c) for c in CATALOG_COLUMNS if c != "parent_asin"],
    ).select("line_no", "received_at", *CATALOG_COLUMNS)


def object_lines(feed: DataFrame) -> DataFrame:
    """Lines that are valid JSON objects, whatever their field values."""
    line = F.col("line")
    return feed.where(
        line.isNotNull() & is_json(line) & line.rlike("^[ \\t\\n\\r]*\\{")
    )


def schema_drift(feed: DataFrame, known: list[str] = CATALOG_COLUMNS) -> DataFrame:
    """Top-level fields of object lines that the catalog schema lacks, with where they occur."""
    keys = object_lines(feed).select(
        "line_no",
        "received_at",
        F.explode(F.array_distinct(F.json_object_keys("line"))).alias("field"),
    )
    return (
        keys.where(~F.col("field").isin(list(known)))
        .groupBy("field")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.min("received_at").alias("first_received_at"),
        )
    )


def _kind(value):
    """The type of a JSON value: a name, ``["array", element]`` or ``["struct", {field: type}]``."""
    if isinstance(value, dict):
        return ["struct", {name: _kind(v) for name, v in value.items()}]
    if isinstance(value, list):
        return ["array", reduce(_merged, map(_kind, value), "null")]
    names = {type(None): "null", bool: "boolean", int: "bigint", float: "double", str: "string"}
    return names[type(value)]


def _merged(a, b):
    """The type that holds values of both types."""
    if a == b or b == "null":
        return a
    if a == "null":
        return b
    if isinstance(a, list) and isinstance(b, list) and a[0] == b[0]:
        if a[0] == "array":
            return ["array", _merged(a[1], b[1])]
        return ["struct", {name: _merged(a[1].get(name, "null"), b[1].get(name, "null")) for name in a[1] | b[1]}]
    return "double" if {"bigint", "double"} == {str(a), str(b)} else "string"


def _ddl(kind) -> str:
    if isinstance(kind, str):
        return "string" if kind == "null" else kind
    if kind[0] == "array":
        return f"array<{_ddl(kind[1])}>"
    return f"struct<{','.join(f'{name}:{_ddl(kind[1][name])}' for name in sorted(kind[1]))}>"


def infer_schema(feed: DataFrame, sample_rows: int = 150_000) -> dict[str, str]:
    """DDL type of each top-level field among the first ``sample_rows`` lines by line_no.

    Only lines that are JSON objects take part. Bigint with double gives double and other
    mixes give string; fields that are always null are string, and arrays that are always
    empty ``array<string>``. Types are merged within each task, so the driver receives one
    small row per batch of lines.
    """

    def run(batches):
        for batch in batches:
            kinds = [_kind(json.loads(line)) for line in batch["line"].to_pylist()]
            yield pa.RecordBatch.from_pydict({"kind": [json.dumps(reduce(_merged, kinds))] if kinds else pa.array([], pa.string())})

    sample = object_lines(feed.orderBy("line_no").limit(sample_rows)).select("line")
    kinds = [json.loads(r.kind) for r in sample.mapInArrow(run, "kind string").collect()]
    fields = reduce(_merged, kinds, ["struct", {}])[1]
    return {name: _ddl(fields[name]) for name in sorted(fields)}


def schema_rows(feed: DataFrame, sample_rows: int = 150_000) -> DataFrame:
    """The inferred schema as rows: ``field``, DDL ``data_type`` and 1-based ``position``."""
    rows = [(name, kind, i) for i, (name, kind) in enumerate(infer_schema(feed, sample_rows).items(), 1)]
    return feed.sparkSession.createDataFrame(rows, "field string, data_type string, position int")
