"""Table layouts and readers for the review-search store.

A store is a folder holding one Parquet dataset per table, named ``<table>.parquet``.
All readers are lazy; Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 13 catalog columns, in their stored order.
CATALOG_DDL = (
    "parent_asin string, main_category string, title string, average_rating double, "
    "rating_number bigint, features array<string>, description array<string>, price string, "
    "images array<struct<thumb:string,large:string,variant:string,hi_res:string>>, "
    "videos array<struct<title:string,url:string,user_id:string>>, store string, "
    "categories array<string>, details string"
)

_S = T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def _strings(*names: str) -> T.StructType:
    return _struct(*[(n, _S) for n in names])


CATALOG_SCHEMA = _struct(
    ("parent_asin", _S),
    ("main_category", _S),
    ("title", _S),
    ("average_rating", T.DoubleType()),
    ("rating_number", T.LongType()),
    ("features", T.ArrayType(_S)),
    ("description", T.ArrayType(_S)),
    ("price", _S),
    ("images", T.ArrayType(_strings("thumb", "large", "variant", "hi_res"))),
    ("videos", T.ArrayType(_strings("title", "url", "user_id"))),
    ("store", _S),
    ("categories", T.ArrayType(_S)),
    ("details", _S),
)
CATALOG_COLUMNS: list[str] = [f.name for f in CATALOG_SCHEMA.fields]

# The 12 review columns, in their stored order.
REVIEW_DDL = (
    "review_id bigint, rating double, title string, text string, "
    "images array<struct<small_image_url:string,medium_image_url:string,"
    "large_image_url:string,attachment_type:string>>, asin string, parent_asin string, "
    "user_id string, reviewed_at timestamp, ingested_at timestamp, helpful_vote int, "
    "verified_purchase boolean"
)
REVIEW_SCHEMA = _struct(
    ("review_id", T.LongType()),
    ("rating", T.DoubleType()),
    ("title", _S),
    ("text", _S),
    (
        "images",
        T.ArrayType(
            _strings("small_image_url", "medium_image_url", "large_image_url", "attachment_type")
        ),
    ),
    ("asin", _S),
    ("parent_asin", _S),
    ("user_id", _S),
    ("reviewed_at", T.TimestampType()),
    ("ingested_at", T.TimestampType()),
    ("helpful_vote", T.IntegerType()),
    ("verified_purchase", T.BooleanType()),
)
REVIEW_COLUMNS: list[str] = [f.name for f in REVIEW_SCHEMA.fields]

VECTOR_DDL = "review_id bigint, parent_asin string, embedding array<float>, batch int"
VECTOR_SCHEMA = _struct(
    ("review_id", T.LongType()),
    ("parent_asin", _S),
    ("embedding", T.ArrayType(T.FloatType())),
    ("batch", T.IntegerType()),
)

FEED_DDL = "line_no bigint, received_at timestamp, source_file string, line string"
FEED_SCHEMA = _struct(
    ("line_no", T.LongType()),
    ("received_at", T.TimestampType()),
    ("source_file", _S),
    ("line", _S),
)

SEARCH_DDL = (
    "query_id bigint, asked_at timestamp, user_id string, text string, embedding array<float>"
)
SEARCH_SCHEMA = _struct(
    ("query_id", T.LongType()),
    ("asked_at", T.TimestampType()),
    ("user_id", _S),
    ("text", _S),
    ("embedding", T.ArrayType(T.FloatType())),
)

# Table name -> schema for the tables the jobs read.
SCHEMAS: dict[str, T.StructType] = {
    "review_records": REVIEW_SCHEMA,
    "product_records": CATALOG_SCHEMA,
    "product_feed": FEED_SCHEMA,
    "review_vectors": VECTOR_SCHEMA,
    "search_requests": SEARCH_SCHEMA,
}


def table_path(store: str, name: str) -> str:
    """Location of table ``name`` inside ``store``."""
    return f"{store.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan one or more Parquet files or folders on any Hadoop file system."""
    return spark.read.parquet(*paths)


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Read table ``name`` of ``store`` with its columns in the documented order."""
    df = spark.read.parquet(table_path(store, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name] for f in schema.fields])


def reviews(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "review_records")


def catalog(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "product_records")


def feed(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "product_feed")


def vectors(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "review_vectors")


def searches(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, "search_requests")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder and cast ``df`` to ``schema`` by name: missing nullable columns become
    null, extra columns are dropped, and values that cannot be converted fail."""
    return df.to(schema)


def relabel(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename the columns by position; the number of names must match exactly."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)
