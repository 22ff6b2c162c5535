"""Ingestion: raw reviews into range shards, the raw catalog feed into Parquet, and
the feed merged into the staged catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.plans.reviews import with_row_index
from reviewrank.session import materialize
from reviewrank.sources import catalog_store
from reviewrank.sources import feed as feed_source
from reviewrank.sources.parquet import read_back, write_parquet
from reviewrank.sources.tables import CATALOG_COLUMNS, REVIEW_COLUMNS

ROWS_PER_SHARD = 7_000_000

SHARD_COLUMNS = [*REVIEW_COLUMNS, "row_index", "shard"]

#: Folder in a shard store that lists its files.
FILE_LIST = "_files"


def range_shards(df: DataFrame, rows_per_shard: int = ROWS_PER_SHARD, order_by: str = "review_id") -> DataFrame:
    """Add ``row_index`` (0-based, in ``order_by`` order) and ``shard = row_index div
    rows_per_shard``: half-open ranges that cover every row."""
    indexed = with_row_index(df, order_by)
    return indexed.withColumn("shard", F.floor(F.col("row_index") / F.lit(rows_per_shard)).cast("int"))


def ingest_reviews(reviews: DataFrame, path: str, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """Write every review, re-deliveries included, into range shards under ``path``.

    The store is partitioned by ``shard`` (only non-empty shards exist), zstd level 5,
    1 MiB pages, row groups of at most 100,000 rows, and replaced whole on rerun. The
    rows are already range-partitioned by ``review_id`` from the numbering, so every
    task writes the one or two shards its range touches, without another shuffle.
    A list of the files and the positions in each goes along for ``stored_slice``. Returns
    the store read back.
    """
    sharded = range_shards(reviews.select(*REVIEW_COLUMNS), rows_per_shard)
    write_parquet(sharded.sortWithinPartitions("row_index"), path, partition_by=["shard"])
    store = read_back(reviews.sparkSession, path, SHARD_COLUMNS)
    _list_files(reviews.sparkSession, path)
    return store


def _list_files(spark: SparkSession, path: str) -> None:
    """Store each file's rows, positions and ids beside the shards; readers of the shards skip this folder."""
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("row_index").alias("first_row_index"),
        F.max("row_index").alias("last_row_index"),
        F.min("review_id").alias("min_review_id"),
        F.max("review_id").alias("max_review_id"),
    )
    files.coalesce(1).write.parquet(f"{path}/{FILE_LIST}")


def stored_slice(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Reviews at positions ``[start, end)`` of the store at ``path``, with their ``row_index``.

    Only the files that hold such positions are opened, and nothing is numbered again.
    """
    listed = spark.read.parquet(f"{path}/{FILE_LIST}")
    covering = listed.where((F.col("first_row_index") < end) & (F.col("last_row_index") >= start))
    files = [r.file for r in covering.select("file").collect()] if start < end else []
    store = spark.read.parquet(*files) if files else spark.read.parquet(path).where(F.lit(False))
    inside = (F.col("row_index") >= start) & (F.col("row_index") < end)
    return store.where(inside).select("row_index", *REVIEW_COLUMNS)


def shard_manifest(store: DataFrame) -> DataFrame:
    """Per shard: rows, first and last row_index, smallest and largest review_id."""
    return store.groupBy("shard").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("row_index").alias("first_row_index"),
        F.max("row_index").alias("last_row_index"),
        F.min("review_id").alias("min_review_id"),
        F.max("review_id").alias("max_review_id"),
    ).select(F.col("shard").cast("int"), "rows", "first_row_index", "last_row_index",
             "min_review_id", "max_review_id")


def ingest_catalog(feed: DataFrame, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Parse the feed under the catalog schema into Parquet; bad lines go to quarantine.

    Good lines, repeated texts included, become ``line_no, received_at`` and the 13
    columns under one explicit schema for all files. Returns the written rows read back.
    """
    parsed = materialize(feed_source.parse_feed(feed))
    good = parsed.where(F.col("reason").isNull()).select("line_no", "received_at", *CATALOG_COLUMNS)
    write_parquet(good, path)
    if quarantine_path is not None:
        bad = parsed.where(F.col("reason").isNotNull()).select(
            "line_no", "received_at", "source_file", "line", "reason"
        )
        write_parquet(bad, quarantine_path)
    return read_back(feed.sparkSession, path, ["line_no", "received_at", *CATALOG_COLUMNS])


def merge_feed(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """The catalog after the feed: each product's newest good line replaces its row
    whole or inserts it; other products keep one copy of their row."""
    latest = feed_source.newest_per_product(feed_source.good_lines(feed)).select(*CATALOG_COLUMNS)
    kept = (
        catalog.dropDuplicates(["parent_asin"])
        .join(latest.select("parent_asin"), "parent_asin", "left_anti")
        .select(*CATALOG_COLUMNS)
    )
    return kept.unionByName(latest)


def upsert_catalog(spark: SparkSession, root: str, feed: DataFrame) -> DataFrame:
    """Merge the feed into the catalog store at ``root`` in place and return the merged catalog.

    Only the parts that hold products of the feed are rewritten; merging the same feed
    again changes nothing.
    """
    catalog_store.merge(spark, root, feed_source.good_lines(feed))
    return catalog_store.read(spark, root)


def _differs(a, b):
    return ~a.eqNullSafe(b)


def catalog_changes(catalog: DataFrame, feed: DataFrame) -> DataFrame:
    """What the feed would do per product: 'new', 'changed' (with the differing
    columns, ascending) or 'unchanged', judged on each product's newest good line."""
    latest = feed_source.newest_per_product(feed_source.good_lines(feed))
    current = catalog.dropDuplicates(["parent_asin"]).select(
        "parent_asin", F.struct(*CATALOG_COLUMNS).alias("_old"), F.lit(True).alias("_known")
    )
    joined = latest.join(current, "parent_asin", "left")
    diff_names = F.array_compact(
        F.array(
            *[
                F.when(_differs(F.col(c), F.col(f"_old.{c}")), F.lit(c))
                for c in sorted(CATALOG_COLUMNS)
            ]
        )
    )
    change = (
        F.when(F.col("_known").isNull(), F.lit("new"))
        .when(F.size(diff_names) == 0, F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return joined.select(
        "parent_asin",
        change.alias("change"),
        "line_no",
        F.when(change == "changed", diff_names)
        .otherwise(F.array().cast("array<string>"))
        .alias("changed_columns"),
    )


# Reference SQL (DuckDB dialect) for the feed jobs, over views named after the tables.

_FEED_REASON_SQL = r"""
CASE
    WHEN line IS NULL OR regexp_full_match(line, '[ \t\n\r]*') THEN 'empty'
    WHEN NOT json_valid(line) THEN 'not_json'
    WHEN json_type(line) <> 'OBJECT' THEN 'not_object'
    WHEN coalesce(json_type(line, '$.rating_number') NOT IN ('BIGINT', 'UBIGINT', 'NULL'), false)
      OR coalesce(json_type(line, '$.average_rating') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'), false)
      OR coalesce(json_type(line, '$.features') NOT IN ('ARRAY', 'NULL'), false)
      OR coalesce(json_type(line, '$.description') NOT IN ('ARRAY', 'NULL'), false)
      OR coalesce(json_type(line, '$.categories') NOT IN ('ARRAY', 'NULL'), false)
      OR coalesce(json_type(line, '$.images') NOT IN ('ARRAY', 'NULL'), false)
      OR coalesce(json_type(line, '$.videos') NOT IN ('ARRAY', 'NULL'), false)
      OR coalesce(list_bool_or(list_transform(json_extract(line, '$.images[*]'),
             lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))), false)
      OR coalesce(list_bool_or(list_transform(json_extract(line, '$.videos[*]'),
             lambda e: json_type(e) NOT IN ('OBJECT', 'NULL'))), false)
    THEN 'bad_value'
END"""

_CATALOG_JSON_STRUCTURE = (
    '{"parent_asin":"VARCHAR","main_category":"VARCHAR","title":"VARCHAR",'
    '"average_rating":"DOUBLE","rating_number":"BIGINT","features":["VARCHAR"],'
    '"description":["VARCHAR"],"price":"VARCHAR",'
    '"images":[{"thumb":"VARCHAR","large":"VARCHAR","variant":"VARCHAR","hi_res":"VARCHAR"}],'
    '"videos":[{"title":"VARCHAR","url":"VARCHAR","user_id":"VARCHAR"}],'
    '"store":"VARCHAR","categories":["VARCHAR"],"details":"VARCHAR"}'
)

_CATALOG_COLUMNS_SQL = (
    "parent_asin, main_category, title, average_rating, rating_number, features, description, "
    "price, images, videos, store, categories, details"
)

_GOOD_SQL = f"""
classified AS (SELECT *, {_FEED_REASON_SQL} AS reason FROM product_feed),
good AS (
    SELECT line_no, received_at, j.*
    FROM (SELECT line_no, received_at, json_transform(line, '{_CATALOG_JSON_STRUCTURE}') AS j
          FROM classified WHERE reason IS NULL)
),
newest AS (
    SELECT * FROM good WHERE parent_asin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY parent_asin
                               ORDER BY received_at DESC, line_no DESC) = 1
)"""

QUARANTINE_FEED_LINES_SQL = f"""
WITH {_GOOD_SQL}
SELECT line_no, received_at, source_file, line, reason FROM classified WHERE reason IS NOT NULL
"""

INGEST_CATALOG_SQL = f"""
WITH {_GOOD_SQL}
SELECT line_no, received_at, {_CATALOG_COLUMNS_SQL} FROM good
"""

FEED_SCHEMA_DRIFT_SQL = f"""
WITH {_GOOD_SQL},
k AS (
    SELECT line_no, received_at, unnest(list_distinct(json_keys(line))) AS field
    FROM classified WHERE reason IS NULL OR reason = 'bad_value'
)
SELECT field, count(*)::BIGINT AS lines, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, min(received_at) AS first_received_at
FROM k
WHERE field NOT IN ('parent_asin', 'main_category', 'title', 'average_rating', 'rating_number',
                    'features', 'description', 'price', 'images', 'videos', 'store',
                    'categories', 'details')
GROUP BY field
"""

UPSERT_CATALOG_SQL = f"""
WITH {_GOOD_SQL},
kept AS (
    SELECT DISTINCT {_CATALOG_COLUMNS_SQL} FROM product_records
    WHERE parent_asin NOT IN (SELECT parent_asin FROM newest)
)
SELECT {_CATALOG_COLUMNS_SQL} FROM kept
UNION ALL
SELECT {_CATALOG_COLUMNS_SQL} FROM newest
"""

CATALOG_CHANGES_SQL = f"""
WITH {_GOOD_SQL},
cur AS (SELECT DISTINCT {_CATALOG_COLUMNS_SQL} FROM product_records),
cmp AS (
    SELECT n.parent_asin, n.line_no, c.parent_asin IS NOT NULL AS known,
           list_sort(list_filter([
               CASE WHEN n.average_rating IS DISTINCT FROM c.average_rating THEN 'average_rating' END,
               CASE WHEN n.categories IS DISTINCT FROM c.categories THEN 'categories' END,
               CASE WHEN n.description IS DISTINCT FROM c.description THEN 'description' END,
               CASE WHEN n.details IS DISTINCT FROM c.details THEN 'details' END,
               CASE WHEN n.features IS DISTINCT FROM c.features THEN 'features' END,
               CASE WHEN n.images IS DISTINCT FROM c.images THEN 'images' END,
               CASE WHEN n.main_category IS DISTINCT FROM c.main_category THEN 'main_category' END,
               CASE WHEN n.parent_asin IS DISTINCT FROM c.parent_asin THEN 'parent_asin' END,
               CASE WHEN n.price IS DISTINCT FROM c.price THEN 'price' END,
               CASE WHEN n.rating_number IS DISTINCT FROM c.rating_number THEN 'rating_number' END,
               CASE WHEN n.store IS DISTINCT FROM c.store THEN 'store' END,
               CASE WHEN n.title IS DISTINCT FROM c.title THEN 'title' END,
               CASE WHEN n.videos IS DISTINCT FROM c.videos THEN 'videos' END
           ], lambda x: x IS NOT NULL)) AS diffs
    FROM newest n LEFT JOIN cur c ON c.parent_asin = n.parent_asin
)
SELECT parent_asin,
       CASE WHEN NOT known THEN 'new' WHEN len(diffs) = 0 THEN 'unchanged' ELSE 'changed' END
           AS change,
       line_no,
       CASE WHEN known AND len(diffs) > 0 THEN diffs ELSE []::VARCHAR[] END AS changed_columns
FROM cmp
"""

SHARD_MANIFEST_SQL = """
WITH i AS (SELECT review_id, (row_number() OVER (ORDER BY review_id) - 1) AS row_index
           FROM review_records)
SELECT (row_index // 7000000)::INTEGER AS shard, count(*)::BIGINT AS rows,
       min(row_index)::BIGINT AS first_row_index, max(row_index)::BIGINT AS last_row_index,
       min(review_id) AS min_review_id, max(review_id) AS max_review_id
FROM i GROUP BY 1
"""

INGEST_REVIEWS_SQL = """
SELECT review_id, rating, title, text, images, asin, parent_asin, user_id, reviewed_at,
       ingested_at, helpful_vote, verified_purchase,
       (row_number() OVER (ORDER BY review_id) - 1)::BIGINT AS row_index,
       ((row_number() OVER (ORDER BY review_id) - 1) // 7000000)::INTEGER AS shard
FROM review_records
"""
