"""Catalog jobs: rank the catalog, flatten it for display, look it up by key, publish it
as a SQL table, and rank search candidates fetched from that table."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.functions.display import join_array, nested_to_json, strip_newlines
from reviewrank.functions.ranking import nan_to_null
from reviewrank.operators.ranking import (
    SCORE,
    bayesian_rank,
    bayesian_rank_by_group,
    lowercase_columns,
)
from reviewrank.plans import search
from reviewrank.session import materialize
from reviewrank.sources.parquet import parquet_options
from reviewrank.sources.tables import CATALOG_COLUMNS, CATALOG_SCHEMA

#: Parts of the published table, each with a share of the keys, and rows of a row group.
BUCKETS, GROUP_ROWS = 16, 2_000
#: Longest key list that is looked up in the row groups' filters; a scan is as good for longer ones.
_PROBED_KEYS = 2_000

_JOINED = ("categories", "description", "features")
_JSON = ("images", "videos")


def flatten_catalog(df: DataFrame) -> DataFrame:
    """Display form: three arrays comma-joined, line feeds dropped from ``details``,
    images and videos as compact JSON, the rest unchanged, names lower-case."""
    df = lowercase_columns(df)
    return df.select(*[flatten_column(name) for name in df.columns])


def rank_catalog(catalog: DataFrame, n: int | None = None) -> DataFrame:
    """Every catalog row ranked by Bayesian average, priors from the whole catalog."""
    ranked = bayesian_rank(catalog, n=n)
    return ranked.select(F.col("rank").cast("int"), F.col(SCORE), *CATALOG_COLUMNS)


def rank_catalog_by_category(catalog: DataFrame, n: int | None = None) -> DataFrame:
    """Catalog rows ranked within each exact ``main_category``, priors per category."""
    ranked = bayesian_rank_by_group(catalog, "main_category", n=n)
    return ranked.select(F.col("rank").cast("int"), F.col(SCORE), *CATALOG_COLUMNS)


def catalog_priors_approx(catalog: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Catalog-wide priors from ``percentile_approx``; rank error at most ``1/accuracy``.

    One pass with bounded memory per task (quantile sketches merged map-side), where
    the exact percentile keeps a count per distinct value.
    """
    rating = nan_to_null("average_rating")
    return catalog.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(rating).alias("rated"),
        F.percentile_approx(rating, 0.25, accuracy).cast("double").alias("prior_mean"),
        F.percentile_approx(F.col("rating_number"), 0.5, accuracy).cast("double").alias(
            "prior_weight"
        ),
    )


def dedupe_catalog(catalog: DataFrame) -> DataFrame:
    """One row per product key; rows sharing a key are copies, so any one is kept."""
    return catalog.dropDuplicates(["parent_asin"]).select(*CATALOG_COLUMNS)


def lookup_catalog(catalog: DataFrame, keys: Iterable[str | None]) -> DataFrame:
    """Catalog rows whose key equals one of ``keys`` exactly; null keys match nothing.

    The list becomes an ``IN`` filter that reaches the scan (Parquet statistics or a
    JDBC ``WHERE``). Scans compare only short lists with each row group's Bloom filter and
    statistics, so the keys are also given as several of those.
    """
    wanted = sorted({k for k in keys if k is not None})
    if not wanted:
        return catalog.where(F.lit(False)).select(*CATALOG_COLUMNS)
    found = catalog.where(F.col("parent_asin").isin(wanted))
    if len(wanted) <= _PROBED_KEYS:
        probes = [F.col("parent_asin").isin(wanted[i : i + 10]) for i in range(0, len(wanted), 10)]
        while len(probes) > 1:
            probes = [reduce(Column.__or__, probes[i : i + 2]) for i in range(0, len(probes), 2)]
        found = found.where(probes[0])
    return found.select(*CATALOG_COLUMNS)


def publish_catalog(
    catalog: DataFrame, table: str, path: str | None = None, jdbc: dict | None = None, buckets: int = BUCKETS
) -> DataFrame:
    """Write the catalog as the named SQL table, replacing any earlier copy, and read it back.

    Without ``jdbc`` the table goes to the session catalog (as an external Parquet
    table when ``path`` is given), in ``buckets`` by key, so that joins on the key do not
    shuffle it, and with small sorted row groups and Bloom filters, so that a lookup reads
    few of them. With ``jdbc`` (``url`` plus driver options) arrays
    and structs, which a JDBC target may not hold, are stored as compact JSON text;
    reading back parses them to the original types.
    """
    if jdbc is None:
        # One file for each bucket.
        rows = catalog.select(*CATALOG_COLUMNS).repartition(buckets, "parent_asin")
        writer = rows.write.mode("overwrite").format("parquet").bucketBy(buckets, "parent_asin").sortBy("parent_asin")
        writer = writer.options(**parquet_options(group_rows=GROUP_ROWS)).option("parquet.bloom.filter.enabled#parent_asin", "true")
        writer = writer.option("parquet.bloom.filter.expected.ndv#parent_asin", str(GROUP_ROWS))
        if path is not None:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
        return catalog.sparkSession.table(table)
    nested = {f.name for f in CATALOG_SCHEMA.fields if f.dataType.simpleString().startswith(("array", "struct"))}
    flat = catalog.select(
        *[nested_to_json(c).alias(c) if c in nested else F.col(c) for c in CATALOG_COLUMNS]
    )
    flat.write.mode("overwrite").format("jdbc").options(dbtable=table, **jdbc).save()
    return read_catalog_table(catalog.sparkSession, table, jdbc)


def read_catalog_table(spark: SparkSession, table: str, jdbc: dict | None = None) -> DataFrame:
    """The published catalog table with its 13 typed columns."""
    if jdbc is None:
        return spark.table(table).select(*CATALOG_COLUMNS)
    raw = lowercase_columns(spark.read.format("jdbc").options(dbtable=table, **jdbc).load())
    out = []
    for f in CATALOG_SCHEMA.fields:
        c = F.col(f.name)
        if f.dataType.simpleString().startswith(("array", "struct")):
            out.append(F.from_json(c, f.dataType).alias(f.name))
        else:
            out.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*out)


def recommend_from_table(
    searches: DataFrame,
    vectors: DataFrame,
    table: DataFrame,
    k: int = search.K,
    n: int | None = None,
) -> DataFrame:
    """Search with every request vector and rank its candidates fetched from ``table``.

    Every candidate is returned (unless ``n`` is given), in flat display form.
    """
    hits = search.knn_hits(search.valid_queries(searches), vectors, k)
    ranked = search.rank_candidates(search.candidate_products(hits, table), n)
    return ranked.select("query_id", "rank", SCORE, *[flatten_column(c) for c in CATALOG_COLUMNS])


def validate_catalog_paths(
    searches: DataFrame, vectors: DataFrame, catalog: DataFrame, table: DataFrame, k: int = search.K
) -> DataFrame:
    """Top five per search through the catalog files and through the catalog table.

    One search serves both paths: its hits are written once to the checkpoint folder.
    """
    hits = materialize(search.knn_hits(search.valid_queries(searches), vectors, k))
    from_files = search.rank_candidates(search.candidate_products(hits, catalog), search.TOP_N)
    from_table = search.rank_candidates(search.candidate_products(hits, table), search.TOP_N)
    return compare_catalog_paths(from_files, from_table)


def flatten_column(name: str):
    """Display form of one catalog column, keeping its name."""
    if name in _JOINED:
        return join_array(name).alias(name)
    if name == "details":
        return strip_newlines(name).alias(name)
    if name in _JSON:
        return nested_to_json(name).alias(name)
    return F.col(name)


def compare_catalog_paths(parquet_top: DataFrame, table_top: DataFrame) -> DataFrame:
    """Row per (query, rank) present on either side, with whether both agree.

    ``same`` holds when both keys are equal and both scores are null or equal within
    1e-9 relative.
    """
    a = parquet_top.select(
        "query_id", "rank", F.col("parent_asin").alias("parquet_asin"),
        F.col(SCORE).alias("parquet_score"),
    )
    b = table_top.select(
        "query_id", "rank", F.col("parent_asin").alias("table_asin"),
        F.col(SCORE).alias("table_score"),
    )
    joined = a.join(b, ["query_id", "rank"], "full_outer")
    ps, ts = F.col("parquet_score"), F.col("table_score")
    scores_agree = (ps.isNull() & ts.isNull()) | (
        ps.isNotNull()
        & ts.isNotNull()
        & (F.abs(ps - ts) <= F.lit(1e-9) * F.greatest(F.abs(ps), F.abs(ts)))
    )
    same = F.coalesce(
        F.col("parquet_asin").eqNullSafe(F.col("table_asin"))
        & F.col("parquet_asin").isNotNull()
        & scores_agree,
        F.lit(False),
    )
    return joined.select(
        "query_id",
        F.col("rank").cast("int"),
        "parquet_asin",
        "table_asin",
        "parquet_score",
        "table_score",
        same.alias("same"),
    )


# Reference SQL (DuckDB dialect) for the catalog jobs, over views named after the tables.

_COLUMNS_SQL = (
    "parent_asin, main_category, title, average_rating, rating_number, features, description, "
    "price, images, videos, store, categories, details"
)

_SCORE_SQL = (
    "(CASE WHEN isnan(average_rating) THEN NULL ELSE average_rating END * rating_number "
    "+ c * m) / NULLIF(rating_number + m, 0)"
)

_PRIORS_SQL = (
    "quantile_cont(CASE WHEN isnan(average_rating) THEN NULL ELSE average_rating END, 0.25) AS c, "
    "median(rating_number::DOUBLE) AS m"
)

BAYESIAN_RANK_SQL = f"""
WITH p AS (SELECT {_PRIORS_SQL} FROM product_records),
s AS (SELECT r.*, {_SCORE_SQL} AS score FROM product_records r CROSS JOIN p)
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, parent_asin)::INTEGER AS rank,
       score AS bayes_average_rating, {_COLUMNS_SQL}
FROM s
"""

BAYESIAN_RANK_BY_CATEGORY_SQL = f"""
WITH p AS (SELECT main_category AS g, {_PRIORS_SQL} FROM product_records GROUP BY 1),
s AS (
    SELECT r.*, {_SCORE_SQL} AS score
    FROM product_records r JOIN p ON r.main_category IS NOT DISTINCT FROM p.g
)
SELECT row_number() OVER (PARTITION BY main_category
                          ORDER BY score DESC NULLS LAST, parent_asin)::INTEGER AS rank,
       score AS bayes_average_rating, {_COLUMNS_SQL}
FROM s
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = f"""
SELECT * FROM ({BAYESIAN_RANK_BY_CATEGORY_SQL}) WHERE rank <= 5
"""

_FLAT_SQL = """
    parent_asin, main_category, title, average_rating, rating_number,
    array_to_string(list_transform(features, lambda e: coalesce(e, '')), ',') AS features,
    array_to_string(list_transform(description, lambda e: coalesce(e, '')), ',') AS description,
    price, to_json(images) AS images, to_json(videos) AS videos, store,
    array_to_string(list_transform(categories, lambda e: coalesce(e, '')), ',') AS categories,
    replace(details, chr(10), '') AS details"""

FLATTEN_CATALOG_SQL = f"SELECT {_FLAT_SQL} FROM product_records"

DEDUPE_CATALOG_SQL = f"SELECT DISTINCT {_COLUMNS_SQL} FROM product_records"

LOOKUP_CATALOG_SQL = f"""
WITH {search._HITS_SQL}
SELECT {_COLUMNS_SQL} FROM product_records
WHERE parent_asin IN (SELECT parent_asin FROM hits WHERE query_id = (SELECT min(query_id) FROM q))
"""

PUBLISH_CATALOG_SQL = f"SELECT {_COLUMNS_SQL} FROM product_records"

RECOMMEND_FROM_TABLE_SQL = f"""
WITH {search._HITS_SQL}, {search._RANK_SQL}
SELECT query_id, rank::INTEGER AS rank, score AS bayes_average_rating, {_FLAT_SQL}
FROM ranked
"""

VALIDATE_CATALOG_PATHS_SQL = f"""
WITH {search._HITS_SQL}, {search._RANK_SQL}
SELECT query_id, rank::INTEGER AS rank, parent_asin AS parquet_asin, parent_asin AS table_asin,
       score AS parquet_score, score AS table_score, true AS same
FROM ranked WHERE rank <= 5
"""
