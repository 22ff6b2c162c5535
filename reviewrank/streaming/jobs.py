"""Structured Streaming versions of the ingest, embedding and search jobs.

Every stream checkpoints its progress, so a stopped or failed query restarts where it
left off. Sinks are idempotent per micro-batch:

* appends go to Spark's file sink, whose commit log writes each batch exactly once;
* ``foreachBatch`` sinks write the batch's result to a folder named after the progress
  folder and the batch id, replacing it if the batch is replayed after a failure, so a
  replay never adds rows twice.

The ``trigger`` defaults to ``availableNow``: the query drains what has arrived and
stops, which suits scheduled runs; pass ``{"processingTime": "1 minute"}`` to keep it
running.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewrank.functions.encoders import embed_text
from reviewrank.plans import search
from reviewrank.sources import catalog_store
from reviewrank.sources import feed as feed_source
from reviewrank.sources.parquet import write_parquet
from reviewrank.sources.tables import CATALOG_COLUMNS, REVIEW_COLUMNS

DRAIN = {"availableNow": True}



def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: one file called
    ``<name>.parquet``, or the files that land in a folder of that name."""
    reader, path = spark.readStream.schema(schema), f"{folder}/{name}.parquet"
    if any(f.endswith(f"/{name}.parquet") for f in spark.read.schema(schema).parquet(path).inputFiles()):
        # A stream reads folders only, so a single file is picked from its folder by name.
        reader, path = reader.option("pathGlobFilter", f"{name}.parquet"), folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _start(writer, trigger: dict) -> StreamingQuery:
    return writer.trigger(**trigger).start()


def ingest_reviews_stream(
    reviews: DataFrame, store_path: str, checkpoint: str, trigger: dict = DRAIN
) -> StreamingQuery:
    """Append every arriving review, unchanged, to the review store; nothing is
    dropped for lateness, re-deliveries are stored as the separate rows they are."""
    writer = (
        reviews.select(*REVIEW_COLUMNS)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", store_path)
        .outputMode("append")
    )
    return _start(writer, trigger)


def embed_reviews_stream(
    reviews: DataFrame, encoder_factory, store_path: str, checkpoint: str, trigger: dict = DRAIN
) -> StreamingQuery:
    """Embed arriving reviews (unit vectors; null for null or empty text) and append
    ``review_id, parent_asin, embedding`` to the vector store."""
    embedded = embed_text(
        reviews.select("review_id", "parent_asin", "text"), encoder_factory, normalize=True
    ).select("review_id", "parent_asin", "embedding")
    writer = (
        embedded.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .option("path", store_path)
        .outputMode("append")
    )
    return _start(writer, trigger)


# --- catalog feed upserts ---------------------------------------------------------


def _batch_folder(root: str, checkpoint: str, epoch: int) -> str:
    """A micro-batch's own folder: batches are numbered from 0 in each progress folder."""
    return f"{root}/run={hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}/epoch={epoch}"


def ingest_feed_stream(
    feed: DataFrame,
    state_root: str,
    quarantine_root: str,
    checkpoint: str,
    trigger: dict = DRAIN,
) -> StreamingQuery:
    """Upsert arriving feed lines into the catalog state, newest line per product winning.

    Each micro-batch parses its lines as the batch ingest does, writes its bad lines
    to a folder of its own under ``quarantine_root`` and merges its good lines into the
    catalog store at ``state_root``, whose untouched parts stay as they are. A line
    replaces a product only if it is newer than the one already applied, so merging is
    order-insensitive and a replayed batch changes nothing.
    """

    def upsert(batch: DataFrame, epoch: int) -> None:
        parsed = feed_source.parse_feed(batch)
        bad = parsed.where(F.col("reason").isNotNull()).select(
            "line_no", "received_at", "source_file", "line", "reason"
        )
        write_parquet(bad, _batch_folder(quarantine_root, checkpoint, epoch))
        good = parsed.where(F.col("reason").isNull()).select("line_no", "received_at", *CATALOG_COLUMNS)
        catalog_store.merge(batch.sparkSession, state_root, good)

    writer = feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# --- search -----------------------------------------------------------------------


def recommend_stream(
    searches: DataFrame,
    vectors: DataFrame,
    catalog: DataFrame,
    out_root: str,
    checkpoint: str,
    k: int = search.K,
    n: int = search.TOP_N,
    trigger: dict = DRAIN,
) -> StreamingQuery:
    """Answer arriving searches with their top ``n`` products, one folder per batch.

    A new progress folder adds answers to ``out_root`` and leaves earlier ones there.
    """

    def answer(batch: DataFrame, epoch: int) -> None:
        ranked = search.recommend_batch(batch, vectors, catalog, k, n)
        write_parquet(ranked, _batch_folder(out_root, checkpoint, epoch))

    writer = searches.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_answers(spark: SparkSession, out_root: str, columns: list[str]) -> DataFrame:
    """All batches' answers written by :func:`recommend_stream`."""
    return spark.read.parquet(out_root).select(*columns)



# Reference SQL (DuckDB dialect): once drained, each stream equals its batch job.

INGEST_REVIEWS_STREAM_SQL = """
SELECT review_id, rating, title, text, images, asin, parent_asin, user_id, reviewed_at,
       ingested_at, helpful_vote, verified_purchase
FROM review_records
"""
