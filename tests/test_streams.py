"""Streams survive restarts without losing or repeating rows."""

import pyarrow.parquet as pq

from reviewrank.plans import ingest, search
from reviewrank.sources import catalog_store, tables
from reviewrank.streaming import jobs as streams


def _land(spark, store, name, landing, parts, order):
    """Split a table into arrival files, oldest first, the way a landing folder fills."""
    rows = spark.read.parquet(f"{store}/{name}.parquet").orderBy(*order).toArrow()
    step = (rows.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = f"{landing}/{name}-{i:03d}.parquet"
        pq.write_table(rows.slice(i * step, step), path)
        files.append(path)
    return files


def test_review_stream_restarts_exactly_once(spark, data_dir, scratch):
    store = f"{data_dir}/sf0.01"
    landing = f"{scratch}/landing"
    import os

    os.makedirs(landing)
    _land(spark, store, "review_records", landing, 4, ["ingested_at", "review_id"])
    out, ck = f"{scratch}/store", f"{scratch}/ck"
    source = spark.readStream.schema(tables.REVIEW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    # First run stops after two batches; the second run drains the rest.
    q = streams.ingest_reviews_stream(source, out, ck, trigger={"processingTime": "0 seconds"})
    while q.lastProgress is None or q.lastProgress["batchId"] < 1:
        q.awaitTermination(0.5)
    q.stop()
    streams.ingest_reviews_stream(source, out, ck).awaitTermination()
    streams.ingest_reviews_stream(source, out, ck).awaitTermination()
    got = sorted(map(tuple, spark.read.parquet(out).select(*tables.REVIEW_COLUMNS).collect()), key=repr)
    want = sorted(map(tuple, tables.reviews(spark, store).collect()), key=repr)
    assert got == want


def test_feed_stream_equals_batch_upsert(spark, data_dir, scratch):
    store = f"{data_dir}/odd"
    import os

    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(spark, store, "product_feed", landing, 3, ["received_at", "line_no"])
    state, quarantine, ck = f"{scratch}/state", f"{scratch}/q", f"{scratch}/ck"
    catalog_store.stage(tables.catalog(spark, store), state)
    source = spark.readStream.schema(tables.FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    streams.ingest_feed_stream(source, state, quarantine, ck).awaitTermination()
    streams.ingest_feed_stream(source, state, quarantine, ck).awaitTermination()
    got = sorted(map(tuple, catalog_store.read(spark, state).collect()), key=repr)
    want = ingest.merge_feed(tables.catalog(spark, store), tables.feed(spark, store))
    assert got == sorted(map(tuple, want.collect()), key=repr)
    bad = spark.read.parquet(quarantine).count()
    assert bad == ingest.feed_source.quarantined_lines(tables.feed(spark, store)).count()


def test_embed_stream_and_recommend_stream_match_batch_jobs(spark, data_dir, scratch):
    import os

    from test_embedding import LengthEncoder

    from reviewrank.plans import embedding, search

    store = f"{data_dir}/sf0.01"
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    _land(spark, store, "review_records", landing, 3, ["ingested_at", "review_id"])
    _land(spark, store, "search_requests", landing, 3, ["asked_at", "query_id"])
    reviews = (
        spark.readStream.schema(tables.REVIEW_SCHEMA)
        .option("pathGlobFilter", "review_records-*.parquet")
        .option("maxFilesPerTrigger", 1)
        .parquet(landing)
    )
    streams.embed_reviews_stream(reviews, LengthEncoder(), f"{scratch}/vectors", f"{scratch}/ck1").awaitTermination()
    got = spark.read.parquet(f"{scratch}/vectors")
    want = embedding.embed_queries(
        tables.reviews(spark, store).withColumnRenamed("review_id", "query_id"), LengthEncoder()
    )
    assert got.count() == tables.reviews(spark, store).count()
    assert got.where("embedding is null").count() == tables.reviews(spark, store).where(
        "text is null or text = ''"
    ).count()
    assert want.count() == got.count()

    searches = (
        spark.readStream.schema(tables.SEARCH_SCHEMA)
        .option("pathGlobFilter", "search_requests-*.parquet")
        .option("maxFilesPerTrigger", 1)
        .parquet(landing)
    )
    vectors, catalog = tables.vectors(spark, store), tables.catalog(spark, store)
    streams.recommend_stream(searches, vectors, catalog, f"{scratch}/answers", f"{scratch}/ck2").awaitTermination()
    streams.recommend_stream(searches, vectors, catalog, f"{scratch}/answers", f"{scratch}/ck2").awaitTermination()
    batch = search.recommend_batch(tables.searches(spark, store), vectors, catalog)
    answers = streams.read_answers(spark, f"{scratch}/answers", batch.columns)
    assert sorted(map(repr, answers.collect())) == sorted(map(repr, batch.collect()))


def test_new_progress_folders_keep_earlier_lines_and_answers(spark, data_dir, scratch):
    import os

    store, state = f"{data_dir}/odd", f"{scratch}/state"
    catalog_store.stage(tables.catalog(spark, store), state)
    for table, order in (("product_feed", ["line_no"]), ("search_requests", ["query_id"])):
        landing = f"{scratch}/{table}"
        os.makedirs(landing)
        for i, file in enumerate(_land(spark, store, table, landing, 2, order)):
            os.makedirs(f"{landing}/{i}")
            pq.write_table(pq.read_table(file), f"{landing}/{i}/part.parquet")
    for i in range(2):
        feed = spark.readStream.schema(tables.FEED_SCHEMA).parquet(f"{scratch}/product_feed/{i}")
        streams.ingest_feed_stream(feed, state, f"{scratch}/bad", f"{scratch}/feed-{i}").awaitTermination()
        asked = spark.readStream.schema(tables.SEARCH_SCHEMA).parquet(f"{scratch}/search_requests/{i}")
        vectors, catalog = tables.vectors(spark, store), tables.catalog(spark, store)
        streams.recommend_stream(asked, vectors, catalog, f"{scratch}/answers", f"{scratch}/asked-{i}").awaitTermination()
        # A version that a crash left without an entry in the log does not count.
        tables.catalog(spark, store).limit(0).write.parquet(f"{state}/version={2**62 + i}")
    as_rows = lambda df: sorted(map(tuple, df.collect()), key=repr)
    merged = ingest.merge_feed(tables.catalog(spark, store), tables.feed(spark, store))
    assert as_rows(catalog_store.read(spark, state)) == as_rows(merged)
    answers = streams.read_answers(spark, f"{scratch}/answers", ["query_id", "rank", "parent_asin"])
    want = search.recommend_batch(tables.searches(spark, store), vectors, catalog)
    assert as_rows(answers) == as_rows(want.select("query_id", "rank", "parent_asin"))
