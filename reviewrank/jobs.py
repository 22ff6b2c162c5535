"""Named jobs over a store of tables: ``job(spark, store, **params) -> DataFrame``.

Each job reads the tables it needs from ``store`` (a folder with one
``<table>.parquet`` dataset per table), composes the library's DataFrame functions
and returns the lazy result. Jobs that write take the destination as a parameter;
when none is given they write into a fresh folder under the session's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.functions.encoders import MODEL_NAME, OnnxSentenceEncoder, SentenceTransformerEncoder
from reviewrank.operators import compressed_vectors
from reviewrank.plans import approx as approx_plans
from reviewrank.plans import catalog as catalog_plans
from reviewrank.plans import embedding as embedding_plans
from reviewrank.plans import ingest as ingest_plans
from reviewrank.plans import reviewers as reviewer_plans
from reviewrank.plans import reviews as review_plans
from reviewrank.plans import search
from reviewrank.plans import vectors as vector_plans
from reviewrank.session import checkpoint_dir
from reviewrank.streaming import jobs as streams
from reviewrank.sources import catalog_store
from reviewrank.sources import feed as feed_source
from reviewrank.sources import tables, vector_store


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's output inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


# --- search and rank -------------------------------------------------------------


def knn_single(spark: SparkSession, store: str, query_id: int | None = None, k: int = 100) -> DataFrame:
    """The k nearest stored review vectors of one search (default: the first valid one)."""
    searches = tables.searches(spark, store)
    if query_id is None:
        query_id = search.first_valid_query_id(searches)
    one = searches.where(F.col("query_id") == F.lit(query_id))
    return search.knn_hits(search.valid_queries(one), tables.vectors(spark, store), k)


def knn_batch(spark: SparkSession, store: str, k: int = 100) -> DataFrame:
    """The k nearest stored review vectors of every search with a valid vector."""
    queries = search.valid_queries(tables.searches(spark, store))
    return search.knn_hits(queries, tables.vectors(spark, store), k)


def attach_hit_reviews(spark: SparkSession, store: str, k: int = 100) -> DataFrame:
    """Each search's hits with the review behind them, in hit order."""
    queries = search.valid_queries(tables.searches(spark, store))
    hits = search.knn_hits(queries, tables.vectors(spark, store), k)
    return search.attach_reviews(hits, tables.reviews(spark, store))


def distinct_hit_products(spark: SparkSession, store: str, k: int = 100) -> DataFrame:
    """Distinct products behind each search's hits, in order of first appearance."""
    return search.distinct_products(knn_batch(spark, store, k))


def candidate_products(spark: SparkSession, store: str, k: int = 100) -> DataFrame:
    """Catalog rows of each search's hit products."""
    queries = search.valid_queries(tables.searches(spark, store))
    hits = search.knn_hits(queries, tables.vectors(spark, store), k)
    return search.candidate_products(hits, tables.catalog(spark, store))


def rating_priors(spark: SparkSession, store: str, k: int = 100) -> DataFrame:
    """Per search, the two Bayesian priors of its candidates and the counts behind them."""
    queries = search.valid_queries(tables.searches(spark, store))
    hits = search.knn_hits(queries, tables.vectors(spark, store), k)
    return search.rating_priors(hits, tables.catalog(spark, store))


def recommend(
    spark: SparkSession, store: str, query_id: int | None = None, k: int = 100, n: int = 5
) -> DataFrame:
    """Top n products for one search (default: the first search with a valid vector)."""
    searches = tables.searches(spark, store)
    if query_id is None:
        query_id = search.first_valid_query_id(searches)
    return search.recommend(
        searches, tables.vectors(spark, store), tables.catalog(spark, store), query_id, k, n
    )


def recommend_batch(spark: SparkSession, store: str, k: int = 100, n: int = 5) -> DataFrame:
    """Top n products for every search that carries a valid vector."""
    return search.recommend_batch(
        tables.searches(spark, store), tables.vectors(spark, store), tables.catalog(spark, store), k, n
    )


def recommend_like_review(
    spark: SparkSession, store: str, review_id: int | None = None, k: int = 100, n: int = 5
) -> DataFrame:
    """Top n products near a stored review (default: the first review with a valid vector)."""
    vectors = tables.vectors(spark, store)
    if review_id is None:
        review_id = search.first_valid_review_id(vectors)
    return search.recommend_like_review(vectors, tables.catalog(spark, store), review_id, k, n)


def explain_recommendations(spark: SparkSession, store: str, k: int = 100, n: int = 5) -> DataFrame:
    """Top n products of every search with the number of hits behind them and the nearest review."""
    return search.explain_recommendations(
        tables.searches(spark, store), tables.vectors(spark, store), tables.catalog(spark, store),
        tables.reviews(spark, store), k, n,
    )


def recommendation_changes(spark: SparkSession, store: str, k: int = 100, n: int = 5) -> DataFrame:
    """How the catalog feed would change the top n products of every search; nothing is written to the catalog."""
    catalog = tables.catalog(spark, store)
    return search.compare_catalogs(
        tables.searches(spark, store), tables.vectors(spark, store), catalog_plans.dedupe_catalog(catalog),
        ingest_plans.merge_feed(catalog, tables.feed(spark, store)), k, n,
    )


# --- catalog ----------------------------------------------------------------------


def bayesian_rank(spark: SparkSession, store: str) -> DataFrame:
    """The whole catalog ranked by Bayesian average, priors from the catalog itself."""
    return catalog_plans.rank_catalog(tables.catalog(spark, store))


def bayesian_rank_by_category(spark: SparkSession, store: str) -> DataFrame:
    """Catalog ranked within each main category, priors per category."""
    return catalog_plans.rank_catalog_by_category(tables.catalog(spark, store))


def top_products_by_category(spark: SparkSession, store: str, n: int = 5) -> DataFrame:
    """The n best products of each main category by Bayesian average."""
    return catalog_plans.rank_catalog_by_category(tables.catalog(spark, store), n=n)


def catalog_priors_approx(spark: SparkSession, store: str, accuracy: int = 10_000) -> DataFrame:
    """Catalog-wide priors estimated with bounded rank error."""
    return catalog_plans.catalog_priors_approx(tables.catalog(spark, store), accuracy)


def flatten_catalog(spark: SparkSession, store: str) -> DataFrame:
    """Catalog rows in flat display form."""
    return catalog_plans.flatten_catalog(tables.catalog(spark, store))


def dedupe_catalog(spark: SparkSession, store: str) -> DataFrame:
    """One catalog row per product."""
    return catalog_plans.dedupe_catalog(tables.catalog(spark, store))


def lookup_catalog(spark: SparkSession, store: str, keys: list[str | None] | None = None) -> DataFrame:
    """Catalog rows for a list of product keys (default: the products behind the first
    valid search's hits, the way a search looks up its candidates)."""
    if keys is None:
        hits = knn_single(spark, store)
        keys = [r[0] for r in hits.select("parent_asin").distinct().collect()]
    return catalog_plans.lookup_catalog(tables.catalog(spark, store), keys)


def publish_catalog(
    spark: SparkSession, store: str, table: str = "catalog", path: str | None = None
) -> DataFrame:
    """Publish the staged catalog as a named SQL table and read it back by name."""
    if path is None:
        path = work_folder(spark, "catalog-table")
    return catalog_plans.publish_catalog(tables.catalog(spark, store), table, path)


def recommend_from_table(
    spark: SparkSession, store: str, table: str = "catalog", path: str | None = None, k: int = 100
) -> DataFrame:
    """Search with every request vector; rank all candidates fetched by key from the
    published catalog table, in flat display form."""
    published = publish_catalog(spark, store, table, path)
    return catalog_plans.recommend_from_table(
        tables.searches(spark, store), tables.vectors(spark, store), published, k
    )


def validate_catalog_paths(
    spark: SparkSession, store: str, table: str = "catalog", path: str | None = None, k: int = 100
) -> DataFrame:
    """Top five per search through the Parquet catalog and through the SQL table, side by side."""
    published = publish_catalog(spark, store, table, path)
    return catalog_plans.validate_catalog_paths(
        tables.searches(spark, store),
        tables.vectors(spark, store),
        tables.catalog(spark, store),
        published,
        k,
    )


# --- reviews ----------------------------------------------------------------------


def dedupe_reviews(spark: SparkSession, store: str) -> DataFrame:
    """Each review once, re-deliveries dropped."""
    return review_plans.dedupe_reviews(tables.reviews(spark, store))


def rating_from_reviews(spark: SparkSession, store: str) -> DataFrame:
    """Per product review count and mean rating, recomputed from reviews."""
    return review_plans.rating_from_reviews(tables.reviews(spark, store))


def rank_from_reviews(spark: SparkSession, store: str) -> DataFrame:
    """All reviewed products ranked by Bayesian average of recomputed ratings."""
    return review_plans.rank_from_reviews(tables.reviews(spark, store))


def catalog_rating_check(spark: SparkSession, store: str) -> DataFrame:
    """Shown catalog ratings against ratings recomputed from reviews."""
    return review_plans.catalog_rating_check(tables.catalog(spark, store), tables.reviews(spark, store))


def orphan_products(spark: SparkSession, store: str) -> DataFrame:
    """Reviewed products that have no catalog row."""
    return review_plans.orphan_products(tables.reviews(spark, store), tables.catalog(spark, store))


def products_without_vectors(spark: SparkSession, store: str) -> DataFrame:
    """Catalog products with reviews but no vector fit for search."""
    return review_plans.products_without_vectors(
        tables.reviews(spark, store), tables.vectors(spark, store), tables.catalog(spark, store)
    )


def review_text_quality(spark: SparkSession, store: str) -> DataFrame:
    """Review texts profiled as null, empty, blank or text."""
    return review_plans.review_text_quality(tables.reviews(spark, store))


def late_reviews(spark: SparkSession, store: str) -> DataFrame:
    """Reviews that arrived a week or more after they were written, by month and delay."""
    return review_plans.late_reviews(tables.reviews(spark, store))


def search_text_quality(spark: SparkSession, store: str, long_chars: int = 1000) -> DataFrame:
    """Search texts profiled as null, empty, blank, long or text."""
    return review_plans.search_text_quality(tables.searches(spark, store), long_chars)


def reviews_without_vectors(spark: SparkSession, store: str) -> DataFrame:
    """Reviews with text that still lack a valid stored vector."""
    return review_plans.reviews_without_vectors(tables.reviews(spark, store), tables.vectors(spark, store))


def review_row_range(spark: SparkSession, store: str, start: int = 0, end: int = 50_000) -> DataFrame:
    """Reviews at positions [start, end) in review_id order (default: the first batch)."""
    return review_plans.review_row_range(tables.reviews(spark, store), start, end)


# --- stored vectors ---------------------------------------------------------------


def valid_vectors(spark: SparkSession, store: str) -> DataFrame:
    """Stored vectors fit for search."""
    return vector_plans.valid_vectors(tables.vectors(spark, store))


def vector_stats(spark: SparkSession, store: str) -> DataFrame:
    """Per-batch counts of processed, valid, null, wrong-length and non-finite vectors."""
    return vector_plans.vector_stats(tables.vectors(spark, store))


def normalize_vectors(spark: SparkSession, store: str) -> DataFrame:
    """Valid search vectors scaled to unit length."""
    return vector_plans.normalize_vectors(tables.searches(spark, store))


def read_vector_batches(spark: SparkSession, store: str, batches: list[int] | None = None) -> DataFrame:
    """Stored vectors of the chosen batches, every batch by default."""
    return vector_plans.read_vector_batches(tables.vectors(spark, store), batches)


def vector_batch_overlaps(spark: SparkSession, store: str) -> DataFrame:
    """Reviews stored in more than one vector row."""
    return vector_plans.vector_batch_overlaps(tables.vectors(spark, store))


def store_vector_batches(spark: SparkSession, store: str, path: str | None = None) -> DataFrame:
    """Put every batch of review_vectors into the versioned store at ``path``, all at once; returns the store."""
    path = path or work_folder(spark, "vector-store")
    vector_store.replace_batches(tables.vectors(spark, store), path)
    return vector_store.read(spark, path)


def repair_vector_store(spark: SparkSession, store: str, path: str | None = None) -> DataFrame:
    """Write the vector store with one row per review to ``path`` and read it back."""
    return vector_plans.repair_vector_store(tables.vectors(spark, store), path or work_folder(spark, "review-vectors"))


# --- feed and ingestion -----------------------------------------------------------


def ingest_reviews(
    spark: SparkSession, store: str, path: str | None = None, rows_per_shard: int = 7_000_000
) -> DataFrame:
    """Raw reviews into a Parquet store of range shards; returns the store read back."""
    path = path or work_folder(spark, "review-shards")
    return ingest_plans.ingest_reviews(tables.reviews(spark, store), path, rows_per_shard)


def stored_review_slice(
    spark: SparkSession, store: str, start: int = 0, end: int = 50_000, path: str | None = None
) -> DataFrame:
    """Reviews at positions [start, end) of the review store at ``path`` (a new one if None), from the files that hold them."""
    if path is None:
        path = work_folder(spark, "review-shards")
        ingest_plans.ingest_reviews(tables.reviews(spark, store), path)
    return ingest_plans.stored_slice(spark, path, start, end)


def shard_manifest(
    spark: SparkSession, store: str, path: str | None = None, rows_per_shard: int = 7_000_000
) -> DataFrame:
    """Rows and id ranges of each shard of the review store at ``path``, which is only read.

    Without a path the reviews are first written to a store of their own.
    """
    shards = spark.read.parquet(path) if path else ingest_reviews(spark, store, None, rows_per_shard)
    return ingest_plans.shard_manifest(shards)


def ingest_catalog(
    spark: SparkSession, store: str, path: str | None = None, quarantine_path: str | None = None
) -> DataFrame:
    """The raw catalog feed parsed into Parquet, bad lines set aside."""
    path = path or work_folder(spark, "catalog-feed")
    quarantine_path = quarantine_path or work_folder(spark, "catalog-feed-quarantine")
    return ingest_plans.ingest_catalog(tables.feed(spark, store), path, quarantine_path)


def quarantine_feed_lines(spark: SparkSession, store: str) -> DataFrame:
    """Feed lines the catalog ingest sets aside, with the reason."""
    return feed_source.quarantined_lines(tables.feed(spark, store))


def infer_feed_schema(spark: SparkSession, store: str, sample_rows: int = 150_000) -> DataFrame:
    """The catalog schema inferred from the leading feed lines."""
    return feed_source.schema_rows(tables.feed(spark, store), sample_rows)


def feed_schema_drift(spark: SparkSession, store: str) -> DataFrame:
    """Feed fields the catalog schema lacks."""
    return feed_source.schema_drift(tables.feed(spark, store))


def catalog_changes(spark: SparkSession, store: str) -> DataFrame:
    """Which products the feed would add, change or leave unchanged."""
    return ingest_plans.catalog_changes(tables.catalog(spark, store), tables.feed(spark, store))


def upsert_catalog(spark: SparkSession, store: str, table_path: str | None = None) -> DataFrame:
    """Merge the feed into the catalog store at ``table_path`` in place (a new one, staged
    from product_records, if no path is given) and return the merged catalog."""
    if table_path is None:
        table_path = work_folder(spark, "catalog")
        catalog_store.stage(tables.catalog(spark, store), table_path)
    return ingest_plans.upsert_catalog(spark, table_path, tables.feed(spark, store))


# --- embedding --------------------------------------------------------------------


def embed_reviews_hashing(spark: SparkSession, store: str, dim: int = 384) -> DataFrame:
    """Every review text as a unit hashing vector (the lexical stand-in encoder)."""
    return embedding_plans.embed_reviews_hashing(tables.reviews(spark, store), dim)


def embed_review_batch_hashing(spark: SparkSession, store: str, b: int = 0, path: str | None = None) -> DataFrame:
    """The hashing vectors of one 50,000-row batch, stored in place of that batch alone."""
    return embedding_plans.embed_review_batch_hashing(
        tables.reviews(spark, store), path or work_folder(spark, "review-vectors"), b
    )


def embed_queries_hashing(spark: SparkSession, store: str, dim: int = 384) -> DataFrame:
    """Every search text as hashing token counts, not normalised."""
    return embedding_plans.embed_queries_hashing(tables.searches(spark, store), dim)


def recommend_text_hashing(spark: SparkSession, store: str, k: int = 100, n: int = 5) -> DataFrame:
    """Text search end to end with the hashing encoder on reviews and searches."""
    return embedding_plans.recommend_text_hashing(
        tables.searches(spark, store), tables.reviews(spark, store), tables.catalog(spark, store), k, n
    )


def sentence_encoder(spark: SparkSession):
    """The all-MiniLM-L6-v2 encoder factory configured for this session.

    ``spark.reviewrank.encoder.onnxDir`` names a folder (reachable from every
    executor) with an ONNX export of the model and its ``tokenizer.json``; without it
    the sentence-transformers package loads the model by name on the executors.
    """
    onnx_dir = spark.conf.get("spark.reviewrank.encoder.onnxDir", None)
    if onnx_dir:
        return OnnxSentenceEncoder(onnx_dir)
    return SentenceTransformerEncoder(spark.conf.get("spark.reviewrank.encoder.model", MODEL_NAME))


def embed_reviews(spark: SparkSession, store: str, path: str | None = None, encoder=None) -> DataFrame:
    """Every review text embedded with the sentence model into batches of 50,000 rows."""
    path = path or work_folder(spark, "review-vectors")
    return embedding_plans.embed_reviews(
        tables.reviews(spark, store), encoder or sentence_encoder(spark), path
    )


def embed_review_batch(
    spark: SparkSession, store: str, b: int = 0, path: str | None = None, encoder=None
) -> DataFrame:
    """One 50,000-row batch embedded with the sentence model, overwriting only that batch."""
    path = path or work_folder(spark, "review-vectors")
    return embedding_plans.embed_review_batch(
        tables.reviews(spark, store), encoder or sentence_encoder(spark), path, b
    )


def embed_queries(spark: SparkSession, store: str, encoder=None) -> DataFrame:
    """Every search text embedded with the sentence model, not normalised."""
    return embedding_plans.embed_queries(tables.searches(spark, store), encoder or sentence_encoder(spark))


def recommend_text(spark: SparkSession, store: str, encoder=None, k: int = 100, n: int = 5) -> DataFrame:
    """Top n products per search text, encoded with the sentence model."""
    return embedding_plans.recommend_text(
        tables.searches(spark, store),
        tables.vectors(spark, store),
        tables.catalog(spark, store),
        encoder or sentence_encoder(spark),
        k,
        n,
    )


# --- partitioned and approximate search -------------------------------------------


def partition_vectors_kmeans(spark: SparkSession, store: str, k: int = 256) -> DataFrame:
    """Stored vectors clustered into k groups of nearby vectors."""
    return approx_plans.partition_vectors_kmeans(tables.vectors(spark, store), k)


def build_search_index(spark: SparkSession, store: str, path: str | None = None) -> DataFrame:
    """Store the valid review vectors as a search index of nearby groups and read it back."""
    return approx_plans.build_search_index(tables.vectors(spark, store), path or work_folder(spark, "search-index"))


def update_search_index(spark: SparkSession, store: str, b: int | None = None, path: str | None = None) -> DataFrame:
    """Add the vectors of embedding batch ``b`` (default: the newest) to the search index at ``path``.

    Without a path, an index of all other batches is built first.
    """
    vectors = tables.vectors(spark, store)
    if b is None:
        b = vectors.agg(F.max("batch")).first()[0] or 0
    if path is None:
        path = work_folder(spark, "search-index")
        approx_plans.build_search_index(vectors.where(F.col("batch") != b), path)
    return approx_plans.update_search_index(vectors, path, b)


def compress_vectors(spark: SparkSession, store: str, path: str | None = None) -> DataFrame:
    """Store the valid review vectors as 8-bit codes with an error bound and read them back."""
    return compressed_vectors.write_codes(tables.vectors(spark, store), path or work_folder(spark, "vector-codes"))


def knn_compressed(spark: SparkSession, store: str, k: int = 100, codes: str | None = None) -> DataFrame:
    """The rows of ``knn_batch`` from the codes at ``codes`` (written first when none are given)
    and the few full vectors that these leave in question."""
    if codes is None:
        codes = work_folder(spark, "vector-codes")
        compress_vectors(spark, store, codes)
    return compressed_vectors.search_codes(codes, tables.vectors(spark, store), tables.searches(spark, store), k)


def _search_index(spark: SparkSession, store: str, index: str | None) -> str:
    if index is None:
        index = work_folder(spark, "search-index")
        build_search_index(spark, store, index)
    return index


def knn_approx(spark: SparkSession, store: str, k: int = 100, index: str | None = None) -> DataFrame:
    """Approximate k nearest stored vectors per search, from the nearest clusters of the
    search index at ``index`` (built first when none is given)."""
    index = _search_index(spark, store, index)
    return approx_plans.knn_approx(tables.searches(spark, store), tables.vectors(spark, store), index, k)


def recommend_approx(spark: SparkSession, store: str, k: int = 100, n: int = 5, index: str | None = None) -> DataFrame:
    """Top n products per search from the approximate search over ``index``, as for ``knn_approx``."""
    index = _search_index(spark, store, index)
    return approx_plans.recommend_approx(
        tables.searches(spark, store), tables.vectors(spark, store), tables.catalog(spark, store), index, k, n
    )


def similar_reviews_approx(spark: SparkSession, store: str, k: int = 10) -> DataFrame:
    """About k of the most similar other reviews of each embedded review, for a large corpus."""
    return approx_plans.similar_reviews_approx(tables.vectors(spark, store), k)


def similar_reviews(spark: SparkSession, store: str, k: int = 10) -> DataFrame:
    """Each embedded review's k most similar other reviews."""
    return approx_plans.similar_reviews(tables.vectors(spark, store), k)


# --- reviewers ------------------------------------------------------------------------


def products_reviewed_together(spark: SparkSession, store: str, n: int = 10) -> DataFrame:
    """The n products that share the most reviewers with each product."""
    return reviewer_plans.products_reviewed_together(tables.reviews(spark, store), n)


def recommend_for_reviewers(spark: SparkSession, store: str, k: int = 100, n: int = 5) -> DataFrame:
    """Top n products that each reviewer has not reviewed, near the reviews they rated highly."""
    return reviewer_plans.recommend_for_reviewers(
        tables.reviews(spark, store), tables.vectors(spark, store), tables.catalog(spark, store), k=k, n=n
    )


def evaluate_search(spark: SparkSession, store: str, k: int = 100, n: int = 5) -> DataFrame:
    """Per product, how often its stored reviews, used as searches, find and recommend it."""
    return reviewer_plans.evaluate_search(tables.vectors(spark, store), tables.catalog(spark, store), k, n)


# --- streams ----------------------------------------------------------------------


def ingest_reviews_stream(
    spark: SparkSession, store: str, path: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream review_records into the review store until drained; return the store."""
    path = path or work_folder(spark, "review-store")
    checkpoint = checkpoint or work_folder(spark, "review-store-progress")
    source = streams.table_stream(spark, store, "review_records", tables.REVIEW_SCHEMA)
    streams.ingest_reviews_stream(source, path, checkpoint).awaitTermination()
    return spark.read.parquet(path).select(*tables.REVIEW_COLUMNS)


def ingest_feed_stream(
    spark: SparkSession,
    store: str,
    state_root: str | None = None,
    quarantine_root: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream the catalog feed into a catalog that starts as product_records; return the
    catalog once the stream has drained."""
    if state_root is None:
        state_root = work_folder(spark, "catalog-state")
        catalog_store.stage(tables.catalog(spark, store), state_root)
    quarantine_root = quarantine_root or work_folder(spark, "catalog-quarantine")
    checkpoint = checkpoint or work_folder(spark, "catalog-feed-progress")
    source = streams.table_stream(spark, store, "product_feed", tables.FEED_SCHEMA)
    streams.ingest_feed_stream(source, state_root, quarantine_root, checkpoint).awaitTermination()
    return catalog_store.read(spark, state_root)


def recommend_stream(
    spark: SparkSession,
    store: str,
    out_root: str | None = None,
    checkpoint: str | None = None,
    k: int = 100,
    n: int = 5,
) -> DataFrame:
    """Answer streamed search requests against the stored vectors and catalog; return
    all answers once the stream has drained."""
    out_root = out_root or work_folder(spark, "answers")
    checkpoint = checkpoint or work_folder(spark, "answers-progress")
    source = streams.table_stream(spark, store, "search_requests", tables.SEARCH_SCHEMA)
    streams.recommend_stream(
        source, tables.vectors(spark, store), tables.catalog(spark, store), out_root, checkpoint, k, n
    ).awaitTermination()
    columns = ["query_id", "rank", "bayes_average_rating", *tables.CATALOG_COLUMNS]
    return streams.read_answers(spark, out_root, columns)


def embed_reviews_stream(
    spark: SparkSession,
    store: str,
    path: str | None = None,
    checkpoint: str | None = None,
    encoder=None,
) -> DataFrame:
    """Stream review_records through the sentence model into the vector store."""
    path = path or work_folder(spark, "vector-store")
    checkpoint = checkpoint or work_folder(spark, "vector-store-progress")
    source = streams.table_stream(spark, store, "review_records", tables.REVIEW_SCHEMA)
    streams.embed_reviews_stream(
        source, encoder or sentence_encoder(spark), path, checkpoint
    ).awaitTermination()
    return spark.read.parquet(path).select("review_id", "parent_asin", "embedding")
