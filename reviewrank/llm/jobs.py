"""The corpus jobs as ``job(spark, store)``, each over whole tables of a store folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewrank.llm import (
    bpe,
    decontaminate,
    embedding_dedup,
    html_text,
    language_id,
    lexical_search,
    line_dedup,
    merkle,
    quality,
    secret_scan,
    simhash,
    suffix_dedup,
    token_counts,
)


#: Words of a repeated run of lines from which it is a passage; shorter ones, such as headings, repeat by chance.
RUN_WORDS = 10


def _table(spark: SparkSession, store: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{store}/{name}.parquet")


def embedding_near_duplicates(spark: SparkSession, store: str) -> DataFrame:
    """Near-duplicate vectors of one label, with the number of links and the component."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, store, "embeddings"))


def simhash_near_duplicates(spark: SparkSession, store: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.simhash_near_duplicates(_table(spark, store, "documents"))


def bpe_round_trip(spark: SparkSession, store: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.round_trip_digests(_table(spark, store, "documents"), bpe.vocabulary_path())


def benchmark_contamination(spark: SparkSession, store: str) -> DataFrame:
    """Documents that hold benchmark questions, as they are or with new parameters."""
    return decontaminate.contaminated_documents(_table(spark, store, "documents"), _table(spark, store, "benchmark"))


def repeated_line_runs(spark: SparkSession, store: str) -> DataFrame:
    """Documents without the runs of lines that occur earlier in the corpus."""
    return line_dedup.dedup_lines(_table(spark, store, "documents"), min_words=RUN_WORDS).select("doc_id", "text", "n_lines", "n_removed")


def document_quality(spark: SparkSession, store: str) -> DataFrame:
    """Quality score of every document."""
    return quality.score_quality(_table(spark, store, "documents"), _table(spark, store, "labels"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Pipeline stage: drop the documents that the quality classifier rejects."""
    scores = quality.score_quality(docs, _table(spark, store, "labels"))
    return docs.join(scores.where("predicted = 0").select("doc_id").distinct(), "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Pipeline stage: delete runs of lines that occur earlier."""
    return line_dedup.dedup_lines(docs, min_words=RUN_WORDS).select(*docs.columns).withColumn("n_chars", F.length("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Pipeline stage: keep one document of each SimHash group."""
    return simhash.keep_representatives(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Pipeline stage: drop documents that hold benchmark questions."""
    return decontaminate.drop_contaminated(docs, _table(spark, store, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Pipeline stage: the token ids of every document."""
    return bpe.encode_documents(docs, bpe.vocabulary_path())


def page_texts(spark: SparkSession, store: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_main_text(_table(spark, store, "pages"))


def document_secrets(spark: SparkSession, store: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.scan_documents(_table(spark, store, "documents"))


def document_languages(spark: SparkSession, store: str) -> DataFrame:
    """Language of every document."""
    return language_id.identify_languages(_table(spark, store, "documents"))


def repeated_substrings(spark: SparkSession, store: str) -> DataFrame:
    """Counts and digest of every document without the strings of 50 bytes that occur earlier."""
    found = suffix_dedup.dedup_substrings(_table(spark, store, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, store: str) -> DataFrame:
    """Merkle digests of every document, checked against a copy in which every second text lost its line breaks."""
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    current = F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text"))
    return merkle.manifest_digests(_table(spark, store, "documents"), current)


def benchmark_search(spark: SparkSession, store: str) -> DataFrame:
    """The ten best documents for every benchmark item by their shared terms."""
    return lexical_search.rank_documents(_table(spark, store, "documents"), _table(spark, store, "benchmark"))


def document_token_counts(spark: SparkSession, store: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(_table(spark, store, "documents"), bpe.vocabulary_path())
