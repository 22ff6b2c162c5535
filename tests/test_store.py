"""Row numbering, range shards and the files they are written to."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reviewrank.operators.numbering import sorted_row_number
from reviewrank.plans import ingest
from reviewrank.sources import tables


def test_numbering_is_dense_with_a_hot_group_and_null_group(spark):
    # One group holds most rows; a null key is a group of its own.
    rows = [("hot", i % 97) for i in range(3000)] + [(None, i) for i in range(40)] + [("cold", 5)] * 3
    df = spark.createDataFrame(rows, "g string, v int")
    numbered = sorted_row_number(df, [F.col("v").desc(), F.col("g")], partition_by=["g"], name="n")
    got = numbered.groupBy("g").agg(F.count("*").alias("c"), F.min("n").alias("lo"), F.max("n").alias("hi"), F.countDistinct("n").alias("d"))
    for r in got.collect():
        assert (r.lo, r.hi, r.d) == (1, r.c, r.c)
    ordered = [r.v for r in numbered.where(F.col("g") == "hot").orderBy("n").collect()]
    assert ordered == sorted(ordered, reverse=True)


def test_range_shards_cover_every_row(spark, data_dir, scratch):
    reviews = tables.reviews(spark, f"{data_dir}/odd")
    store = ingest.ingest_reviews(reviews, f"{scratch}/shards", rows_per_shard=1000)
    total = reviews.count()
    manifest = sorted(ingest.shard_manifest(store).collect())
    assert sum(r.rows for r in manifest) == total
    assert [r.shard for r in manifest] == list(range(len(manifest)))
    assert all(r.rows == 1000 for r in manifest[:-1])
    for a, b in zip(manifest, manifest[1:]):
        assert a.last_row_index + 1 == b.first_row_index
    assert store.select("row_index").distinct().count() == total


def test_parquet_files_use_zstd_and_bounded_row_groups(spark, data_dir, scratch):
    reviews = tables.reviews(spark, f"{data_dir}/sf0.1")
    ingest.ingest_reviews(reviews, f"{scratch}/shards")
    files = glob.glob(f"{scratch}/shards/shard=*/*.parquet")
    assert files
    for path in files:
        meta = pq.ParquetFile(path).metadata
        for g in range(meta.num_row_groups):
            group = meta.row_group(g)
            assert group.num_rows <= 100_000
            assert group.column(0).compression == "ZSTD"


def test_rerun_replaces_the_shard_store(spark, data_dir, scratch):
    reviews = tables.reviews(spark, f"{data_dir}/sf0.01")
    path = f"{scratch}/shards"
    ingest.ingest_reviews(reviews, path, rows_per_shard=2000)
    again = ingest.ingest_reviews(reviews, path, rows_per_shard=2000)
    assert again.count() == reviews.count()
    assert sorted(r.shard for r in again.select("shard").distinct().collect()) == [0, 1, 2]


def test_write_vector_batch_leaves_other_batches(spark, scratch):
    from reviewrank.sources.parquet import write_vector_batch

    rows = spark.createDataFrame([(1, "A", [1.0]), (2, "B", [2.0])], "review_id bigint, parent_asin string, embedding array<float>")
    path = f"{scratch}/v"
    for b in range(3):
        write_vector_batch(rows, path, b)
    before = sorted(glob.glob(f"{path}/batch=1/*") + glob.glob(f"{path}/batch=2/*"))
    write_vector_batch(rows.limit(1), path, 0)
    assert sorted(glob.glob(f"{path}/batch=1/*") + glob.glob(f"{path}/batch=2/*")) == before
    counts = {r.batch: r["count"] for r in spark.read.parquet(path).groupBy("batch").count().collect()}
    assert counts == {0: 1, 1: 2, 2: 2}


def test_conform_and_relabel(spark):
    import pytest

    df = spark.createDataFrame([(1, "x", 9)], "review_id bigint, parent_asin string, extra int")
    got = tables.conform(df, tables.VECTOR_SCHEMA)
    assert got.columns == ["review_id", "parent_asin", "embedding", "batch"]
    assert got.first().embedding is None
    assert tables.relabel(df, ["a", "b", "c"]).columns == ["a", "b", "c"]
    with pytest.raises(ValueError):
        tables.relabel(df, ["a", "b"])


def test_row_slices_cover_all_rows_with_many_copies(spark):
    from reviewrank.plans.reviews import row_slice

    # Made-up rows: id 5 is delivered 40 times.
    rows = [(i, f"t{i}") for i in range(20)] + [(5, "t5")] * 40 + [(7, "t7")]
    df = spark.createDataFrame(rows, "review_id bigint, text string")
    whole = sorted((r.row_index, r.review_id) for r in row_slice(df, 0, 1000).collect())
    assert [i for i, _ in whole] == list(range(len(rows)))
    assert [k for _, k in whole] == sorted(k for k, _ in rows)
    parts = []
    for lo in range(0, 70, 9):
        parts += [(r.row_index, r.review_id) for r in row_slice(df, lo, lo + 9).collect()]
    assert sorted(parts) == whole
    assert row_slice(df, 10, 10).count() == 0
