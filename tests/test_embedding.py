"""Text encoders and embedding jobs, with a made-up encoder standing in for the model."""

import numpy as np
from pyspark.sql import functions as F

from reviewrank.functions.encoders import embed_text, hash_embed
from reviewrank.plans import embedding
from reviewrank.sources import tables


class LengthEncoder:
    """Made up for the test: a 3-d vector from the text's length and letters."""

    def key(self):
        return ("length-encoder",)

    def __call__(self):
        def encode(texts):
            return np.array([[len(t), t.count("a") + 1.0, 2.0] for t in texts], dtype=np.float64)

        return encode


def test_hash_embed_counts_and_nulls(spark):
    df = spark.createDataFrame([("Hello, WORLD hello",), ("",), (None,), ("!!! ééé",)], "text string")
    rows = df.select(hash_embed("text", 8, False).alias("v"), hash_embed("text", 8, True).alias("u")).collect()
    assert sum(rows[0].v) == 3.0 and max(rows[0].v) == 2.0
    assert abs(sum(x * x for x in rows[0].u) - 1.0) < 1e-6
    assert rows[1].v is None and rows[2].v is None and rows[3].v is None


def test_embed_text_keeps_rows_and_normalises(spark):
    df = spark.createDataFrame([(1, "banana"), (2, None), (3, ""), (4, "   ")], "id int, text string")
    got = {r.id: r.embedding for r in embed_text(df, LengthEncoder()).collect()}
    assert got[2] is None and got[3] is None
    assert abs(np.linalg.norm(got[1]) - 1.0) < 1e-6
    assert got[4] is not None  # white space still reaches the encoder
    raw = {r.id: r.embedding for r in embed_text(df, LengthEncoder(), normalize=False).collect()}
    assert raw[1] == [6.0, 4.0, 2.0]


def test_embed_review_batch_overwrites_only_that_batch(spark, data_dir, scratch):
    reviews = tables.reviews(spark, f"{data_dir}/sf0.01")
    path = f"{scratch}/vectors"
    full = embedding.embed_reviews(reviews, LengthEncoder(), path, batch_size=1000)
    assert full.count() == reviews.count()
    before = {r.batch: r.c for r in full.groupBy("batch").agg(F.count("*").alias("c")).collect()}
    other = sorted(map(tuple, spark.read.parquet(path).where("batch = 2").collect()))
    again = embedding.embed_review_batch(reviews, LengthEncoder(), path, 1, batch_size=1000)
    assert again.count() == before[1]
    assert sorted(map(tuple, spark.read.parquet(path).where("batch = 2").collect())) == other
    assert embedding.embed_review_batch(reviews, LengthEncoder(), path, 99, batch_size=1000).count() == 0


def test_recommend_text_with_stand_in_encoder_runs(spark, data_dir):
    store = f"{data_dir}/sf0.01"
    got = embedding.embed_queries(tables.searches(spark, store), LengthEncoder())
    assert got.count() == tables.searches(spark, store).count()


def test_embed_reviews_counts_rows_and_null_vectors(spark, data_dir, scratch):
    from pyspark.sql import Observation

    reviews = tables.reviews(spark, f"{data_dir}/sf0.01")
    seen = Observation("counts")
    embedding.embed_reviews(reviews, LengthEncoder(), f"{scratch}/v", observation=seen)
    assert seen.get["rows"] == reviews.count()
    assert seen.get["null_vectors"] == reviews.where("text is null or text = ''").count()


def test_model_jobs_run_with_any_encoder_factory(spark, data_dir):
    from reviewrank import jobs

    store = f"{data_dir}/sf0.01"
    n_reviews = tables.reviews(spark, store).count()
    assert jobs.embed_reviews(spark, store, encoder=LengthEncoder()).count() == n_reviews
    batch = jobs.embed_review_batch(spark, store, b=0, encoder=LengthEncoder())
    assert batch.count() == min(n_reviews, 50_000)
    assert jobs.embed_queries(spark, store, encoder=LengthEncoder()).count() == tables.searches(spark, store).count()
    # The made-up encoder's vectors have 3 values, so no stored 384-value vector is
    # comparable and the search finds nothing; the plan still runs end to end.
    assert jobs.recommend_text(spark, store, encoder=LengthEncoder()).count() == 0
    assert jobs.embed_reviews_stream(spark, store, encoder=LengthEncoder()).count() == n_reviews
