"""Partitioned and approximate search keep their stated bounds."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewrank import jobs
from reviewrank.operators.knn import pack_blocks
from reviewrank.plans import catalog, embedding, search
from reviewrank.sources import tables


def _valid(vec):
    return vec is not None and len(vec) == 384 and all(x is not None and np.isfinite(x) for x in vec)


def test_kmeans_points_are_nearest_their_own_mean(spark, data_dir):
    store = f"{data_dir}/sf0.01"
    got = jobs.partition_vectors_kmeans(spark, store, k=16).toPandas()
    vec = tables.vectors(spark, store).toPandas()
    vec = vec[vec.embedding.apply(_valid)].merge(got, on=["review_id", "batch"])
    x = np.stack(vec.embedding.apply(lambda e: np.asarray(e, dtype=np.float64)).values)
    labels = vec.cluster.values
    assert set(labels) <= set(range(16))
    means = {c: x[labels == c].mean(axis=0) for c in set(labels)}
    keys = sorted(means)
    centres = np.stack([means[c] for c in keys])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(-1)
    own = d[np.arange(len(x)), [keys.index(c) for c in labels]]
    assert np.mean(own <= (1 + 1e-6) * d.min(axis=1)) >= 0.999


def test_knn_approx_recall(spark, data_dir):
    store = f"{data_dir}/sf0.1"
    approx = jobs.knn_approx(spark, store).toPandas()
    exact = jobs.knn_batch(spark, store).toPandas()
    recalls = []
    for q, hits in exact.groupby("query_id"):
        found = set(approx[approx.query_id == q].review_id)
        recalls.append(np.mean([r in found for r in hits.review_id]))
        assert len(approx[approx.query_id == q]) == len(hits)
    assert np.mean(recalls) >= 0.9


def test_catalog_priors_approx_rank_error(spark, data_dir):
    store = f"{data_dir}/sf0.1"
    row = jobs.catalog_priors_approx(spark, store).first()
    cat = tables.catalog(spark, store).toPandas()
    ratings = np.sort(cat.average_rating.dropna().values)
    counts = np.sort(cat.rating_number.dropna().values.astype(float))
    assert row.rows == len(cat) and row.rated == len(ratings)
    for value, values, q in ((row.prior_mean, ratings, 0.25), (row.prior_weight, counts, 0.5)):
        lo = np.searchsorted(values, value, side="left") / len(values)
        hi = np.searchsorted(values, value, side="right") / len(values)
        assert lo - 0.01 <= q <= hi + 0.01


def test_recommend_approx_shape(spark, data_dir):
    got = jobs.recommend_approx(spark, f"{data_dir}/sf0.01")
    exact = jobs.recommend_batch(spark, f"{data_dir}/sf0.01")
    assert got.columns == exact.columns
    assert got.count() == pytest.approx(exact.count(), abs=5)


def test_lookup_catalog_edges(spark, data_dir):
    cat = tables.catalog(spark, f"{data_dir}/odd")
    some = [r.parent_asin for r in cat.limit(3).collect()]
    got = catalog.lookup_catalog(cat, some + some + [None, "missing"])
    assert got.count() == cat.where(cat.parent_asin.isin(some)).count()
    assert catalog.lookup_catalog(cat, []).count() == 0


def test_similar_reviews_approx_recall(spark, data_dir):
    store = f"{data_dir}/sf0.1"
    last = jobs.similar_reviews(spark, store).groupBy("review_id").agg(F.max("distance").alias("last"), F.count("*").alias("n"))
    found = jobs.similar_reviews_approx(spark, store).join(last, "review_id").toPandas()
    assert (found.distance <= found["last"] * (1 + 1e-6)).mean() >= 0.9
    assert (found.groupby("review_id").size() == found.groupby("review_id").n.first()).all()


def test_one_batch_of_vectors_is_stored_alone(spark, data_dir, scratch):
    reviews = tables.reviews(spark, f"{data_dir}/sf0.001")
    for b in (0, 1):
        embedding.embed_review_batch_hashing(reviews, scratch, b, 100)
    before = {p: p.read_bytes() for p in Path(scratch, "batch=1").iterdir()}
    again = embedding.embed_review_batch_hashing(reviews, scratch, 0, 100)
    assert again.count() == 100 and {p: p.read_bytes() for p in Path(scratch, "batch=1").iterdir()} == before
    assert embedding.embed_review_batch_hashing(reviews, scratch, 10**6, 100).isEmpty()


def test_lookup_catalog_with_a_long_key_list(spark, data_dir):
    cat = tables.catalog(spark, f"{data_dir}/odd")
    real = [r.parent_asin for r in cat.select("parent_asin").distinct().collect()]
    # Made-up keys that match nothing.
    keys = real + [f"NO{i:08d}" for i in range(12_000)] + [None]
    got = sorted(map(tuple, catalog.lookup_catalog(cat, keys).collect()), key=repr)
    assert got == sorted(map(tuple, cat.collect()), key=repr)


def test_indexed_search_broadcasts_no_vectors(spark, data_dir, scratch):
    store = f"{data_dir}/sf0.01"
    jobs.build_search_index(spark, store, scratch)
    found = jobs.knn_approx(spark, store, index=scratch)
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "simple")
    assert "Join" in plan and "BroadcastExchange" not in plan


def test_blocks_hold_one_group_of_unsorted_rows(spark):
    # Made-up vectors, dealt to five groups in turn.
    rows = spark.range(0, 20_000, 1, 1).selectExpr("id", "int(id % 5) as cell", "array(float(id), float(1)) as embedding")
    packed = pack_blocks(rows, "id", None, "embedding", 2, "cell").select("group", "ids").collect()
    assert sorted(i for b in packed for i in b.ids) == list(range(20_000)) and len(packed) <= 10
    assert all(i % 5 == b.group for b in packed for i in b.ids)
