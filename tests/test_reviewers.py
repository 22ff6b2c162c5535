"""Jobs about reviewers, search quality, compressed vectors and index updates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from oracle import assert_same
from reviewrank import jobs
from reviewrank.operators import compressed_vectors
from reviewrank.operators.knn import _Excluded, _QueryBlock, exact_knn
from reviewrank.plans import  reviews, search
from reviewrank.sources import tables


def test_late_reviews_do_not_depend_on_the_time_zone(spark, data_dir):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert_same(jobs.late_reviews(spark, f"{data_dir}/sf0.01"), f"{data_dir}/sf0.01", reviews.LATE_REVIEWS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_values_left_out_are_found_for_all_queries_at_once():
    excluded = _Excluded(pa.array(['["b","a"]', None, '["c","b"]', "[]"]))
    queries, rows = excluded.pairs(pa.array(["b", None, "x", "a", "b"]))
    assert sorted(zip(queries.tolist(), rows.tolist())) == [(0, 0), (0, 3), (0, 4), (2, 0), (2, 4)]
    assert (np.diff(queries) >= 0).all()
    assert not len(excluded.pairs(pa.array([None, None], pa.string()))[0])
    assert not len(_Excluded(pa.array([None, "[]"], pa.string())).pairs(pa.array(["a"]))[0])


def test_many_searches_are_dealt_out_before_the_rows(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((5000, 4)).astype("float32")
    rows = spark.createDataFrame([(i, "p", v.tolist()) for i, v in enumerate(vectors)], "review_id long, parent_asin string, embedding array<float>")
    searches = rows.selectExpr("review_id AS query_id", "embedding").repartition(3)
    hits = exact_knn(rows.repartition(40), searches, 2, dim=4)
    found = {(h.query_id, h.hit_rank): h.review_id for h in hits.collect()}
    distance = np.square(vectors[:, None].astype(float) - vectors[None]).sum(2)
    nearest = np.argsort(distance, axis=1, kind="stable")[:, :2]
    assert found == {(q, i + 1): int(r) for q, row in enumerate(nearest) for i, r in enumerate(row)}


def test_codes_bound_the_distance():
    rng = np.random.default_rng(1)
    x = np.vstack([rng.standard_normal((50, 384)) * 10.0 ** rng.integers(-9, 9, (50, 1)), np.zeros(384), np.eye(384)[:3]])
    codes, scale, error = compressed_vectors.encode(x)
    distance = np.sqrt(np.square(x - codes * scale[:, None]).sum(1))
    assert (error >= distance).all() and (error <= 0.08 * np.abs(x).max(1)).all() and error[50] == 0


def test_search_by_codes_equals_the_exact_search(spark, data_dir, scratch):
    for folder in ("odd", "sf0.1"):
        store = f"{data_dir}/{folder}"
        stored = jobs.compress_vectors(spark, store, scratch)
        valid = jobs.valid_vectors(spark, store)
        assert stored.select("review_id", "batch", "parent_asin").exceptAll(valid.select("review_id", "batch", "parent_asin")).isEmpty()
        assert stored.count() == valid.count()
        found = jobs.knn_compressed(spark, store, codes=scratch)
        exact = jobs.knn_batch(spark, store)
        assert found.columns == exact.columns and sorted(found.collect()) == sorted(exact.collect())
    # Of 2,752 stored vectors a search reads about 140.
    queries = search.valid_queries(tables.searches(spark, store))
    assert compressed_vectors.candidates(spark, scratch, queries).count() < 200 * queries.count()
    # A store of no vectors replaces the earlier one.
    assert compressed_vectors.write_codes(valid.where("false"), scratch).isEmpty()


def test_search_by_codes_with_ties_and_few_rows(spark, scratch):
    # Made-up vectors: many equal ones, and fewer than k in all.
    rows = [(i, 0, f"P{i}", [1.0, 0.0]) for i in range(30)] + [(40, 1, "Q", [0.0, 2.0]), (41, 1, "Q", None), (3, 1, "P3", [1.0, 0.0])]
    stored = spark.createDataFrame(rows, "review_id long, batch int, parent_asin string, embedding array<float>")
    queries = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None)], "query_id long, embedding array<float>")
    compressed_vectors.write_codes(stored, scratch, 2)
    for k in (5, 100):
        found = compressed_vectors.search_codes(scratch, stored, queries, k, 2).collect()
        assert sorted(found) == sorted(exact_knn(stored, queries, k, dim=2).collect())


def test_rows_that_a_query_leaves_out(spark):
    stored = spark.createDataFrame([(i, f"P{i % 3}", [float(i), 0.0]) for i in range(9)], "review_id long, parent_asin string, embedding array<float>")
    queries = spark.createDataFrame(
        [(1, [0.0, 0.0], ["P0", "P1"]), (2, [0.0, 0.0], None), (3, [8.0, 0.0], ["P0", "P1", "P2"])],
        "query_id long, embedding array<float>, known array<string>",
    )
    found = exact_knn(stored, queries, 4, dim=2, exclude="known").collect()
    assert sorted((r.query_id, r.review_id) for r in found) == [(1, 2), (1, 5), (1, 8), (2, 0), (2, 1), (2, 2), (2, 3)]


def test_searches_with_few_elements_find_their_nearest_rows():
    rng = np.random.default_rng(4)
    x = rng.standard_normal((500, 64)).astype("float32")
    queries = np.zeros((300, 64), "float32")
    queries[np.arange(300), rng.integers(0, 9, 300)] = rng.integers(1, 4, 300)
    block = _QueryBlock(np.arange(300), queries, 5)
    block.score(x, np.arange(500), pa.array(["p"] * 500))
    found = block.best.found()[2].reshape(300, 5)
    distance = np.square(x[None].astype(float) - queries[:, None]).sum(2)
    assert (found == np.argsort(distance, axis=1, kind="stable")[:, :5]).all()
