"""Exact search and per-search ranking on a hand-checked two-dimensional case."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewrank import jobs
from reviewrank.operators import knn
from reviewrank.operators.knn import exact_knn
from reviewrank.plans import search
from reviewrank.sources.tables import CATALOG_SCHEMA

NAN = float("nan")

VECTORS = [
    (0, "A", [1.0, 0.0], 0),
    (1, "A", [0.8, 0.6], 0),
    (2, "B", [0.6, 0.8], 0),
    (3, "C", [0.0, 1.0], 0),
    (4, "D", [0.0, -1.0], 0),
    (5, "E", [-1.0, 0.0], 0),
    (6, "B", None, 0),
    (7, "C", [1.0, 0.0, 0.0], 0),
    (8, "D", [NAN, 0.0], 0),
    (9, "E", [None, 0.0], 0),
]

RATINGS = {"A": (5.0, 1), "B": (4.5, 100), "C": (4.0, 10), "D": (3.0, 50), "E": (4.9, 1000)}


@pytest.fixture(scope="module")
def golden(spark):
    vectors = spark.createDataFrame(
        VECTORS, "review_id bigint, parent_asin string, embedding array<float>, batch int"
    )
    catalog = spark.createDataFrame(
        [
            (k, "cat", f"title {k}", r, n, [], [], "1", [], [], "store", [], "")
            for k, (r, n) in RATINGS.items()
        ],
        CATALOG_SCHEMA,
    )
    searches = spark.createDataFrame(
        [(1, None, None, "q", [1.0, 0.0])],
        "query_id bigint, asked_at timestamp, user_id string, text string, embedding array<float>",
    )
    return searches, vectors, catalog


def ranking(df):
    return [(r.parent_asin, round(r.bayes_average_rating, 6)) for r in df.orderBy("rank").collect()]


@pytest.mark.parametrize(
    "k, expected",
    [
        (2, [("A", 5.0)]),
        (4, [("B", 4.477273), ("A", 4.318182), ("C", 4.125)]),
        (5, [("B", 4.326923), ("C", 3.8125), ("A", 3.790323), ("D", 3.28125)]),
        (100, [("E", 4.857143), ("B", 4.333333), ("A", 4.019608), ("C", 4.0), ("D", 3.5)]),
    ],
)
def test_golden_ranking(golden, k, expected):
    searches, vectors, catalog = golden
    got = search.recommend_batch(searches, vectors, catalog, k=k, n=None, dim=2)
    assert ranking(got) == expected


def test_golden_hits_and_ties(golden):
    searches, vectors, _ = golden
    hits = search.knn_hits(search.valid_queries(searches, 2), vectors, 100, 2)
    rows = [(r.hit_rank, r.review_id, round(r.distance, 6)) for r in hits.orderBy("hit_rank").collect()]
    # Review 3 beats review 4 on the tie at distance 2; invalid rows never appear.
    assert rows == [(1, 0, 0.0), (2, 1, 0.4), (3, 2, 0.8), (4, 3, 2.0), (5, 4, 2.0), (6, 5, 4.0)]


def test_empty_corpus_keeps_schema(golden):
    searches, vectors, catalog = golden
    empty = vectors.where(F.lit(False))
    got = search.recommend_batch(searches, empty, catalog, dim=2)
    assert got.count() == 0
    assert got.columns[:3] == ["query_id", "rank", "bayes_average_rating"]


def test_invalid_query_finds_nothing(golden, spark):
    _, vectors, catalog = golden
    bad = spark.createDataFrame(
        [(1, None, None, "q", [NAN, 0.0]), (2, None, None, "q", None)],
        "query_id bigint, asked_at timestamp, user_id string, text string, embedding array<float>",
    )
    assert search.recommend_batch(bad, vectors, catalog, dim=2).count() == 0


def test_many_queries_equal_single_runs(spark, data_dir):
    store = f"{data_dir}/sf0.01"
    vectors = spark.read.parquet(f"{store}/review_vectors.parquet")
    searches = spark.read.parquet(f"{store}/search_requests.parquet")
    queries = search.valid_queries(searches)
    together = {tuple(r) for r in search.knn_hits(queries, vectors).collect()}
    ids = [r.query_id for r in queries.collect()]
    single = set()
    for q in ids:
        single |= {tuple(r) for r in search.knn_hits(queries.where(F.col("query_id") == q), vectors).collect()}
    assert single == together


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    store = f"{data_dir}/sf0.01"
    vectors = spark.read.parquet(f"{store}/review_vectors.parquet")
    queries = search.valid_queries(spark.read.parquet(f"{store}/search_requests.parquet"))
    a = {tuple(r) for r in search.knn_hits(queries, vectors).collect()}
    b = {tuple(r) for r in search.knn_hits(queries, vectors.repartition(13)).collect()}
    assert a == b


def test_many_copies_of_one_product_rank_like_brute_force(golden, spark):
    import pandas as pd

    searches, vectors, _ = golden
    rows = []
    for k, (r, n) in RATINGS.items():
        copies = 200 if k == "B" else (2 if k == "D" else 1)
        rows += [(k, "cat", f"title {k}", r, n, [], [], "1", [], [], "store", [], "")] * copies
    catalog = spark.createDataFrame(rows, CATALOG_SCHEMA)
    got = search.recommend_batch(searches, vectors, catalog, k=100, n=None, dim=2)
    frame = pd.DataFrame(rows, columns=[f.name for f in CATALOG_SCHEMA.fields])
    c = frame.average_rating.quantile(0.25)
    m = frame.rating_number.median()
    frame["score"] = (frame.average_rating * frame.rating_number + c * m) / (frame.rating_number + m)
    expected = frame.sort_values(["score", "parent_asin"], ascending=[False, True])
    assert ranking(got) == [(a, round(s, 6)) for a, s in zip(expected.parent_asin, expected.score)]
    assert [r.rank for r in got.orderBy("rank").collect()] == list(range(1, len(rows) + 1))
    top = search.recommend_batch(searches, vectors, catalog, k=100, n=5, dim=2)
    assert ranking(top) == ranking(got)[:5]


@pytest.mark.parametrize("count", [3, 1500])
def test_exact_search_equals_brute_force_over_several_blocks(spark, count):
    # Made-up vectors; 1500 queries and 2500 rows fill more than one block each.
    rng = np.random.default_rng(5)
    x, q = rng.integers(-3, 4, (2500, 4)).astype(float), rng.integers(-3, 4, (count, 4)).astype(float)
    corpus = spark.createDataFrame([(i, f"P{i}", v.tolist()) for i, v in enumerate(x)], "review_id long, parent_asin string, embedding array<float>")
    queries = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(q)], "query_id long, embedding array<float>")
    got = exact_knn(corpus, queries, 7, dim=4).toPandas().sort_values(["query_id", "hit_rank"])
    distance = ((q[:, None] - x[None]) ** 2).sum(-1)
    want = np.argsort(distance, axis=1, kind="stable")[:, :7]
    assert (got.review_id.to_numpy().reshape(count, 7) == want).all()
    assert (got.distance.to_numpy() == np.take_along_axis(distance, want, 1).ravel()).all()
    assert (got.parent_asin == "P" + got.review_id.astype(str)).all()


def test_explained_recommendations_are_those_of_the_batch(spark, data_dir):
    store = f"{data_dir}/sf0.01"
    top = {(r.query_id, r["rank"], r.parent_asin) for r in jobs.recommend_batch(spark, store).collect()}
    hits = jobs.knn_batch(spark, store).toPandas()
    count = hits.groupby(["query_id", "parent_asin"]).size()
    nearest = hits.sort_values("hit_rank").groupby(["query_id", "parent_asin"]).first()
    found = jobs.explain_recommendations(spark, store).collect()
    assert {(r.query_id, r["rank"], r.parent_asin) for r in found} == top and len(found) == len(top)
    for r in found:
        assert r.hits == count[r.query_id, r.parent_asin]
        assert r.review_id == nearest.loc[(r.query_id, r.parent_asin)].review_id


def test_an_unchanged_catalog_changes_no_recommendation(spark, data_dir):
    store = f"{data_dir}/sf0.01"
    catalog = jobs.dedupe_catalog(spark, store)
    read = lambda name: spark.read.parquet(f"{store}/{name}.parquet")
    same = search.compare_catalogs(read("search_requests"), read("review_vectors"), catalog, catalog)
    assert same.count() == same.where("old_rank = new_rank AND old_score <=> new_score").count() > 0


def test_later_blocks_cost_few_exact_distances(monkeypatch):
    # Made-up vectors: 40 blocks of 500 rows for 50 queries.
    x = np.random.default_rng(4).standard_normal((20_000, 16)).astype(np.float32)
    compared, exact = [], knn._exact_distances
    monkeypatch.setattr(knn, "_exact_distances", lambda *pairs: compared.append(len(pairs[2])) or exact(*pairs))
    queries, ids = knn._QueryBlock(np.arange(50), x[:50], 10, {}), np.arange(len(x))
    for at in range(0, len(x), 500):
        queries.score(x[at : at + 500], ids[at : at + 500], pa.array(["P"] * 500))
    found = queries.best.found()
    for q in range(50):
        distance = np.cumsum(np.square(x.astype(float) - x[q]), axis=1)[:, -1]
        nearest = np.lexsort((ids, distance))[:10]
        assert (found[2][found[0] == q] == nearest).all() and (found[1][found[0] == q] == distance[nearest]).all()
    # The ten nearest of every block would be 400 for each query.
    assert sum(compared) < 50 * 150


def test_exact_search_moves_rows_once_for_each_share_of_the_searches(spark, monkeypatch):
    """Blocks of searches are as large as their share allows, so no share needs the rows more than once."""
    pairs = []
    monkeypatch.setattr(knn, "search_blocks", lambda joined, *_: pairs.append(joined.count()))
    cores = spark.sparkContext.defaultParallelism
    vector = F.array(F.col("id").cast("float"), F.lit(1.0).cast("float")).alias("embedding")
    rows = spark.range(0, 10_000, 1, 1).select(F.col("id").alias("review_id"), F.lit("p").alias("parent_asin"), vector)
    searches = spark.range(2500 * cores).select(F.col("id").alias("query_id"), vector)
    exact_knn(rows, searches, 3, dim=2)
    assert pairs == [cores]
