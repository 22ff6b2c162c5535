"""Properties that hold for any input, checked on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewrank.functions.ranking import bayes_average
from reviewrank.operators.ranking import bayesian_rank

rating = st.floats(min_value=1.0, max_value=5.0, allow_nan=False)
votes = st.integers(min_value=0, max_value=10_000)
rows = st.lists(st.tuples(rating, votes), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows, prior_mean=rating, prior_weight=st.floats(min_value=0.0, max_value=500.0))
def test_score_lies_between_rating_and_prior(spark, rows, prior_mean, prior_weight):
    df = spark.createDataFrame(rows, "r double, v bigint")
    scored = df.select(
        "r", bayes_average("r", "v", F.lit(prior_mean), F.lit(prior_weight)).alias("s")
    ).collect()
    for row in scored:
        if row.s is None:
            continue
        lo, hi = min(row.r, prior_mean), max(row.r, prior_mean)
        assert lo - 1e-9 <= row.s <= hi + 1e-9


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows)
def test_top_n_is_the_head_of_the_full_ranking(spark, rows):
    df = spark.createDataFrame(
        [(f"P{i}", r, v) for i, (r, v) in enumerate(rows)],
        "parent_asin string, average_rating double, rating_number bigint",
    )
    full = [r.parent_asin for r in bayesian_rank(df).orderBy("rank").collect()]
    top = [r.parent_asin for r in bayesian_rank(df, n=3).orderBy("rank").collect()]
    assert top == full[:3]
    ranks = sorted(r.rank for r in bayesian_rank(df).collect())
    assert ranks == list(range(1, len(rows) + 1))
