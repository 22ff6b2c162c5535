"""Column functions: vector validity, distance, normalisation, score, display text."""

import pytest
from pyspark.sql import functions as F

from reviewrank.functions.display import join_array, nested_to_json, strip_newlines
from reviewrank.functions.ranking import bayes_average
from reviewrank.functions.vectors import is_valid_vector, l2_normalize, squared_l2, vector_class


def test_vector_validity_and_class(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, None),
        (2, [1.0, 0.0, 0.0]),
        (3, [float("nan"), 0.0]),
        (4, [None, 0.0]),
        (5, [float("inf"), 0.0]),
        (6, []),
    ]
    df = spark.createDataFrame(rows, "id int, v array<float>")
    got = {
        r.id: (r.ok, r.cls)
        for r in df.select("id", is_valid_vector("v", 2).alias("ok"), vector_class("v", 2).alias("cls")).collect()
    }
    assert got == {
        0: (True, "valid"),
        1: (False, "null"),
        2: (False, "wrong_length"),
        3: (False, "non_finite"),
        4: (False, "non_finite"),
        5: (False, "non_finite"),
        6: (False, "wrong_length"),
    }


def test_squared_l2_and_normalize(spark):
    df = spark.createDataFrame(
        [([1.0, 0.0], [0.8, 0.6]), ([3.0, 4.0], [0.0, 0.0]), ([0.0, 0.0], [1.0]), ([1.0, 2.0], None)],
        "a array<float>, b array<float>",
    )
    rows = df.select(squared_l2("a", "b").alias("d"), l2_normalize("a").alias("n")).collect()
    assert rows[0].d == pytest.approx((1 - 0.800000011920929) ** 2 + 0.6000000238418579**2)
    assert rows[1].d == pytest.approx(25.0)
    assert rows[1].n == pytest.approx([0.6, 0.8])
    assert rows[2].d is None and rows[2].n is None  # lengths differ; zero vector
    assert rows[3].d is None


def test_bayes_average_edges(spark):
    df = spark.createDataFrame(
        [(4.0, 10, 3.0, 5.0), (4.0, 0, 3.0, 5.0), (4.0, 0, 3.0, 0.0), (float("nan"), 3, 3.0, 5.0), (None, 3, 3.0, 5.0), (4.0, None, 3.0, 5.0)],
        "r double, v bigint, c double, m double",
    )
    got = [x.s for x in df.select(bayes_average("r", "v", F.col("c"), F.col("m")).alias("s")).collect()]
    assert got[0] == pytest.approx((40 + 15) / 15)
    assert got[1] == pytest.approx(3.0)  # no votes: the prior mean
    assert got[2] is None  # v + m = 0
    assert got[3] is None and got[4] is None and got[5] is None


def test_display_text(spark):
    df = spark.createDataFrame(
        [(["a", None, "b"], "x\ny\r\nz\\n", [("t", None)]), ([], None, []), (None, "", None)],
        "arr array<string>, details string, media array<struct<title:string,url:string>>",
    )
    rows = df.select(
        join_array("arr").alias("j"), strip_newlines("details").alias("d"), nested_to_json("media").alias("m")
    ).collect()
    assert rows[0].j == "a,,b" and rows[1].j == "" and rows[2].j is None
    assert rows[0].d == "xy\rz\\n" and rows[1].d is None and rows[2].d == ""
    assert rows[0].m == '[{"title":"t","url":null}]' and rows[1].m == "[]" and rows[2].m is None



def test_to_float32_narrows_doubles(spark):
    from reviewrank.functions.vectors import to_float32

    df = spark.createDataFrame([([0.1, 2.0],)], "v array<double>")
    row = df.select(to_float32("v").alias("f")).first()
    assert df.select(to_float32("v")).schema[0].dataType.simpleString() == "array<float>"
    assert row.f == pytest.approx([0.1, 2.0], rel=1e-6)
