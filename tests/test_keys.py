"""Distributed surrogate keys and global positions against one-task window results."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from comptoir.operators.keys import dense_surrogate_key, extend_surrogate_keys, ordered_positions


def _names(values):
    return [(v,) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAbé ", max_size=4)), min_size=1, max_size=40, unique=True),
       st.integers(min_value=1, max_value=9))
def test_dense_key_matches_dense_rank(spark, names, partitions):
    df = spark.createDataFrame(_names(names), "name string")
    got = {r.name: r.k for r in dense_surrogate_key(df, "name", "k", partitions=partitions).collect()}
    expected = df.withColumn("k", F.dense_rank().over(Window.orderBy(F.col("name").asc_nulls_first())))
    assert got == {r.name: r.k for r in expected.collect()}
    assert sorted(got.values()) == list(range(1, len(names) + 1))


def test_positions_and_running_sums(spark):
    rng = random.Random(5)
    rows = [(f"c{i:03d}", None if i % 7 == 0 else float(rng.randint(-5, 50))) for i in range(200)]
    df = spark.createDataFrame(rows, "client string, v double")
    order = [F.col("v").desc_nulls_last(), F.col("client").asc()]
    got = {r.client: (r.p, r.v_running) for r in ordered_positions(df, order, "p", running=["v"], partitions=7).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    total = None
    for i, (c, v) in enumerate(expected, start=1):
        if v is not None:
            total = (total or 0) + v
        assert got[c] == (i, total)


def test_extend_keys_keeps_old_and_appends_new(spark):
    old = spark.createDataFrame([(1, None), (2, "b"), (3, "d")], "sk int, name string")
    current = spark.createDataFrame([(None,), ("a",), ("b",), ("c",), ("d",), ("e",)], "name string")
    got = {r.name: r.sk for r in extend_surrogate_keys(old, current, "name", "sk").collect()}
    assert got == {None: 1, "b": 2, "d": 3, "a": 4, "c": 5, "e": 6}
