"""Small operators, the strict payload check and reproducible row keys."""

import datetime as dt
import json
import uuid

import pytest
from pyspark.sql import functions as F

from comptoir.operators import (
    count_distinct_keys,
    count_rows,
    distinct_values,
    filter_in_list,
    filter_not_null,
    filter_positive,
    join_star,
    limit_rows,
    project_columns,
    sort_descending,
    unique_row_key,
)
from comptoir.plans.rates import UnusablePayloadError, require_usable
from comptoir.sources.catalog import create_layers, read_table, sink_append, sink_overwrite, sink_partitioned, sink_query


@pytest.fixture()
def df(spark):
    return spark.createDataFrame(
        [("a", 2, 1.0), ("b", None, 3.0), (None, 0, 2.0), ("a", 5, None), ("c", 1, 2.0)], "k string, q int, v double"
    )


def test_filters_and_counts(df):
    assert filter_not_null(df, ["k", "q"]).count() == 3
    assert filter_positive(df, ["q", "v"]).count() == 2
    assert filter_in_list(df, "k", ["a", "c"]).count() == 3
    assert distinct_values(df, ["k"]).count() == 4
    assert count_rows(df).first().n == 5
    assert count_distinct_keys(df, "k").first().n == 4  # NULL is one value


def test_projection_sort_limit_join(spark, df):
    out = project_columns(df, {"key": "k", "double_q": F.col("q") * 2})
    assert out.columns == ["key", "double_q"]
    ranked = [r.k for r in sort_descending(df, "v", ["k"]).collect()]
    assert ranked == ["b", None, "c", "a", "a"]
    assert [r.k for r in limit_rows(df.filter("k is not null"), 2, [F.col("q").desc()]).collect()] == ["a", "a"]
    dim = spark.createDataFrame([(1, "x"), (2, "y")], "q int, label string")
    assert join_star(df, dim, "q").count() == 2


def test_reproducible_row_keys(df):
    keyed = unique_row_key(df, "sk", order_by=[F.col("k").asc_nulls_first(), F.col("q").asc_nulls_first()])
    assert sorted(r.sk for r in keyed.collect()) == [1, 2, 3, 4, 5]
    again = unique_row_key(df, "sk", order_by=[F.col("k").asc_nulls_first(), F.col("q").asc_nulls_first()])
    assert sorted(keyed.collect(), key=lambda r: r.sk) == sorted(again.collect(), key=lambda r: r.sk)
    assert unique_row_key(df, "sk").select("sk").distinct().count() == 5


def test_sink_query_creates_table(spark):
    create_layers(spark)
    sink_query(spark, "SELECT 1 AS one, 'x' AS two", "gold.query_sink_case")
    assert [tuple(r) for r in read_table(spark, "gold.query_sink_case").collect()] == [(1, "x")]


def test_strict_payload_check(spark):
    t = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)
    good = json.dumps({"date": "2024-06-03", "rates": {"USD": 1.1, "GBP": 0.8, "CHF": 0.9}})
    schema = "payload_id bigint, fetched_at timestamp, http_status int, body string"
    assert require_usable(spark.createDataFrame([(1, t, 200, good)], schema)).count() == 1
    with pytest.raises(UnusablePayloadError) as err:
        require_usable(spark.createDataFrame([(1, t, 200, good), (2, t, 503, None), (3, t, 200, "{")], schema))
    assert "http_error: 1" in str(err.value) and "bad_json: 1" in str(err.value)


def test_replaced_table_can_read_itself_and_reports_its_rows(spark):
    create_layers(spark)
    table = f"silver.versioned_case_{uuid.uuid4().hex[:6]}"
    assert sink_overwrite(spark.range(3), table) == 3
    old = spark.table(table)
    old_files = old.inputFiles()
    assert sink_overwrite(spark.table(table).union(spark.range(10, 12)), table) == 5
    assert sorted(r.id for r in spark.table(table).collect()) == [0, 1, 2, 10, 11]
    assert spark.read.parquet(*old_files).count() == 3
    assert sink_append(spark.range(20, 21), table) == 1
    assert spark.table(table).count() == 6


def test_failed_write_keeps_the_old_rows(spark):
    create_layers(spark)
    table = f"silver.failed_case_{uuid.uuid4().hex[:6]}"
    sink_overwrite(spark.range(3), table)
    with pytest.raises(Exception, match="no rows today"):
        sink_overwrite(spark.range(2).select(F.raise_error(F.lit("no rows today")).cast("bigint").alias("id")), table)
    assert spark.table(table).count() == 3


def test_sessions_with_one_warehouse_do_not_clash(spark):
    """A second catalog that knows none of the tables stands for another session."""
    create_layers(spark)
    name = f"gold.shared_case_{uuid.uuid4().hex[:6]}"
    rows = spark.createDataFrame([(1, "a"), (2, None)], "v int, day string")
    for _ in range(2):
        assert sink_partitioned(rows, name, "day") == 2
        assert sorted((r.v, r.day) for r in spark.table(name).collect()) == [(1, "a"), (2, None)]
        spark.sql(f"DROP TABLE {name}")  # forgets the table; its files stay
    for _ in range(2):
        assert sink_append(rows, name) == 2
        assert spark.table(name).count() == 2
        spark.sql(f"DROP TABLE {name}")
