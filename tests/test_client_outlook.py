"""Expected revenue of customers: better than the last period, and blind to the one it foretells."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comptoir.plans.client_outlook import client_revenue_next_quarter, expected_revenue, order_value_credibility
from comptoir.plans.context import SalesRun
from tests.conftest import data_dir

SCHEMA = "client string, date_commande date, montant_total_eur double"


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_better_than_repeating_the_last_period(spark, name):
    rows = client_revenue_next_quarter(spark, data_dir(name)).collect()
    assert len({r.client for r in rows}) == len(rows) > 0
    error = sum(abs(r.predicted_eur - r.actual_eur) for r in rows)
    assert error < sum(abs(r.previous_eur - r.actual_eur) for r in rows)


def test_the_test_period_changes_no_forecast(spark):
    orders = SalesRun(spark, data_dir("sf0.001")).silver.select("client", "date_commande", "montant_total_eur")
    last = orders.agg(F.max("date_commande")).first()[0]
    tested = F.col("date_commande").between(last - dt.timedelta(days=89), last - dt.timedelta(days=1))
    changed = orders.withColumn("montant_total_eur", F.when(tested, 1e6).otherwise(F.col("montant_total_eur")))
    a, b = ({r.client: r for r in expected_revenue(o).collect()} for o in (orders, changed))
    assert {k: r.predicted_eur for k, r in a.items()} == {k: r.predicted_eur for k, r in b.items()}
    assert sum(r.actual_eur for r in b.values()) > sum(r.actual_eur for r in a.values())


def test_worked_forecast(spark):
    # invented orders over 90 days of history; both customers always pay the same amount, so
    # their own means are trusted wholly
    day = dt.date(2024, 1, 1)
    rows = [("Alba", day, 10.0), ("Alba", day + dt.timedelta(days=40), 10.0), ("Brio", day, 30.0), ("Brio", day, 30.0),
            ("Brio", day + dt.timedelta(days=89), 30.0), ("Alba", day + dt.timedelta(days=179), 7.0), ("Cora", day + dt.timedelta(days=100), 5.0),
            (None, day, 99.0), ("Alba", None, 99.0)]
    got = {r.client: tuple(r)[1:] for r in expected_revenue(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"Alba": (20.0, 7.0, 20.0), "Brio": (90.0, 0.0, 90.0)}


def test_customers_without_amounts_and_empty_tables(spark):
    day = dt.date(2024, 1, 1)
    rows = [("Alba", day, None), ("Brio", day, 10.0), ("Cora", day + dt.timedelta(days=179), None)]
    got = {r.client: tuple(r)[1:] for r in expected_revenue(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"Alba": (10.0, 0.0, 0.0), "Brio": (10.0, 0.0, 10.0)}
    assert expected_revenue(spark.createDataFrame([], SCHEMA)).count() == 0
    assert order_value_credibility(spark.createDataFrame([], "n bigint, amount double, squares double")) == (0.0, float("inf"))
