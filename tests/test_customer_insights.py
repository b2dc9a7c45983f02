"""Recommendations, waiting times, shared customers and price drift on invented data, where
the right answer is known."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from comptoir.plans import loyalty, price_drift
from comptoir.sources.catalog import fresh_layers
from tests.conftest import data_dir

DAY = dt.date(2024, 1, 1)


def test_waiting_times_of_a_worked_example(spark):
    days = {"a": [0, 10, 10, 30], "b": [5, 15], "c": [30], None: [1, 2]}
    orders = [(c, DAY + dt.timedelta(d)) for c, own in days.items() for d in own] + [("a", None)]
    found = loyalty.waiting_times(spark.createDataFrame(orders, "client string, date_commande date")).orderBy("days").collect()
    # ended after 10, 10 and 20 days; still waiting after 0 (a), 15 (b) and 0 (c) days
    assert [(r.days, r.n_waiting, r.n_returned) for r in found] == [(10, 4, 2), (20, 1, 1)]
    assert [r.share_waiting for r in found] == [0.5, 0.0]


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("sales_feed", "landing_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir('odd')}/{t}.parquet')")
    return con


def test_shared_clients_are_near_the_exact_counts(spark, duck, monkeypatch):
    exact = {r[:2]: r[2:] for r in duck.sql(loyalty.CLIENTS_SHARED_SQL).fetchall()}
    found = {tuple(r)[:2]: tuple(r)[2:] for r in loyalty.clients_shared_between_months(spark, data_dir("odd")).collect()}
    assert found == exact  # sketches this size hold every customer
    months = [(f"c{i}", dt.date(2024, m, 3)) for m, ids in ((1, range(60000)), (2, range(40000, 110000))) for i in ids]
    monkeypatch.setattr(loyalty, "SKETCH_BITS", 13)
    row = loyalty.shared_clients(spark.createDataFrame(months, "client string, date_commande date")).first()
    assert all(abs(a - b) < 0.05 * 110000 for a, b in zip(row[2:], (20000, 40000, 50000), strict=True))


def test_price_distances_are_near_the_exact_ones(spark, duck):
    exact = {r[0]: r[1:] for r in duck.sql(price_drift.PRICE_DISTANCE_SQL).fetchall()}
    found = price_drift.price_drift_by_file(spark, data_dir("odd")).collect()
    assert len(found) == len(exact)
    for row in found:
        n_prices, n_before, distance = exact[row.source_file]
        assert (row.n_prices, row.n_before) == (n_prices, n_before) and (row.distance is None) == (distance is None)
        assert distance is None or abs(row.distance - distance) < 0.02


def test_a_file_with_prices_in_cents_is_flagged(spark):
    rng, lines = random.Random(6), []
    for k in range(6):
        lines += [(f"f{k}.csv", f"{rng.lognormvariate(3, 1) * (100 if k == 5 else 1):.2f}") for _ in range(800)]
    lines += [("f5.csv", "n/a"), ("f5.csv", "-3"), ("f6.csv", None)]
    names = [(f"f{k}.csv", dt.datetime(2024, 1, k + 1)) for k in range(7)]
    feed = spark.createDataFrame(lines, "source_file string, prix_unitaire_eur string")
    listing = spark.createDataFrame(names, "file_name string, modified_at timestamp")
    watch = price_drift.PriceWatch(spark, fresh_layers("prix"))
    assert watch.add(feed, listing.limit(3)) == 3 and watch.add(feed, listing) == 3 and watch.add(feed, listing) == 0
    report = {r.source_file: r for r in watch.report().collect()}
    assert [name for name, r in sorted(report.items()) if r.drifted] == ["f5.csv"]
    assert report["f0.csv"].distance is None and report["f5.csv"].n_before == 4000
