"""Summaries of a few invented sales, against results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comptoir.plans.changes import order_changes
from comptoir.plans.summary import change_drivers, report_cube
from comptoir.sources.landing import SALES_COLUMNS

SILVER = "id_commande string, date_commande date, client string, produit string, pays string, quantite int, montant_total_eur double, segment_prix string"


@pytest.fixture(scope="module")
def silver(spark):
    rows = [
        ("a", dt.date(2022, 5, 1), "Alba", "Cable", "ITALIE", 10, 100.0, "Petit prix"),
        ("b", dt.date(2023, 5, 1), "Alba", "Cable", "FRANCE", 12, 144.0, "Petit prix"),
        ("c", dt.date(2022, 6, 1), "Brio", "Clip", None, 5, 20.0, "Petit prix"),
        ("d", dt.date(2023, 5, 9), "Brio", "Pin", None, 3, 9.0, "Petit prix"),
        ("e", dt.date(2023, 5, 9), "Brio", "Pin", None, 3, None, "Petit prix"),
        ("f", None, "Brio", "Pin", None, 3, 50.0, "Petit prix"),
    ]
    return spark.createDataFrame(rows, SILVER)


def test_change_of_revenue_splits_into_its_effects(silver):
    # Cable: 10 at 10 euros, then 12 at 12; Clip is dropped, Pin is new
    (row,) = change_drivers(silver).collect()
    assert row.asDict() == {
        "annee": 2023, "segment_prix": "Petit prix", "previous_revenue": 120.0, "price_effect": 24.0,
        "volume_effect": 20.0, "new_products": 9.0, "dropped_products": -20.0, "revenue": 153.0,
    }


def test_subtotals_count_each_customer_once(silver):
    cube = report_cube(silver)
    total = cube.filter("not by_pays and not by_segment and period = 'all'").collect()
    assert [(r.nb_commandes, r.nb_clients, r.chiffre_affaires) for r in total] == [(5, 2, 273.0)]
    countries = cube.filter("by_pays and not by_segment and period = 'all'").orderBy(F.col("pays").asc_nulls_last())
    assert [(r.pays, r.nb_commandes, r.nb_clients) for r in countries.collect()] == [("ITALIE", 2, 1), (None, 3, 1)]


def test_changes_follow_the_landing_order(spark):
    def line(total, file, quantity="1"):
        return ("X1", "2024-01-02", "Alba", "Cable", "france", quantity, "10.00", total, file)

    lines = spark.createDataFrame(
        [line("10.00", "b.csv"), line("10.00", "c.csv"), line("8.00", "a.csv"), line("1.00", "a.csv", "0")],
        ", ".join(f"{c} string" for c in (*SALES_COLUMNS, "source_file")),
    )
    start = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
    listing = spark.createDataFrame(
        [(name, start + dt.timedelta(days=day)) for day, name in enumerate(["b.csv", "c.csv", "a.csv"])],
        "file_name string, modified_at timestamp",
    )
    got = order_changes(lines, listing).orderBy("landed_at").collect()
    assert [(r._source_file, r.change, r.revenue_change_eur) for r in got] == [("b.csv", "insert", 10.0), ("a.csv", "update", -2.0)]
