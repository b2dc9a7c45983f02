"""Loads that only touch what changed: orders, star schema, customer versions and journal.
Files, customers and orders are invented for the tests."""

import datetime as dt
import random
from pathlib import Path

import pytest

from comptoir.plans.client_history import client_versions
from comptoir.plans.journal import LoadJournal
from comptoir.sources import catalog
from comptoir.sources.catalog import fresh_layers, sink_partitioned, sink_partitions
from comptoir.sources.landing import SALES_COLUMNS

DAYS = [dt.datetime(2024, 3, d, tzinfo=dt.timezone.utc) for d in range(1, 7)]
FILES = [f"ventes_{d:%Y%m%d}.csv" for d in DAYS]


@pytest.fixture(scope="module")
def inputs(spark):
    rng, rows = random.Random(2), []
    for name in FILES[:5]:  # the last file holds no lines
        for _ in range(60):
            day = rng.choice(["2024-02-27", "2024-02-28", "2024-03-01", "2024-03-02", "2024-02-30", None])
            client, country = rng.choice(["Ada", "Bob", "Cyr", "", None]), rng.choice(["FR", "BE", "CH", None])
            product, quantity = rng.choice(["vis", "clou", None]), rng.choice(["1", "2", "0", "x"])
            rows.append((f"CMD-{rng.randint(1, 70)}", day, client, product, country, quantity, rng.choice(["5", "70.5"]), "9", name))
    lines = spark.createDataFrame(rows + rows[:20], ", ".join(f"{c} string" for c in (*SALES_COLUMNS, "source_file")))
    names = [(f"landing/{n}", t, n) for n, t in zip(FILES, DAYS, strict=True)] + [("landing/late.part", DAYS[0], "late.part")]
    return lines.cache(), spark.createDataFrame(names, "path string, modified_at timestamp, file_name string").cache()


def rows_of(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def named_sales(star, spark):
    """The fact with names instead of keys."""
    clients, products = spark.table(star.clients), spark.table(star.products)
    named = star.sales().join(clients, "sk_client", "left").join(products, "sk_produit", "left")
    return rows_of(named, "id_commande", "client", "produit", "sk_date", "quantite", "montant_total_eur", "montant_brut")


def test_customer_versions_by_hand(spark):
    day = lambda d: dt.date(2024, 1, d)
    orders = [("a", day(1), "BE"), ("a", day(1), "FR"), ("a", day(2), None), ("a", day(3), "FR"), ("a", day(5), "BE"), ("a", day(9), "FR"), ("a", None, "ZA")]
    orders += [("b", None, "BE"), ("b", day(2), None), (None, day(4), "CH"), ("", None, None)]
    versions = client_versions(spark.createDataFrame(orders, "client string, date_commande date, pays string"))
    assert rows_of(versions, "*") == sorted(
        [("a", "FR", day(1), day(5), False), ("a", "BE", day(5), day(9), False), ("a", "FR", day(9), None, True),
         ("b", "BE", None, None, True), (None, "CH", day(4), None, True), ("", None, None, None, True)], key=repr)


def test_journal_adds_up_what_is_appended(spark):
    layers = fresh_layers("j")
    journal = LoadJournal(spark, layers)
    for run, n in ((journal.next_run(), 5), (2, 0), (3, 7)):
        journal.record(run, layers.table("bronze", "taux"), "append", n)
        journal.record(run, layers.table("gold", "dim"), "overwrite", n)
    assert journal.next_run() == 4
    assert rows_of(journal.entries().filter("mode = 'append'"), "run", "table_name", "n_written", "n_total") == [
        (1, "bronze.taux", 5, 5), (2, "bronze.taux", 0, 5), (3, "bronze.taux", 7, 12)]
    assert [r[1] for r in rows_of(journal.entries().filter("mode = 'overwrite'"), "run", "n_total")] == [5, 0, 7]


def test_single_partitions_are_replaced(spark):
    table = fresh_layers("p").table("gold", "t")
    spark.sql(f"CREATE NAMESPACE {table.split('.')[0]}")
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(["a b", "l'eau", None, "x=%/é"] * 3)], "n int, v string")
    sink_partitioned(rows, table, "v")
    sink_partitions(spark.table(table).filter("v = 'a b' OR v IS NULL OR v = 'x=%/é'").filter("n < 3"), table, "v", ["a b", None, "x=%/é"])
    assert rows_of(spark.table(table), "n", "v") == sorted([(0, "a b"), (2, None), (1, "l'eau"), (5, "l'eau"), (9, "l'eau")], key=repr)
    sink_partitioned(rows.filter("n > 8"), table, "v")
    assert rows_of(spark.table(table), "n", "v") == sorted([(9, "l'eau"), (10, None), (11, "x=%/é")], key=repr)


def test_written_partitions_are_found_without_reading_rows(spark, monkeypatch):
    table = fresh_layers("f").table("gold", "t")
    spark.sql(f"CREATE NAMESPACE {table.split('.')[0]}")
    sink_partitioned(spark.range(3).selectExpr("id", "CAST(id AS string) AS v"), table, "v")

    def unreadable(df, path, *rest, write=catalog._store_partitioned):
        n_rows = write(df, path, *rest)
        for file in Path(path.removeprefix("file:")).rglob("part-*"):
            file.write_bytes(b"made unreadable for this test")
        return n_rows

    monkeypatch.setattr(catalog, "_store_partitioned", unreadable)
    assert sink_partitions(spark.range(2, 5).selectExpr("id", "CAST(id AS string) AS v"), table, "v", ["0"]) == 3
    assert {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()} == {"v=1", "v=2", "v=3", "v=4"}
