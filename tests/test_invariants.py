"""Invariants across the layers, on the tables with nulls and repeated keys."""

from decimal import Decimal

from pyspark.sql import functions as F

from comptoir.plans.context import SalesRun
from comptoir.plans.reports import (
    revenue_by_country_report,
    sales_by_segment,
    sales_over_time,
    top_clients,
)
from comptoir.plans.silver import quarantine_lines
from tests.conftest import data_dir


def _total(df):
    return sum((Decimal(repr(r.chiffre_affaires)) for r in df.collect() if r.chiffre_affaires is not None), Decimal(0))


def test_layers_account_for_every_line(spark):
    run = SalesRun(spark, data_dir("odd"))
    n_lines, n_silver = run.lines.count(), run.silver.count()
    assert quarantine_lines(run.lines).count() + n_silver == n_lines
    assert run.fact.count() == n_silver
    assert run.fact.select("sk_vente").distinct().count() == n_silver
    for dim, key in ((run.dim_client, "sk_client"), (run.dim_product, "sk_produit")):
        keys = sorted(r[0] for r in dim.select(key).collect())
        assert keys == list(range(1, len(keys) + 1))


def test_report_totals_agree(spark):
    run = SalesRun(spark, data_dir("odd"))
    fact, clients = run.fact, run.dim_client
    by_client = _total(top_clients(fact, clients))
    assert abs(by_client - _total(revenue_by_country_report(fact, clients))) < Decimal("0.01")
    days = _total(sales_over_time(fact, run.dim_date, "day"))
    for grain in ("week", "month", "quarter", "year"):
        assert abs(days - _total(sales_over_time(fact, run.dim_date, grain))) < Decimal("0.01")
    dated = fact.filter(F.col("sk_date").isNotNull()).agg(F.sum(F.col("montant_total_eur").cast("decimal(38,6)"))).first()[0]
    assert abs(days - dated) < Decimal("0.01")
    segments = sales_by_segment(fact, run.dim_product).collect()
    assert abs(sum(r.revenue_share for r in segments) - 1) < 1e-9


def test_results_do_not_depend_on_partitioning(spark):
    def snapshot():
        run = SalesRun(spark, data_dir("sf0.001"))
        return (
            sorted(tuple(r) for r in run.dim_client.collect() if r.client is not None),
            [tuple(r) for r in top_clients(run.fact, run.dim_client).collect()],
            [tuple(r) for r in sales_over_time(run.fact, run.dim_date, "month").collect()],
        )

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = snapshot()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        eleven = snapshot()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == eleven
