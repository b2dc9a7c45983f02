"""The whole build: reruns, the gate, and merges in landing order."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from comptoir.operators.quality import QualityGateError
from comptoir.plans.context import SalesRun
from comptoir.plans.build import run_sales_build
from comptoir.sources.catalog import Layers
from tests.conftest import data_dir


def _counts(df):
    return {r.table_name.split("_", 1)[1]: r.n_rows for r in df.collect()}


def test_rerun_replaces_snapshots_and_grows_history(spark):
    layers = Layers(prefix=f"b{uuid.uuid4().hex[:6]}_")
    first, _, report = run_sales_build(spark, data_dir("sf0.001"), layers=layers, stop_on_failure=False)
    first = _counts(first)
    top = [tuple(r) for r in report.collect()]
    second, _, report2 = run_sales_build(spark, data_dir("sf0.001"), layers=layers, stop_on_failure=False)
    second = _counts(second)
    assert second["bronze.taux_change_raw"] == 2 * first["bronze.taux_change_raw"]
    for table, n in first.items():
        if table != "bronze.taux_change_raw":
            assert second[table] == n
    assert first["gold.fact_ventes"] == first["silver.ventes_clean"]
    assert [tuple(r) for r in report2.collect()] == top


def test_gate_stops_after_writing_and_lists_failures(spark):
    layers = Layers(prefix=f"g{uuid.uuid4().hex[:6]}_")
    with pytest.raises(QualityGateError) as err:
        run_sales_build(spark, data_dir("sf0.001"), layers=layers)
    message = str(err.value)
    assert "not_null(client)" in message and "not_null(sk_client)" in message
    assert spark.catalog.tableExists(layers.table("gold", "fact_ventes"))
    assert err.value.row_counts.count() == 8


def test_reports_over_written_tables_match_derived(spark):
    from comptoir.plans.context import CatalogRun
    from comptoir.plans.reports import sales_over_time, top_clients

    layers = Layers(prefix=f"c{uuid.uuid4().hex[:6]}_")
    run_sales_build(spark, data_dir("sf0.001"), layers=layers, stop_on_failure=False)
    stored = CatalogRun(spark, data_dir("sf0.001"), layers=layers)
    derived = SalesRun(spark, data_dir("sf0.001"))
    assert top_clients(stored.fact, stored.dim_client).collect() == top_clients(derived.fact, derived.dim_client).collect()
    a = sales_over_time(stored.fact, stored.dim_date, "week").collect()
    assert a == sales_over_time(derived.fact, derived.dim_date, "week").collect()
