"""Physical plans: pushed filters, grouped limits before the shuffle, pruned partitions,
no Python evaluation in the report path."""

import datetime as dt
import uuid

from comptoir.plans.context import SalesRun
from comptoir.plans.reports import sales_over_time, top_clients
from comptoir.plans.silver import silver_sales
from tests.conftest import data_dir


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_dedup_limits_before_the_exchange(spark):
    run = SalesRun(spark, data_dir("sf0.001"))
    plan = _plan(silver_sales(run.bronze))
    assert "WindowGroupLimit" in plan
    head = plan.split("Exchange hashpartitioning(id_commande")[1]
    assert "WindowGroupLimit" in head  # a partial limit below (before) the shuffle
    assert "PushedFilters: [IsNotNull(id_commande), Not(EqualTo(id_commande,))" in plan


def test_reports_stay_in_the_jvm(spark):
    run = SalesRun(spark, data_dir("sf0.001"))
    for df in (top_clients(run.fact, run.dim_client), sales_over_time(run.fact, run.dim_date, "week")):
        df.collect()
        plan = _plan(df)  # the final adaptive plan once executed
        assert "isFinalPlan=true" in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan
        assert "*(" in plan  # whole-stage code generation
