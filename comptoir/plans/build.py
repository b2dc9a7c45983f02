"""The whole sales build, in order, and the row counts of the tables it writes.

Order: layers, bronze sales, rates (history append and current snapshot), silver,
the three dimensions, the fact, the quality reports and gate, then the revenue
report. Each stage reads the table the previous stage wrote, so a stage never
recomputes the ones before it, and a rerun from the start replaces every snapshot
table while the rate history grows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.operators.quality import QualityGateError, enforce_gate, failed_rules
from comptoir.plans.bronze import BRONZE_SALES_COLUMNS
from comptoir.plans.context import SalesRun
from comptoir.plans.quality import gold_checks, silver_checks
from comptoir.plans.rates import HISTORY_COLUMNS, bronze_rates, current_rates
from comptoir.plans.reports import top_clients
from comptoir.plans.silver import SILVER_COLUMNS, silver_sales
from comptoir.plans.star import (
    DIM_CLIENT_COLUMNS,
    DIM_PRODUCT_COLUMNS,
    FACT_COLUMNS,
    dim_client,
    dim_date,
    dim_product,
    fact_sales,
    write_fact,
)
from comptoir.session import small_splits
from comptoir.sources.catalog import Layers, create_layers, read_table, sink_append, sink_overwrite, sink_partitioned

# Tables of a sales build, in the order they are written.
SALES_TABLES = (
    ("bronze", "ventes_raw"),
    ("bronze", "taux_change_raw"),
    ("silver", "ventes_clean"),
    ("silver", "taux_change"),
    ("gold", "dim_client"),
    ("gold", "dim_produit"),
    ("gold", "dim_date"),
    ("gold", "fact_ventes"),
)


def row_counts(spark: SparkSession, tables: list[str]) -> DataFrame:
    """``table_name, n_rows`` read back from each written table (all rows counted)."""
    counts = None
    for t in tables:
        one = spark.table(t).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(t).alias("table_name"), "n_rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def run_sales_build(
    spark: SparkSession,
    data_dir: str,
    *,
    layers: Layers = Layers(),
    at=None,
    stop_on_failure: bool = True,
    run: SalesRun | None = None,
    report: Callable[[str, str, int], None] = lambda table, mode, n_rows: None,
):
    """Run the build; return ``(row_counts, failed_rules, top_clients)``.

    ``run`` holds the inputs when they are not all rows of ``data_dir``. Each write calls
    ``report`` with its table, ``overwrite`` or ``append``, and the rows written. With
    ``stop_on_failure`` the gate raises ``QualityGateError`` naming every failed rule after the
    tables are written (nothing written is undone) and before the report."""
    run = run or SalesRun(spark, data_dir, at, layers)
    t = layers.table
    create_layers(spark, layers)

    def replace(df: DataFrame, layer: str, name: str) -> None:
        report(t(layer, name), "overwrite", sink_overwrite(df, t(layer, name), layers.fmt))

    with small_splits(spark):
        replace(run.bronze, "bronze", "ventes_raw")

        batch = bronze_rates(run.payloads, run.at, keep_fetched_at=True)
        history = t("bronze", "taux_change_raw")
        report(history, "append", sink_append(batch.select(*HISTORY_COLUMNS), history, layers.fmt))
        replace(current_rates(batch), "silver", "taux_change")

        bronze = read_table(spark, t("bronze", "ventes_raw"), list(BRONZE_SALES_COLUMNS))
        replace(silver_sales(bronze, run.at), "silver", "ventes_clean")
        silver = read_table(spark, t("silver", "ventes_clean"), list(SILVER_COLUMNS))

        replace(dim_client(silver), "gold", "dim_client")
        replace(dim_product(silver), "gold", "dim_produit")
        replace(dim_date(silver), "gold", "dim_date")
        clients = read_table(spark, t("gold", "dim_client"), list(DIM_CLIENT_COLUMNS))
        products = read_table(spark, t("gold", "dim_produit"), list(DIM_PRODUCT_COLUMNS))
        n_facts = sink_partitioned(fact_sales(silver, clients, products), t("gold", "fact_ventes"), "sk_date", layers.fmt)
    report(t("gold", "fact_ventes"), "overwrite", n_facts)
    fact = read_table(spark, t("gold", "fact_ventes"), list(FACT_COLUMNS))

    failed = failed_rules(silver_checks(silver, t("silver", "ventes_clean")), gold_checks(fact, t("gold", "fact_ventes")))
    counts = row_counts(spark, [t(layer, name) for layer, name in SALES_TABLES])
    if stop_on_failure:
        try:
            enforce_gate(failed)
        except QualityGateError as err:
            err.row_counts = counts
            raise
    return counts, failed, top_clients(fact, clients)


def _fresh_layers() -> Layers:
    return Layers(prefix=f"run{uuid.uuid4().hex[:8]}_")


def sales_medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole build into fresh layers and return the row count of every table
    written. The gate's failures are kept (``<prefix>gold.quality_failures``) instead of
    stopping, so the counts are always reported; ``run_sales_build`` stops instead."""
    layers = _fresh_layers()
    counts, failed, _ = run_sales_build(spark, data_dir, layers=layers, stop_on_failure=False)
    sink_overwrite(failed, layers.table("gold", "quality_failures"), layers.fmt)
    return counts.withColumn("table_name", F.regexp_replace("table_name", "^" + layers.prefix, ""))


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each layer table after one load into fresh layers: bronze and
    silver sales, the three dimensions, the fact and one rate-history append."""
    from comptoir.plans.bronze import bronze_sales_load

    layers = _fresh_layers()
    run = SalesRun(spark, data_dir, layers=layers)
    create_layers(spark, layers)
    t = layers.table
    bronze_sales_load(spark, data_dir, at=run.at, layers=layers)
    bronze = read_table(spark, t("bronze", "ventes_raw"))
    with small_splits(spark):
        sink_overwrite(silver_sales(bronze, run.at), t("silver", "ventes_clean"), layers.fmt)
        silver = read_table(spark, t("silver", "ventes_clean"), list(SILVER_COLUMNS))
        sink_overwrite(dim_client(silver), t("gold", "dim_client"), layers.fmt)
        sink_overwrite(dim_product(silver), t("gold", "dim_produit"), layers.fmt)
        sink_overwrite(dim_date(silver), t("gold", "dim_date"), layers.fmt)
        write_fact(fact_sales(silver, spark.table(t("gold", "dim_client")), spark.table(t("gold", "dim_produit"))), layers)
    sink_append(bronze_rates(run.payloads, run.at), t("bronze", "taux_change_raw"), layers.fmt)
    names = [t("bronze", "ventes_raw"), t("silver", "ventes_clean"), t("gold", "dim_client"), t("gold", "dim_produit"),
             t("gold", "dim_date"), t("gold", "fact_ventes"), t("bronze", "taux_change_raw")]
    counts = row_counts(spark, names)
    return counts.withColumn("table_name", F.regexp_replace("table_name", "^" + layers.prefix, ""))


# DuckDB statements of the row counts: the star-schema CTEs with the rate CTEs.
def _counts_sql() -> dict[str, str]:
    from comptoir.plans.rates import CURRENT_RATES_CTE_SQL
    from comptoir.plans.star import STAR_SCHEMA_SQL as S

    ctes = S + ", " + CURRENT_RATES_CTE_SQL.strip()[len("WITH"):]
    parts = {
        "bronze.ventes_raw": "landed",
        "bronze.taux_change_raw": "history",
        "silver.ventes_clean": "silver",
        "silver.taux_change": "cur_rates",
        "gold.dim_client": "dim_client",
        "gold.dim_produit": "dim_product",
        "gold.dim_date": "dim_date",
        "gold.fact_ventes": "fact",
    }

    def union(names):
        return " UNION ALL ".join(
            f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM {parts[t]}" for t in names
        )

    load = ["bronze.ventes_raw", "silver.ventes_clean", "gold.dim_client", "gold.dim_produit", "gold.dim_date",
            "gold.fact_ventes", "bronze.taux_change_raw"]
    return {"sales_medallion_refresh": ctes + union(parts), "load_row_counts": ctes + union(load)}


COUNTS_SQL = _counts_sql()
SALES_MEDALLION_REFRESH_SQL = COUNTS_SQL["sales_medallion_refresh"]
LOAD_ROW_COUNTS_SQL = COUNTS_SQL["load_row_counts"]
