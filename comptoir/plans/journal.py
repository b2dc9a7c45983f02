"""Journal of loads: what every write of the build wrote, kept over successive runs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.plans.build import run_sales_build
from comptoir.plans.context import SalesRun
from comptoir.plans.incremental import DEFAULT_CUTOFF
from comptoir.sources.catalog import Layers, create_layers, fresh_layers, read_table, sink_append

JOURNAL_COLUMNS = ("run", "table_name", "mode", "n_written", "n_total")
_SCHEMA = "run int, table_name string, mode string, n_written bigint, n_total bigint"


class LoadJournal:
    """A table with one entry per write, added when the write ends."""

    def __init__(self, spark: SparkSession, layers: Layers) -> None:
        self.spark, self.layers, self.table = spark, layers, layers.table("gold", "journal_chargements")
        create_layers(spark, layers)

    def entries(self) -> DataFrame:
        return read_table(self.spark, self.table, list(JOURNAL_COLUMNS))

    def next_run(self) -> int:
        if not self.spark.catalog.tableExists(self.table):
            return 1
        return self.entries().agg(F.max("run")).first()[0] + 1

    def record(self, run: int, table: str, mode: str, n_written: int) -> None:
        """Note a write. A table that only grows holds the rows of all its entries."""
        name, n_total = table.removeprefix(self.layers.prefix), n_written
        if mode == "append" and self.spark.catalog.tableExists(self.table):
            earlier = self.entries().filter((F.col("table_name") == name) & (F.col("mode") == mode))
            n_total += earlier.agg(F.sum("n_written")).first()[0] or 0
        entry = self.spark.createDataFrame([(run, name, mode, n_written, n_total)], _SCHEMA)
        sink_append(entry, self.table, self.layers.fmt)


def journalled_build(journal: LoadJournal, inputs: SalesRun) -> int:
    """Run the whole build over ``inputs`` and note each of its writes; return the number of
    the run. Failed quality checks are left to the gate and remove no entry."""
    number = journal.next_run()
    run_sales_build(
        inputs.spark,
        inputs.data_dir,
        layers=inputs.layers,
        stop_on_failure=False,
        run=inputs,
        report=lambda table, mode, n_rows: journal.record(number, table, mode, n_rows),
    )
    return number


def load_journal(
    spark: SparkSession, data_dir: str, cutoff: _dt.datetime = DEFAULT_CUTOFF, *, layers: Layers | None = None
) -> DataFrame:
    """Build everything twice and return the journal: first from the files that landed and
    the rates that were fetched before ``cutoff``, then from all files and the later rates."""
    layers = layers or fresh_layers("journal")
    journal, limit = LoadJournal(spark, layers), F.lit(cutoff).cast("timestamp")
    first, second = (SalesRun(spark, data_dir, layers=layers) for _ in range(2))
    first.listing = first.listing.filter(F.col("modified_at") < limit)
    first.payloads = first.payloads.filter(F.col("fetched_at") < limit)
    second.payloads = second.payloads.filter(F.col("fetched_at") >= limit)
    for inputs in (first, second):
        journalled_build(journal, inputs)
    return journal.entries()


def _journal_sql() -> str:
    """The counts of both runs, by counting the tables that each run's input gives."""
    from comptoir.plans.build import SALES_MEDALLION_REFRESH_SQL as counts

    limit = f"TIMESTAMPTZ '{DEFAULT_CUTOFF:%Y-%m-%d %H:%M:%S}+00'"
    body = counts.strip().removeprefix("WITH")
    inputs = {
        1: f"landing_files AS (SELECT * FROM main.landing_files WHERE modified_at < {limit}), "
        f"rate_payloads AS (SELECT * FROM main.rate_payloads WHERE fetched_at < {limit})",
        2: f"rate_payloads AS (SELECT * FROM main.rate_payloads WHERE fetched_at >= {limit})",
    }
    runs = " UNION ALL ".join(f"SELECT CAST({run} AS INTEGER) AS run, * FROM (WITH {tables}, {body})" for run, tables in inputs.items())
    return f"""SELECT run, table_name, CASE WHEN table_name = 'bronze.taux_change_raw' THEN 'append' ELSE 'overwrite' END AS mode,
               n_rows AS n_written, CAST(CASE WHEN table_name = 'bronze.taux_change_raw'
                   THEN sum(n_rows) OVER (PARTITION BY table_name ORDER BY run) ELSE n_rows END AS BIGINT) AS n_total
               FROM ({runs})"""


LOAD_JOURNAL_SQL = _journal_sql()
