"""Bronze sales: every landed line, all fields as text, with lineage columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.session import as_utc, batch_label, small_splits
from comptoir.sources.catalog import Layers, create_layers, read_table, sink_overwrite
from comptoir.sources.landing import SALES_COLUMNS, scan_landed_layouts

BRONZE_SALES_COLUMNS = (*SALES_COLUMNS, "_ingestion_ts", "_source_file", "_batch_id")


def stamp_lineage(lines: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Add ``_ingestion_ts`` (the run time), ``_source_file`` (the line's file) and
    ``_batch_id`` (the run time as ``yyyyMMdd_HHmmss`` in UTC). One clock value is
    used for both, so a load is labelled consistently."""
    at = as_utc(at)
    return lines.select(
        *SALES_COLUMNS,
        F.lit(at).cast("timestamp").alias("_ingestion_ts"),
        F.col("source_file").alias("_source_file"),
        F.lit(batch_label(at)).alias("_batch_id"),
    )


def bronze_sales(lines: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Raw sales with lineage: nothing trimmed, typed or filtered; repeats kept."""
    return stamp_lineage(lines, at)


def bronze_sales_load(spark: SparkSession, data_dir: str, *, at=None, layers: Layers = Layers()) -> DataFrame:
    """Load every landed sales line into ``bronze.ventes_raw``, replacing it, and
    return the table as written."""
    from comptoir.plans.context import SalesRun

    run = SalesRun(spark, data_dir, at, layers)
    create_layers(spark, layers)
    table = layers.table("bronze", "ventes_raw")
    with small_splits(spark):  # a file has one row group, which silver reads in one task
        sink_overwrite(run.bronze, table, layers.fmt)
    return read_table(spark, table, list(BRONZE_SALES_COLUMNS))


def load_changing_layouts(spark: SparkSession, folder: str, table: str, *, name_column: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Load the sales files of a folder whose columns are reordered, missing or new into
    ``table``, replacing it. The table has every column that any file names, as text."""
    lines = scan_landed_layouts(spark, folder, name_column=name_column, line_breaks=True)
    sink_overwrite(lines.withColumnRenamed("source_file", "_source_file"), table, fmt)
    return read_table(spark, table)
