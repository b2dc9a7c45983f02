"""Layer namespaces and table sinks in the session catalog.

Tables are addressed as ``<layer>.<name>``. Snapshot tables are replaced on every
run; history tables only grow. The storage format defaults to Parquet and can be
switched (for example to a table format installed on the cluster).
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_LOG = logging.getLogger(__name__)

LAYER_COMMENTS = {
    "bronze": "Bronze layer: raw data as received",
    "silver": "Silver layer: cleaned data",
    "gold": "Gold layer: curated data",
}


@dataclass(frozen=True)
class Layers:
    """Where the three layers live.

    ``prefix`` is put before each layer name (``"dev_"`` gives ``dev_bronze``),
    ``fmt`` is the table format."""

    prefix: str = ""
    fmt: str = "parquet"

    def table(self, layer: str, name: str) -> str:
        return f"{self.prefix}{layer}.{name}"

    def namespace(self, layer: str) -> str:
        return f"{self.prefix}{layer}"


def fresh_layers(name: str) -> Layers:
    """Layers that no earlier run has used."""
    return Layers(prefix=f"{name}{uuid.uuid4().hex[:8]}_")


def create_layers(spark: SparkSession, layers: Layers = Layers()) -> DataFrame:
    """Create the bronze, silver and gold namespaces if missing and list them."""
    for layer, comment in LAYER_COMMENTS.items():
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layers.namespace(layer)} COMMENT '{comment}'")
    names = [layers.namespace(layer) for layer in LAYER_COMMENTS]
    return spark.sql("SHOW NAMESPACES").filter(F.col("namespace").isin(names))


def _new_version(spark: SparkSession, table: str) -> str:
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{base}/{table.replace('.', '__')}__versions/v-{uuid.uuid4().hex}"


def _store(df: DataFrame, path: str, fmt: str, partition_by: str | None = None) -> int:
    """Write ``df`` to a new folder; return how many rows went by."""
    counted = Observation()
    writer = df.observe(counted, F.count(F.lit(1)).alias("n_rows")).write.format(fmt)
    (writer.partitionBy(partition_by) if partition_by else writer).save(path)
    return counted.get["n_rows"]


def _layout(df: DataFrame, partition_by: str | None = None) -> list:
    """Names and types of the columns, the partition column last as in the catalog."""
    return [(f.name, f.dataType) for f in sorted(df.schema, key=lambda f: f.name == partition_by)]


def _point(spark: SparkSession, table: str, path: str, df: DataFrame, fmt: str, partition_by: str | None = None) -> None:
    """Let the catalog's ``table`` name the rows in ``path``; files of earlier versions
    stay, so readers of those are not disturbed."""
    exists = spark.catalog.tableExists(table)
    layout = _layout(df, partition_by)
    if exists and not partition_by and _layout(spark.table(table)) == layout:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        columns = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in layout)
        parts = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
        if exists:
            spark.sql(f"DROP TABLE {table}")
        spark.sql(f"CREATE TABLE {table} ({columns}) USING {fmt} {parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)


def _report(table: str, n_rows: int) -> int:
    _LOG.info("%s: %d rows written", table, n_rows)
    return n_rows


def sink_overwrite(df: DataFrame, table: str, fmt: str = "parquet") -> int:
    """Replace a table's rows (and schema) with ``df``; return the rows written.

    The rows go to a new folder first and the table is then pointed at it. So ``df`` may
    read the table itself, a failed write leaves the old rows in place, and sessions that
    share a warehouse but not a catalog never write to the same folder."""
    path = _new_version(df.sparkSession, table)
    n_rows = _store(df, path, fmt)
    _point(df.sparkSession, table, path, df, fmt)
    return _report(table, n_rows)


def sink_query(spark: SparkSession, sql: str, table: str, fmt: str = "parquet") -> int:
    """Create or replace ``table``, schema included, from the result of a SQL query."""
    return sink_overwrite(spark.sql(sql), table, fmt)


def sink_append(df: DataFrame, table: str, fmt: str = "parquet") -> int:
    """Add rows to a table, creating it in a folder of its own on first use; return the
    rows written."""
    if not df.sparkSession.catalog.tableExists(table):
        return sink_overwrite(df, table, fmt)
    counted = Observation()
    df.observe(counted, F.count(F.lit(1)).alias("n_rows")).write.format(fmt).mode("append").saveAsTable(table)
    return _report(table, counted.get["n_rows"])


def sink_partitioned(df: DataFrame, table: str, partition_by: str, fmt: str = "parquet") -> int:
    """Replace a table laid out in one directory per value of ``partition_by``, in the
    way of ``sink_overwrite``. The table never goes missing: its partitions move to the new
    rows one by one."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table) and _layout(spark.table(table), partition_by) == _layout(df, partition_by):
        return sink_partitions(df, table, partition_by, _partition_values(spark, table), fmt)
    path = _new_version(spark, table)
    n_rows = _store_partitioned(df, path, fmt, partition_by)
    _point(spark, table, path, df, fmt, partition_by)
    return _report(table, n_rows)


def sink_partitions(
    df: DataFrame, table: str, partition_by: str, replaced: Iterable[str | None], fmt: str = "parquet"
) -> int:
    """Replace single partitions of an existing table and leave the others as they are.

    ``df`` holds the new rows of the ``replaced`` values (and of any others it has); a value
    without rows loses its partition. The rows are written to a new folder first, and each
    partition is then pointed at its part of it, so a stop in between loses no rows and ``df``
    may read the table itself."""
    spark, path = df.sparkSession, _new_version(df.sparkSession, table)
    n_rows = _store_partitioned(df, path, fmt, partition_by)
    written = {}
    if n_rows:
        # the folders name their values, so no row is read again
        files = spark.read.schema(df.schema).format(fmt).load(path).inputFiles()
        written = {_value_of(folder): folder for folder in {unquote(uri.rsplit("/", 1)[0]) for uri in files}}
    known, moved, added = _partition_values(spark, table), [], []
    for value, folder in written.items():
        if value in known:
            moved.append(f"ALTER TABLE {table} PARTITION ({_spec(partition_by, value)}) SET LOCATION '{folder}'")
        else:
            added.append(f"PARTITION ({_spec(partition_by, value)}) LOCATION '{folder}'")
    with ThreadPoolExecutor(8) as calls:  # the catalog takes one partition a call
        list(calls.map(spark.sql, moved))
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    gone = [f"PARTITION ({_spec(partition_by, v)})" for v in known & set(replaced) - set(written)]
    if gone:
        spark.sql(f"ALTER TABLE {table} DROP {', '.join(gone)}")
    spark.catalog.refreshTable(table)
    return _report(table, n_rows)


def _store_partitioned(df: DataFrame, path: str, fmt: str, partition_by: str) -> int:
    """Rows are rebalanced on the partition column first, so each value is written by few
    tasks, while adaptive execution still splits a value that holds a large share of the
    rows instead of sending it all to one task."""
    return _store(df.hint("rebalance", partition_by), path, fmt, partition_by)


def _spec(partition_by: str, value: str | None) -> str:
    return f"`{partition_by}` = " + ("NULL" if value is None else "'" + value.replace("'", "\\'") + "'")


def _partition_values(spark: SparkSession, table: str) -> set[str | None]:
    """The values that have a partition, as text."""
    return {_value_of(row[0]) for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def _value_of(folder: str) -> str | None:
    """The value, as text, that the last part of a partition's path names."""
    name = folder.rsplit("/", 1)[-1].split("=", 1)[1]
    return None if name in ("null", "__HIVE_DEFAULT_PARTITION__") else unquote(name)


def read_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Read a catalog table, optionally restoring a column order."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def table_row_count(spark: SparkSession, table: str) -> DataFrame:
    """One row: ``table_name`` and its row count ``n_rows``."""
    return spark.table(table).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table).alias("table_name"), "n_rows"
    )
