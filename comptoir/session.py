"""Session-level helpers: where lineage cuts are written, and clock handling."""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for lineage cuts and stream progress.

    The cluster names it in ``spark.checkpoint.dir``. When that setting is absent
    (a bare local session), a folder under the catalog warehouse is used, which is
    the other location every executor of the session can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a local SparkContext (Spark Connect)
            root = None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it as Parquet to a new folder under the
    shared checkpoint root and reading it back.

    Used where a plan holds values that are not reproducible between two evaluations
    (sampled range bounds, per-partition row positions) and where several later jobs
    read the same intermediate rows. Parquet keeps the copy columnar, so readers prune
    columns and push filters, and it survives the loss of the executors that wrote it."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/cut-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# Most bytes of sales files that one task reads while it sorts their lines.
SORTED_SPLIT_BYTES = 8 * 2**20
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Let the jobs that run inside read their files in splits of ``SORTED_SPLIT_BYTES``.

    Parquet can keep a sales line in 20 bytes, but a task that sorts lines needs hundreds for
    each. A split of the usual 128 MB then takes gigabytes of memory. A smaller setting of the
    session stays, and the session has its own value back afterwards."""
    before = spark.conf.get(_SPLIT_SETTING)
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", before.strip().lower()).groups()
    if int(number) * 1024 ** " kmgtp".index(unit or " ") > SORTED_SPLIT_BYTES:
        spark.conf.set(_SPLIT_SETTING, str(SORTED_SPLIT_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_SPLIT_SETTING, before)


_LISTING_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 64


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let the folders of a table be listed by at most ``LISTING_TASKS`` tasks.

    Spark starts a task for each of up to 10,000 folders, and starting it takes longer than
    listing a folder with one file. The session has its own value back afterwards."""
    before = spark.conf.get(_LISTING_SETTING)
    spark.conf.set(_LISTING_SETTING, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_SETTING, before)


def run_scope_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def utc_now() -> _dt.datetime:
    """The current instant, time-zone aware, in UTC."""
    return _dt.datetime.now(_dt.timezone.utc)


def as_utc(at: _dt.datetime | None) -> _dt.datetime:
    """Normalise a run timestamp: naive values are taken as UTC."""
    if at is None:
        return utc_now()
    if at.tzinfo is None:
        return at.replace(tzinfo=_dt.timezone.utc)
    return at.astimezone(_dt.timezone.utc)


def batch_label(at: _dt.datetime) -> str:
    """Batch id of a load: its time as ``yyyyMMdd_HHmmss`` in UTC."""
    return as_utc(at).strftime("%Y%m%d_%H%M%S")
