"""Surrogate keys and global positions without a single-task window.

A window ordered over the whole table runs in one task. Here the rows are range
partitioned on the ordering instead, every row records its partition and its place
inside it, and the rows are written once to the shared checkpoint folder (range bounds
are sampled, so two evaluations could cut the ranges differently). Each partition's
offset is the running total of the sizes of the partitions before it; that table has
one row per partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in the low 33 bits


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_positions(
    df: DataFrame,
    order_by: Sequence[Column],
    name: str,
    *,
    running: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order_by`` (which must
    order the rows totally), and for each column in ``running`` a column
    ``<col>_running`` holding its inclusive running sum in that order."""
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    tagged = materialize(ranged.withColumn("_pos", F.monotonically_increasing_id()))
    tagged = tagged.withColumns(
        {
            "_part": F.shiftright("_pos", _LOCAL_BITS),
            "_local": F.col("_pos").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
        }
    )
    sizes = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in running]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.sum(f"_s_{c}").over(before).alias(f"_o_{c}") for c in running],
    )
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.col("_offset") + F.col("_local") + F.lit(1)
    )
    if running:
        local = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumns(
            {
                f"{c}_running": F.when(
                    F.sum(c).over(local).isNotNull() | F.col(f"_o_{c}").isNotNull(),
                    F.coalesce(F.sum(c).over(local), F.lit(0)) + F.coalesce(F.col(f"_o_{c}"), F.lit(0)),
                )
                for c in running
            }
        )
    drop = ["_pos", "_part", "_local", "_offset"] + [f"_o_{c}" for c in running]
    return out.drop(*drop)


def dense_surrogate_key(
    df: DataFrame, key: str, name: str, *, partitions: int | None = None
) -> DataFrame:
    """Number the distinct values of ``key`` 1..N in ascending code-point order, NULL
    first, without gaps. ``df`` must hold each key value once (a grouped frame)."""
    keyed = ordered_positions(df, [F.col(key).asc_nulls_first()], name, partitions=partitions)
    return keyed.withColumn(name, F.col(name).cast("int"))


def extend_surrogate_keys(
    existing: DataFrame, current: DataFrame, key: str, name: str, *, partitions: int | None = None
) -> DataFrame:
    """Keep the keys of ``existing`` and give values only in ``current`` the keys
    N+1, N+2 ... in ascending order (NULL first), N being the existing count.

    ``existing`` has columns ``key`` and ``name`` with keys 1..N; ``current`` has one
    row per key value plus any attribute columns, which are taken from ``current``.
    A NULL key value is one value here, matched null-safely."""
    old = existing.select(key, name)
    n_old = old.agg(F.coalesce(F.max(name), F.lit(0))).first()[0]
    match = current[key].eqNullSafe(old[key])
    kept = current.join(old, match, "inner").select(current["*"], old[name])
    new = current.join(old, match, "left_anti")
    new_keys = dense_surrogate_key(new, key, "_new_pos", partitions=partitions)
    added = new_keys.withColumn(name, (F.lit(n_old) + F.col("_new_pos")).cast("int")).drop("_new_pos")
    return kept.unionByName(added)


def unique_row_key(df: DataFrame, name: str, order_by: Sequence[Column] | None = None) -> DataFrame:
    """A bigint unique within the frame.

    Without ``order_by`` it is computed inside each task without a shuffle; values are
    then not consecutive and not stable across runs. With an ordering that makes rows
    unique, the key is the row's 1-based position under it, reproducible across runs."""
    if order_by is None:
        return df.withColumn(name, F.monotonically_increasing_id())
    return ordered_positions(df, order_by, name).withColumn(name, F.col(name).cast("bigint"))
