"""Keep one row per key, chosen by a stated ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordering(columns: Sequence[str], *, descending: Sequence[str] = ()) -> list[Column]:
    """Sort expressions, ascending with NULLs last (descending ones NULLs last too)."""
    out = []
    for c in columns:
        out.append(F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_last())
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order_by``.

    Planned as ``row_number() = 1``: Spark keeps only the best row per key inside each
    map task before the shuffle (a group limit), so a key repeated in a large share of
    the rows costs one row per task in the exchange, not all its copies."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
