"""Top-k within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_within(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], k: int, name: str
) -> DataFrame:
    """Rows ranked 1..k (no shared ranks) inside each group.

    ``row_number() <= k`` lets Spark keep at most k rows per group in every map task
    before the shuffle, so a group with a large share of rows stays cheap."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= F.lit(k))
