"""Natural-key to surrogate-key lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_key(df: DataFrame, dim: DataFrame, natural_key: str, surrogate: str) -> DataFrame:
    """Left join that adds the dimension's surrogate key; the row count is kept.

    The equality is not null-safe: a NULL name finds no key. No join strategy is
    forced: adaptive execution measures the dimension at run time, broadcasts it
    only below the session's broadcast threshold, and otherwise sort-merges while
    splitting a key that holds a large share of the rows across tasks."""
    return df.join(dim.select(natural_key, surrogate), natural_key, "left")
