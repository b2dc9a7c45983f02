"""Small relational building blocks used across the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Select, order and name columns: ``{output_name: expression or input name}``."""
    return df.select(*[(F.col(e) if isinstance(e, str) else e).alias(n) for n, e in columns.items()])


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where none of ``columns`` is NULL."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where every one of ``columns`` is > 0 (NULL fails)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) > F.lit(0))
    return df.filter(cond)


def filter_in_list(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` is one of ``values`` (exact, case-sensitive)."""
    return df.filter(F.col(column).isin(*values))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``, NULL included as a value."""
    return df.select(*columns).distinct()


def count_rows(df: DataFrame) -> DataFrame:
    """One row ``n`` with the row count."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def count_distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """One row ``n``: exact distinct values of ``key``, NULL counting as one value."""
    return df.agg(F.count_distinct(F.struct(F.col(key))).alias("n"))


def sort_descending(df: DataFrame, measure: str, ties: Sequence[str] = ()) -> DataFrame:
    """Global sort on ``measure`` descending (NULL last), ties broken by ``ties`` ascending."""
    return df.orderBy(F.col(measure).desc_nulls_last(), *[F.col(t).asc_nulls_first() for t in ties])


def limit_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """The first ``n`` rows under ``order_by``; a top-n, so each task sends at most n rows."""
    return df.orderBy(*order_by).limit(n)


def join_star(fact: DataFrame, dim: DataFrame, surrogate: str) -> DataFrame:
    """Inner join of a fact with a dimension on its surrogate key; facts with a NULL key
    drop out."""
    return fact.join(dim, surrogate, "inner")
