"""Data-quality rules evaluated as data.

All rules of a table are computed in one aggregation (one scan), and the result is
a small report with one row per rule. A separate gate turns failures into an error
that names every failed rule, not only the first.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, rule string, column_name string, observed bigint, passed boolean"


@dataclass(frozen=True)
class Rule:
    """One check. ``rule`` is ``not_null`` (no NULL; empty strings pass), ``positive``
    (no value <= 0; NULL passes), ``unique`` (rows minus distinct values, NULL being
    one value) or ``min_rows`` (at least ``threshold`` rows; ``column`` is None)."""

    rule: str
    column: str | None = None
    threshold: int = 1


class QualityGateError(AssertionError):
    """Raised by the publish gate; the message lists every failed rule."""


def _observed(r: Rule):
    if r.rule == "not_null":
        return F.count_if(F.col(r.column).isNull())
    if r.rule == "positive":
        return F.count_if(F.col(r.column) <= F.lit(0))
    if r.rule == "unique":
        return F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(r.column)))
    if r.rule == "min_rows":
        return F.count(F.lit(1))
    raise ValueError(f"unknown rule {r.rule!r}")


def quality_report(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: ``table_name, rule, column_name, observed, passed``.

    ``observed`` is the number of violations, or the row count for ``min_rows``.
    An empty input gives zero violations and a failing ``min_rows``."""
    measures = df.agg(*[_observed(r).cast("bigint").alias(f"_m{i}") for i, r in enumerate(rules)])
    rows = []
    for i, r in enumerate(rules):
        observed = F.col(f"_m{i}")
        passed = observed >= F.lit(r.threshold) if r.rule == "min_rows" else observed == F.lit(0)
        rows.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(r.rule).alias("rule"),
                F.lit(r.column).cast("string").alias("column_name"),
                observed.alias("observed"),
                passed.alias("passed"),
            )
        )
    return measures.select(F.inline(F.array(*rows)))


def failed_rules(*reports: DataFrame) -> DataFrame:
    """The rows of the given reports whose rule did not pass."""
    combined = reports[0]
    for r in reports[1:]:
        combined = combined.unionByName(r)
    return combined.filter(~F.col("passed"))


def enforce_gate(failed: DataFrame) -> None:
    """Raise ``QualityGateError`` naming every failed rule, if there is any.

    The failed rows are at most one per rule, so bringing them to the Spark driver
    to build the message is bounded by the rule count."""
    rows = failed.orderBy("table_name", "rule", "column_name").collect()
    if rows:
        lines = [
            f"[{r.table_name}] {r.rule}({r.column_name or '*'}): observed {r.observed}" for r in rows
        ]
        raise QualityGateError(f"{len(rows)} quality rule(s) failed:\n" + "\n".join(lines))


def _single(df: DataFrame, table: str, rule: Rule, raise_on_failure: bool) -> DataFrame:
    report = quality_report(df, table, [rule])
    if raise_on_failure:
        enforce_gate(failed_rules(report))
    return report


def check_not_null(df: DataFrame, column: str, table: str, *, raise_on_failure: bool = False) -> DataFrame:
    """One-rule report: NULL values of ``column`` (empty strings pass)."""
    return _single(df, table, Rule("not_null", column), raise_on_failure)


def check_positive(df: DataFrame, column: str, table: str, *, raise_on_failure: bool = False) -> DataFrame:
    """One-rule report: values of ``column`` that are <= 0 (NULL passes)."""
    return _single(df, table, Rule("positive", column), raise_on_failure)


def check_no_duplicates(df: DataFrame, key: str, table: str, *, raise_on_failure: bool = False) -> DataFrame:
    """One-rule report: rows beyond the distinct values of ``key`` (NULL is one value)."""
    return _single(df, table, Rule("unique", key), raise_on_failure)


def check_row_count(df: DataFrame, min_rows: int, table: str, *, raise_on_failure: bool = False) -> DataFrame:
    """One-rule report: the row count, passing at ``min_rows`` or more."""
    return _single(df, table, Rule("min_rows", None, min_rows), raise_on_failure)
