"""Quality checks of the silver and gold sales tables, and the publish gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comptoir.operators.quality import Rule, enforce_gate, failed_rules, quality_report
from comptoir.plans.context import SalesRun

# Silver rules: names present, totals positive, one row per order id, table not empty.
SILVER_RULES = (
    Rule("not_null", "id_commande"),
    Rule("not_null", "client"),
    Rule("not_null", "produit"),
    Rule("positive", "montant_total_eur"),
    Rule("unique", "id_commande"),
    Rule("min_rows", None, 1),
)

# Fact rules: every key found, totals positive.
GOLD_RULES = (
    Rule("not_null", "sk_client"),
    Rule("not_null", "sk_produit"),
    Rule("not_null", "sk_date"),
    Rule("positive", "montant_total_eur"),
)


def silver_checks(silver: DataFrame, table_name: str = "silver.ventes_clean") -> DataFrame:
    """The silver rules evaluated in one aggregation."""
    return quality_report(silver, table_name, SILVER_RULES)


def gold_checks(fact: DataFrame, table_name: str = "gold.fact_ventes") -> DataFrame:
    """The fact rules evaluated in one aggregation."""
    return quality_report(fact, table_name, GOLD_RULES)


def silver_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six silver rules with their violation counts and verdicts."""
    return silver_checks(SalesRun(spark, data_dir).silver_rows)


def gold_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four fact-table rules with their violation counts and verdicts."""
    return gold_checks(SalesRun(spark, data_dir).fact)


def quality_gate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The failed rules of both reports (the rows the publish gate raises on)."""
    run = SalesRun(spark, data_dir)
    return failed_rules(silver_checks(run.silver), gold_checks(run.fact))


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gate: raise ``QualityGateError`` listing every failed rule when any rule
    fails; otherwise return the (empty) frame of failures."""
    failed = quality_gate_failures(spark, data_dir)
    enforce_gate(failed)
    return failed


# DuckDB statements of the two reports and the gate (extend the star-schema CTEs).
def _quality_sql() -> dict[str, str]:
    from comptoir.plans.star import STAR_SCHEMA_SQL as S

    def report(source: str, table: str, rules) -> str:
        parts = []
        for r in rules:
            if r.rule == "not_null":
                obs = f"count_if({r.column} IS NULL)"
            elif r.rule == "positive":
                obs = f"count_if({r.column} <= 0)"
            elif r.rule == "unique":
                obs = (f"count(*) - count(DISTINCT {r.column}) - "
                       f"CASE WHEN count_if({r.column} IS NULL) > 0 THEN 1 ELSE 0 END")
            else:
                obs = "count(*)"
            passed = f"{obs} >= {r.threshold}" if r.rule == "min_rows" else f"{obs} = 0"
            col = "NULL" if r.column is None else f"'{r.column}'"
            parts.append(
                f"SELECT '{table}' AS table_name, '{r.rule}' AS rule, CAST({col} AS VARCHAR) AS column_name, "
                f"CAST({obs} AS BIGINT) AS observed, {passed} AS passed FROM {source}"
            )
        return " UNION ALL ".join(parts)

    silver = report("silver", "silver.ventes_clean", SILVER_RULES)
    gold = report("fact", "gold.fact_ventes", GOLD_RULES)
    return {
        "silver_quality_report": S + silver,
        "gold_quality_report": S + gold,
        "quality_gate": S + f", r AS ({silver} UNION ALL {gold}) SELECT * FROM r WHERE NOT passed",
    }


QUALITY_SQL = _quality_sql()
SILVER_QUALITY_REPORT_SQL = QUALITY_SQL["silver_quality_report"]
GOLD_QUALITY_REPORT_SQL = QUALITY_SQL["gold_quality_report"]
QUALITY_GATE_SQL = QUALITY_SQL["quality_gate"]
