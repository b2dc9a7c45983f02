"""Revenue restated in foreign currencies, at the current rates or at the rate in
force on each order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.plans.context import SalesRun
from comptoir.plans.rates import CURRENT_CURRENCIES, current_rates, daily_filled, latest_per_day
from comptoir.plans.totals import day_totals, name_totals


def converted_current(per_client: DataFrame, current: DataFrame) -> DataFrame:
    """Each customer's revenue in every currency of the current table.

    The current table holds at most one row per published currency, so its rows are
    read on the Spark driver (bounded by the currency list, not by the data) and
    become literal columns; each customer row is then expanded locally, with no join."""
    legs = [(r.target_currency, r.taux) for r in current.select("target_currency", "taux").collect()]
    if not legs:
        return per_client.sparkSession.createDataFrame(
            [], "client string, target_currency string, chiffre_affaires double, taux double, revenue_converted double"
        )
    rates = F.array(*[F.struct(F.lit(c).alias("target_currency"), F.lit(t).cast("double").alias("taux")) for c, t in legs])
    expanded = per_client.select(
        "client", F.col("chiffre_affaires").cast("double").alias("chiffre_affaires"), F.inline(rates)
    )
    return expanded.select(
        "client", "target_currency", "chiffre_affaires", "taux",
        (F.col("chiffre_affaires") * F.col("taux")).alias("revenue_converted"),
    )


def revenue_converted_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's revenue in USD, GBP and CHF at the current rates."""
    run = SalesRun(spark, data_dir)
    from comptoir.plans.rates import bronze_rates

    current = current_rates(bronze_rates(run.payloads, run.at, keep_fetched_at=True))
    return converted_current(name_totals(run.silver_rows, "client", "pays"), current)


def converted_asof(days: DataFrame, filled: DataFrame, currencies=CURRENT_CURRENCIES) -> DataFrame:
    """Monthly revenue per currency, each sale at the rate of its order day.

    ``days`` holds exact totals per order day, so the rate join works on one row per day
    and currency instead of one per sale; multiplying a day's exact total by the day's
    rate equals summing each sale times that rate."""
    # one row per (day, currency): each day row expanded over the fixed currency list
    grid = days.withColumn("target_currency", F.explode(F.array(*[F.lit(c) for c in currencies])))
    rated = grid.join(
        filled.select(F.col("day").alias("date_commande"), "target_currency", "taux"),
        ["date_commande", "target_currency"],
        "left",
    )
    has_rate = F.col("taux").isNotNull()
    out = rated.groupBy("annee", "mois", "target_currency").agg(
        F.sum("chiffre_affaires").alias("revenue_eur"),
        F.sum(F.when(has_rate, F.col("chiffre_affaires").cast("double") * F.col("taux"))).alias("revenue_converted"),
        F.sum(F.when(~has_rate, F.col("n_amounts")).otherwise(F.lit(0))).cast("bigint").alias("n_unconverted"),
    )
    return out.select(
        "annee", "mois", "target_currency", F.col("revenue_eur").cast("double").alias("revenue_eur"),
        "revenue_converted", "n_unconverted",
    )


def revenue_converted_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue in USD, GBP and CHF at the rate in force on each order date."""
    run = SalesRun(spark, data_dir)
    from comptoir.plans.rates import bronze_rates

    filled = daily_filled(latest_per_day(bronze_rates(run.payloads, run.at, keep_fetched_at=True)))
    return converted_asof(day_totals(run.silver_rows), filled).orderBy("annee", "mois", "target_currency")


# DuckDB statements of the conversions: the star-schema CTEs joined with the rate CTEs.
def _conversion_sql() -> dict[str, str]:
    from comptoir.plans.rates import CURRENT_RATES_CTE_SQL, RATE_HISTORY_CTE_SQL
    from comptoir.plans.star import STAR_SCHEMA_SQL as S

    def tail(cte: str) -> str:
        return cte.strip()[len("WITH"):]

    return {
        "revenue_converted_current": S + ", " + tail(CURRENT_RATES_CTE_SQL) + """,
            tc AS (SELECT c.client, CAST(sum(CAST(f.montant_total_eur AS DECIMAL(38,6))) AS DOUBLE) AS ca
                   FROM fact f JOIN dim_client c ON f.sk_client = c.sk_client GROUP BY 1)
            SELECT tc.client, r.target_currency, tc.ca AS chiffre_affaires, r.taux, tc.ca * r.taux AS revenue_converted
            FROM tc CROSS JOIN cur_rates r""",
        "revenue_converted_asof": S + ", " + tail(RATE_HISTORY_CTE_SQL) + """,
            cur AS (SELECT * FROM per_day WHERE target_currency IN ('USD', 'GBP', 'CHF')),
            span AS (SELECT target_currency, min(rate_date) AS lo, max(rate_date) AS hi FROM cur GROUP BY 1),
            days AS (SELECT target_currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
            filled AS (SELECT d.day, d.target_currency, c.taux FROM days d
                       ASOF JOIN cur c ON d.target_currency = c.target_currency AND d.day >= c.rate_date),
            fd AS (SELECT d.date_commande, d.annee, d.mois, f.montant_total_eur AS m
                   FROM fact f JOIN dim_date d ON f.sk_date = d.sk_date),
            codes AS (SELECT unnest(['USD', 'GBP', 'CHF']) AS c)
            SELECT fd.annee, fd.mois, codes.c AS target_currency,
                   CAST(sum(CAST(fd.m AS DECIMAL(38,6))) AS DOUBLE) AS revenue_eur, sum(fd.m * r.taux) AS revenue_converted,
                   CAST(count_if(fd.m IS NOT NULL AND r.taux IS NULL) AS BIGINT) AS n_unconverted
            FROM fd CROSS JOIN codes LEFT JOIN filled r ON r.day = fd.date_commande AND r.target_currency = codes.c
            GROUP BY 1, 2, 3""",
    }


CONVERSION_SQL = _conversion_sql()
REVENUE_CONVERTED_CURRENT_SQL = CONVERSION_SQL["revenue_converted_current"]
REVENUE_CONVERTED_ASOF_SQL = CONVERSION_SQL["revenue_converted_asof"]
