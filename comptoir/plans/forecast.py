"""Monthly revenue forecast per customer country.

For each country, a least-squares line is fitted to its monthly revenue history
(month index against revenue) with Spark's regression aggregates, which combine
inside each task like any sum; the line is extended over the next months. Each
country's history is one row per month, so the fit never holds sales lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.plans.context import SalesRun
from comptoir.plans.totals import name_month_totals

HORIZON_MONTHS = 3


def monthly_country_revenue(silver: DataFrame) -> DataFrame:
    """Exact revenue per (pays, month index) where month index = year * 12 + month - 1."""
    months = name_month_totals(silver, "client", "pays")
    return months.groupBy("pays", (F.col("annee") * 12 + F.col("mois") - 1).alias("m")).agg(
        F.sum("chiffre_affaires").cast("double").alias("revenue")
    )


def linear_forecast(monthly: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecast per country for the ``horizon`` months after the last month in the data,
    the same for every country. One with sales in a single month keeps that level."""
    history = monthly.filter(F.col("revenue").isNotNull())
    fit = history.groupBy("pays").agg(
        F.regr_slope("revenue", "m").alias("slope"),
        F.regr_intercept("revenue", "m").alias("intercept"),
        F.count(F.lit(1)).alias("n_months"),
        F.max("m").alias("own_last"),
        F.avg("revenue").alias("mean_revenue"),
    )
    # one row per country, so one task holds them all
    fit = fit.withColumn("last_m", F.max("own_last").over(Window.partitionBy()))
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    target = F.col("last_m") + F.col("step")
    value = F.coalesce(F.col("intercept") + F.col("slope") * target, F.col("mean_revenue"))
    return ahead.select(
        "pays",
        (F.floor(target / 12)).cast("int").alias("annee"),
        (target % 12 + 1).cast("int").alias("mois"),
        "step",
        F.greatest(value, F.lit(0.0)).alias("forecast_revenue"),
        "slope",
        "n_months",
    )


def revenue_forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next three months' revenue per customer country from a linear trend."""
    monthly = monthly_country_revenue(SalesRun(spark, data_dir).silver_rows)
    return linear_forecast(monthly).orderBy(F.col("pays").asc_nulls_first(), "step")
