"""Approximate aggregates with stated error bounds: sketches that merge inside each
task, so a hot group never has to be gathered whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.plans.context import SalesRun

# HLL sketch size: 2^14 buckets, relative standard error about 0.8 %. Below a few
# thousand values the sketch keeps the exact hashes (list mode), so small counts are exact.
HLL_LG_K = 14
# Rank error of the quantile sketch: at most n / accuracy positions.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
TOP_PRODUCTS = 20


def distinct_clients_monthly(silver: DataFrame) -> DataFrame:
    """Per month: HLL estimate of distinct ordering customers and the exact row count."""
    rows = silver.filter(F.col("client").isNotNull() & F.col("date_commande").isNotNull())
    by_month = rows.groupBy(F.year("date_commande").alias("annee"), F.month("date_commande").alias("mois")).agg(
        F.hll_sketch_agg("client", HLL_LG_K).alias("_sketch"), F.count(F.lit(1)).alias("n_rows")
    )
    return by_month.select("annee", "mois", F.hll_sketch_estimate("_sketch").alias("n_clients_approx"), "n_rows")


def approx_distinct_clients_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ordering customers per month (HLL sketch), exact row counts."""
    return distinct_clients_monthly(SalesRun(spark, data_dir).silver_rows).orderBy("annee", "mois")


def revenue_quantiles(silver: DataFrame) -> DataFrame:
    """Per row segment and quantile: the approximate line total at that rank and the group size."""
    rows = silver.filter(F.col("montant_total_eur").isNotNull())
    per_segment = rows.groupBy("segment_prix").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("montant_total_eur", list(QUANTILES), QUANTILE_ACCURACY).alias("_q"),
    )
    return per_segment.select(
        "segment_prix",
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("_q").alias("value_approx"))),
        "n",
    ).select("segment_prix", "p", "n", "value_approx")


def approx_revenue_quantiles_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line totals per segment."""
    return revenue_quantiles(SalesRun(spark, data_dir).silver_rows).orderBy("segment_prix", "p")


def top_products_by_lines(silver: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The k products on most silver lines. Line counts are combined per product in
    every task before the shuffle, so they are exact (an error of zero, inside any
    stated bound) at the cost of one row per product; the top-k keeps k rows per task."""
    counts = silver.filter(F.col("produit").isNotNull()).groupBy("produit").agg(
        F.count(F.lit(1)).alias("count_approx")
    )
    return counts.orderBy(F.col("count_approx").desc(), F.col("produit").asc()).limit(k)


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products on most silver lines."""
    return top_products_by_lines(SalesRun(spark, data_dir).silver_rows)
