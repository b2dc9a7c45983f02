"""Change feed of orders: what every landed file added or corrected, so that downstream
tables can follow without a full reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.measures import money
from comptoir.operators.dedup import first_per_key, ordering
from comptoir.plans.context import SalesRun
from comptoir.plans.silver import DEDUP_ORDER, SILVER_SALES_SQL, type_and_clean, valid_rows
from comptoir.sources.landing import csv_listing

ORDER_VALUES = tuple(c for c in DEDUP_ORDER if c != "_source_file")


def order_changes(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """One row per order and file that brought it in (``insert``) or changed one of its
    values (``update``), with the new values and the difference in revenue.

    Files follow each other by landing time, then name. A file's best valid line of an
    order stands for it, so an order has at most one row per file to compare; an unchanged
    copy gives no row."""
    landed = csv_listing(listing).select(F.col("file_name").alias("_source_file"), F.col("modified_at").alias("landed_at"))
    valid = valid_rows(type_and_clean(lines.withColumnRenamed("source_file", "_source_file")))
    versions = first_per_key(
        valid.select("id_commande", *DEDUP_ORDER), ["id_commande", "_source_file"], ordering(DEDUP_ORDER)
    ).join(landed, "_source_file")
    by_landing = Window.partitionBy("id_commande").orderBy("landed_at", "_source_file")
    values = F.struct(*ORDER_VALUES)
    compared = versions.withColumn("_before", F.lag(values).over(by_landing))
    before = F.col("_before")
    zero = F.lit(0).cast("decimal(38,6)")
    revenue = F.coalesce(money("montant_total_eur"), zero) - F.coalesce(money(before["montant_total_eur"]), zero)
    return compared.filter(before.isNull() | ~before.eqNullSafe(values)).select(
        "id_commande", "_source_file", "landed_at",
        F.when(before.isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        *ORDER_VALUES, revenue.cast("double").alias("revenue_change_eur"),
    )


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each landed file added to or corrected in the orders."""
    run = SalesRun(spark, data_dir)
    return order_changes(run.lines, run.listing)


# DuckDB statement of the change feed.
ORDER_CHANGE_FEED_SQL = SILVER_SALES_SQL + """,
lf AS (SELECT DISTINCT regexp_extract(path, '[^/]*$', 0) AS _source_file, modified_at AS landed_at FROM landing_files),
v AS (
  SELECT valid.*, landed_at,
         {'d': date_commande, 'c': client, 'p': produit, 'y': pays, 'q': quantite, 'u': prix_unitaire_eur,
          't': montant_total_eur} AS vals
  FROM valid JOIN lf USING (_source_file)
  QUALIFY row_number() OVER (PARTITION BY id_commande, _source_file
    ORDER BY date_commande NULLS LAST, client NULLS LAST, produit NULLS LAST, pays NULLS LAST, quantite NULLS LAST,
             prix_unitaire_eur NULLS LAST, montant_total_eur NULLS LAST) = 1
),
c AS (
  SELECT *, row_number() OVER w AS n, lag(vals) OVER w AS was FROM v
  WINDOW w AS (PARTITION BY id_commande ORDER BY landed_at, _source_file)
)
SELECT id_commande, _source_file, landed_at, CASE WHEN n = 1 THEN 'insert' ELSE 'update' END AS change,
       date_commande, client, produit, pays, quantite, prix_unitaire_eur, montant_total_eur,
       CAST(CAST(coalesce(montant_total_eur, 0) AS DECIMAL(38,6)) - CAST(coalesce(was.t, 0) AS DECIMAL(38,6)) AS DOUBLE)
         AS revenue_change_eur
FROM c WHERE n = 1 OR vals IS DISTINCT FROM was"""
