"""Summaries behind the sales report: one table with every subtotal, and what drove each
year's change in revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.calendar import month_start
from comptoir.functions.measures import exact_sum
from comptoir.operators.aggregate import count_and_revenue, group_max, publish_revenue
from comptoir.plans.context import SalesRun
from comptoir.plans.star import STAR_SCHEMA_SQL
from comptoir.session import small_splits
from comptoir.sources.catalog import Layers, create_layers, read_table, sink_overwrite

CUBE_KEYS = ("by_pays", "by_segment", "period", "pays", "segment_prix", "annee", "mois")


def report_cube(silver: DataFrame) -> DataFrame:
    """Orders, customers and revenue by country or not, price segment or not, and month,
    year or all time. Sales without a customer, product or date count nowhere.

    Sales are summed per customer, product and month before they meet the dimensions'
    country and segment. Each customer then gives one row to every group it belongs to, so
    customers are counted exactly without a distinct count."""
    whole = silver.dropna(subset=["client", "produit", "date_commande"])
    cells = count_and_revenue(whole.withColumn("_month", month_start("date_commande")), ["client", "produit", "_month"])
    cells = cells.join(group_max(silver, "produit", ["segment_prix"]), "produit")
    cells = cells.groupBy("client", "segment_prix", F.year("_month").alias("annee"), F.month("_month").alias("mois")).agg(
        F.sum("nb_commandes").alias("nb_commandes"), F.sum("chiffre_affaires").alias("chiffre_affaires")
    )
    none = F.lit(None).cast("int")
    periods = (("month", F.col("annee"), F.col("mois")), ("year", F.col("annee"), none), ("all", none, none))
    levels = [
        F.struct(
            F.lit(by_segment).alias("by_segment"),
            F.lit(period).alias("period"),
            (F.col("segment_prix") if by_segment else F.lit(None).cast("string")).alias("segment_prix"),
            year.alias("annee"),
            month.alias("mois"),
        )
        for by_segment in (True, False)
        for period, year, month in periods
    ]
    per_client = cells.select("client", "nb_commandes", "chiffre_affaires", F.inline(F.array(*levels)))
    per_client = per_client.groupBy("client", "by_segment", "period", "segment_prix", "annee", "mois").agg(
        F.sum("nb_commandes").alias("nb_commandes"), F.sum("chiffre_affaires").alias("chiffre_affaires")
    )
    located = per_client.join(group_max(silver, "client", ["pays"]), "client")
    sides = located.withColumn("by_pays", F.explode(F.array(F.lit(True), F.lit(False))))
    groups = sides.withColumn("pays", F.when(F.col("by_pays"), F.col("pays"))).groupBy(*CUBE_KEYS).agg(
        F.sum("nb_commandes").alias("nb_commandes"),
        F.count(F.lit(1)).alias("nb_clients"),
        F.sum("chiffre_affaires").alias("chiffre_affaires"),
    )
    return publish_revenue(groups)


def sales_report_cube(spark: SparkSession, data_dir: str, *, layers: Layers = Layers()) -> DataFrame:
    """Write the report's subtotals to ``gold.synthese_ventes`` and return them."""
    create_layers(spark, layers)
    table = layers.table("gold", "synthese_ventes")
    with small_splits(spark):
        sink_overwrite(report_cube(SalesRun(spark, data_dir).silver), table, layers.fmt)
    return read_table(spark, table)


def change_drivers(silver: DataFrame) -> DataFrame:
    """Each year's revenue per price segment against the year before, split into the
    effects of prices, of volumes, of new and of dropped products.

    A product sold in both years changes revenue by its price change on this year's units
    and by its change in units at last year's mean price. Sales without a stated total are
    left out. A year without the segment, or after one without it, has no row."""
    stated = F.col("montant_total_eur").isNotNull()
    years = silver.filter(F.col("produit").isNotNull()).groupBy("produit", F.year("date_commande").alias("annee")).agg(
        F.max("segment_prix").alias("segment_prix"),
        exact_sum("montant_total_eur").cast("double").alias("revenue"),
        F.sum(F.when(stated, F.col("quantite"))).cast("double").alias("units"),
    )
    years = years.withColumn("segment_prix", F.max("segment_prix").over(Window.partitionBy("produit")))
    years = years.filter(F.col("annee").isNotNull() & F.col("units").isNotNull())
    # every year is compared with the one before, and stands as the year before for the next
    roles = F.array(
        F.struct(F.col("annee").alias("annee"), F.col("revenue").alias("r1"), F.col("units").alias("q1"),
                 F.lit(None).cast("double").alias("r0"), F.lit(None).cast("double").alias("q0")),
        F.struct((F.col("annee") + 1).alias("annee"), F.lit(None).cast("double").alias("r1"),
                 F.lit(None).cast("double").alias("q1"), F.col("revenue").alias("r0"), F.col("units").alias("q0")),
    )
    pairs = years.select("produit", "segment_prix", F.inline(roles)).groupBy("produit", "segment_prix", "annee").agg(
        *[F.max(c).alias(c) for c in ("r0", "q0", "r1", "q1")]
    )
    r0, q0, r1, q1 = (F.col(c) for c in ("r0", "q0", "r1", "q1"))
    at_old_price = r0 / q0 * q1

    def total(value):
        return F.round(F.coalesce(F.sum(value), F.lit(0.0)), 4)

    return (
        pairs.groupBy("annee", "segment_prix")
        .agg(
            total(r0).alias("previous_revenue"),
            total(r1 - at_old_price).alias("price_effect"),
            total(at_old_price - r0).alias("volume_effect"),
            total(F.when(r0.isNull(), r1)).alias("new_products"),
            total(F.when(r1.isNull(), -r0)).alias("dropped_products"),
            total(r1).alias("revenue"),
            (F.count(r0) * F.count(r1)).alias("_both"),
        )
        .filter(F.col("_both") > 0)
        .drop("_both")
    )


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What drove each year's change in revenue, per price segment."""
    return change_drivers(SalesRun(spark, data_dir).silver_rows).orderBy("annee", "segment_prix")


# DuckDB statements of both summaries, over the star schema.
SALES_REPORT_CUBE_SQL = STAR_SCHEMA_SQL + """,
whole AS (
  SELECT f.id_commande, f.sk_client, c.pays, p.segment_prix, d.annee, d.mois, f.montant_total_eur
  FROM fact f JOIN dim_client c USING (sk_client) JOIN dim_product p USING (sk_produit) JOIN dim_date d USING (sk_date)
)
SELECT grouping(pays) = 0 AS by_pays, grouping(segment_prix) = 0 AS by_segment,
       CASE WHEN grouping(mois) = 0 THEN 'month' WHEN grouping(annee) = 0 THEN 'year' ELSE 'all' END AS period,
       pays, segment_prix, annee, mois, count(id_commande) AS nb_commandes, count(DISTINCT sk_client) AS nb_clients,
       CAST(sum(CAST(montant_total_eur AS DECIMAL(38,6))) AS DOUBLE) AS chiffre_affaires
FROM whole
GROUP BY GROUPING SETS (
  (pays, segment_prix, annee, mois), (pays, segment_prix, annee), (pays, segment_prix),
  (pays, annee, mois), (pays, annee), (pays),
  (segment_prix, annee, mois), (segment_prix, annee), (segment_prix), (annee, mois), (annee), ())
HAVING count(*) > 0"""

REVENUE_CHANGE_DRIVERS_SQL = STAR_SCHEMA_SQL + """,
y AS (
  SELECT p.produit, p.segment_prix, d.annee, sum(f.montant_total_eur) AS r, sum(f.quantite) AS q
  FROM fact f JOIN dim_product p USING (sk_produit) JOIN dim_date d USING (sk_date)
  WHERE f.montant_total_eur IS NOT NULL GROUP BY ALL
),
j AS (
  SELECT coalesce(b.annee, a.annee + 1) AS annee, coalesce(b.segment_prix, a.segment_prix) AS segment_prix,
         a.r AS r0, a.q AS q0, b.r AS r1, b.q AS q1
  FROM y a FULL JOIN y b ON a.produit = b.produit AND a.annee + 1 = b.annee
)
SELECT CAST(annee AS INTEGER) AS annee, segment_prix, round(sum(r0), 4) AS previous_revenue,
       round(coalesce(sum((r1 / q1 - r0 / q0) * q1), 0), 4) AS price_effect,
       round(coalesce(sum(r0 / q0 * (q1 - q0)), 0), 4) AS volume_effect,
       round(coalesce(sum(r1) FILTER (r0 IS NULL), 0), 4) AS new_products,
       round(coalesce(-sum(r0) FILTER (r1 IS NULL), 0), 4) AS dropped_products, round(sum(r1), 4) AS revenue
FROM j GROUP BY 1, 2 HAVING count(r0) > 0 AND count(r1) > 0"""
