"""Gold layer: the star schema of customers, products, order dates and sales.

Surrogate keys number the distinct names 1..N in code-point order with NULL first.
Because a new name shifts the keys of the names after it, dimensions and the fact are
always rebuilt together (see ``plans.incremental`` for keys that never move).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.calendar import date_key, iso_week
from comptoir.operators.aggregate import group_max
from comptoir.operators.keys import dense_surrogate_key, unique_row_key
from comptoir.operators.lookup import lookup_key
from comptoir.sources.catalog import Layers, create_layers, read_table, sink_overwrite, sink_partitioned

DIM_CLIENT_COLUMNS = ("sk_client", "client", "pays")
DIM_PRODUCT_COLUMNS = ("sk_produit", "produit", "segment_prix")
DIM_DATE_COLUMNS = ("sk_date", "date_commande", "annee", "trimestre", "mois", "semaine")
FACT_COLUMNS = (
    "sk_vente",
    "id_commande",
    "sk_client",
    "sk_produit",
    "sk_date",
    "quantite",
    "prix_unitaire_eur",
    "montant_total_eur",
    "montant_brut",
)


def dim_client(silver: DataFrame) -> DataFrame:
    """One row per cleaned customer name (NULL and '' are rows of their own) with its
    alphabetically greatest country and a dense key."""
    grouped = group_max(silver, "client", ["pays"])
    return dense_surrogate_key(grouped, "client", "sk_client").select(*DIM_CLIENT_COLUMNS)


def dim_product(silver: DataFrame) -> DataFrame:
    """One row per cleaned product name with its alphabetically greatest segment label
    ('Milieu de gamme' < 'Petit prix' < 'Premium') and a dense key."""
    grouped = group_max(silver, "produit", ["segment_prix"])
    return dense_surrogate_key(grouped, "produit", "sk_produit").select(*DIM_PRODUCT_COLUMNS)


def calendar_parts(date_col: str = "date_commande") -> dict:
    """Date key, calendar year, quarter, month and ISO week of a date column."""
    d = F.col(date_col)
    return {
        "sk_date": date_key(d),
        "annee": F.year(d),
        "trimestre": F.quarter(d),
        "mois": F.month(d),
        "semaine": iso_week(d),
    }


def dim_date(silver: DataFrame) -> DataFrame:
    """One row per order date with a valid sale (NULL gives one all-NULL row):
    ``yyyyMMdd`` key, calendar year, quarter, month and ISO week."""
    days = silver.select("date_commande").distinct()
    return days.withColumns(calendar_parts()).select(*DIM_DATE_COLUMNS)


def fact_sales(silver: DataFrame, dim_client_df: DataFrame, dim_product_df: DataFrame) -> DataFrame:
    """One row per silver row with names replaced by surrogate keys; the date key is
    computed from the date, not looked up."""
    with_client = lookup_key(silver, dim_client_df, "client", "sk_client")
    with_product = lookup_key(with_client, dim_product_df, "produit", "sk_produit")
    keyed = with_product.withColumn("sk_date", date_key("date_commande"))
    return unique_row_key(keyed, "sk_vente").select(*FACT_COLUMNS)


# jobs ------------------------------------------------------------------------


def _run(spark, data_dir, at, layers):
    from comptoir.plans.context import SalesRun

    create_layers(spark, layers)
    return SalesRun(spark, data_dir, at, layers)


def gold_dim_client(spark: SparkSession, data_dir: str, *, at=None, layers: Layers = Layers()) -> DataFrame:
    """Build and replace ``gold.dim_client``; return it as written."""
    run = _run(spark, data_dir, at, layers)
    table = layers.table("gold", "dim_client")
    sink_overwrite(run.dim_client, table, layers.fmt)
    return read_table(spark, table, list(DIM_CLIENT_COLUMNS))


def gold_dim_product(spark: SparkSession, data_dir: str, *, at=None, layers: Layers = Layers()) -> DataFrame:
    """Build and replace ``gold.dim_produit``; return it as written."""
    run = _run(spark, data_dir, at, layers)
    table = layers.table("gold", "dim_produit")
    sink_overwrite(run.dim_product, table, layers.fmt)
    return read_table(spark, table, list(DIM_PRODUCT_COLUMNS))


def gold_dim_date(spark: SparkSession, data_dir: str, *, at=None, layers: Layers = Layers()) -> DataFrame:
    """Build and replace ``gold.dim_date``; return it as written."""
    run = _run(spark, data_dir, at, layers)
    table = layers.table("gold", "dim_date")
    sink_overwrite(run.dim_date, table, layers.fmt)
    return read_table(spark, table, list(DIM_DATE_COLUMNS))


def write_fact(fact: DataFrame, layers: Layers) -> str:
    """Replace ``gold.fact_ventes``, one directory per order day."""
    table = layers.table("gold", "fact_ventes")
    sink_partitioned(fact, table, "sk_date", layers.fmt)
    return table


def gold_fact_sales(spark: SparkSession, data_dir: str, *, at=None, layers: Layers = Layers()) -> DataFrame:
    """Build and replace ``gold.fact_ventes`` partitioned by ``sk_date``; return it as
    written, in the published column order."""
    run = _run(spark, data_dir, at, layers)
    table = write_fact(run.fact, layers)
    return read_table(spark, table, list(FACT_COLUMNS))


# DuckDB statement of the star schema (extends the silver CTEs).
def _star_sql() -> str:
    from comptoir.plans.silver import SILVER_SALES_SQL

    return SILVER_SALES_SQL + r""",
dim_client AS (
  SELECT CAST(dense_rank() OVER (ORDER BY client ASC NULLS FIRST) AS INTEGER) AS sk_client, client, max(pays) AS pays
  FROM silver GROUP BY client
),
dim_product AS (
  SELECT CAST(dense_rank() OVER (ORDER BY produit ASC NULLS FIRST) AS INTEGER) AS sk_produit, produit,
         max(segment_prix) AS segment_prix
  FROM silver GROUP BY produit
),
dim_date AS (
  SELECT strftime(date_commande, '%Y%m%d') AS sk_date, date_commande,
         CAST(year(date_commande) AS INTEGER) AS annee, CAST(quarter(date_commande) AS INTEGER) AS trimestre,
         CAST(month(date_commande) AS INTEGER) AS mois, CAST(weekofyear(date_commande) AS INTEGER) AS semaine
  FROM silver GROUP BY date_commande
),
fact AS (
  SELECT s.id_commande, c.sk_client, p.sk_produit, strftime(s.date_commande, '%Y%m%d') AS sk_date,
         s.quantite, s.prix_unitaire_eur, s.montant_total_eur, s.montant_brut
  FROM silver s
  LEFT JOIN dim_client c ON s.client = c.client
  LEFT JOIN dim_product p ON s.produit = p.produit
)
"""


STAR_SCHEMA_SQL = _star_sql()

GOLD_DIM_CLIENT_SQL = STAR_SCHEMA_SQL + "SELECT sk_client, client, pays FROM dim_client"
GOLD_DIM_PRODUCT_SQL = STAR_SCHEMA_SQL + "SELECT sk_produit, produit, segment_prix FROM dim_product"
GOLD_DIM_DATE_SQL = STAR_SCHEMA_SQL + "SELECT * FROM dim_date"
