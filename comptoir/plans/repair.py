"""Repair of sales lines whose amounts or dates are written in French notation.

Silver reads amounts with a decimal point and ISO dates. Lines with a decimal comma ('12,50')
or a date like 31/12/2023 lose that value or stay in quarantine. The repair accepts both
notations, for the orders that have such a line only: their lines are read again, the rows
that hold now are merged into silver, and their quarantined lines are replaced.

A repair can be repeated: it reads the raw lines again and leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.plans.audit import QUARANTINE_COLUMNS, sales_rejects_quarantine
from comptoir.plans.silver import SILVER_COLUMNS, SILVER_SALES_SQL, quarantine_lines, silver_sales, silver_sales_clean, type_and_clean
from comptoir.session import materialize
from comptoir.sources.catalog import Layers, fresh_layers, read_table, sink_overwrite
from comptoir.sources.landing import SALES_COLUMNS

FRENCH_AMOUNT_PATTERN = r"^ *[+-]?[0-9]+,[0-9]+ *\z"
FRENCH_DATE_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
AMOUNT_COLUMNS = ("prix_unitaire_eur", "montant_total_eur")

# Values in which a repaired row can differ from the silver row that it replaces.
COMPARED = ("date_commande", "client", "produit", "pays", "quantite", "prix_unitaire_eur", "montant_total_eur")
REPAIR_COLUMNS = ("id_commande", "outcome", "previous_total_eur", *COMPARED, "_source_file")


def in_french() -> Column:
    """Whether a raw line has an amount or a date in French notation."""
    found = F.col("date_commande").rlike(FRENCH_DATE_PATTERN)
    for name in AMOUNT_COLUMNS:
        found = F.coalesce(found, F.lit(False)) | F.coalesce(F.col(name).rlike(FRENCH_AMOUNT_PATTERN), F.lit(False))
    return found


def type_with_french(lines: DataFrame) -> DataFrame:
    """``type_and_clean`` that also reads French amounts and dates."""
    plain = {
        name: F.when(F.col(name).rlike(FRENCH_AMOUNT_PATTERN), F.translate(name, ",", ".")).otherwise(F.col(name))
        for name in AMOUNT_COLUMNS
    }
    plain["date_commande"] = F.regexp_replace("date_commande", FRENCH_DATE_PATTERN, "$3-$2-$1")
    return type_and_clean(lines.withColumns(plain))


def repaired_orders(silver: DataFrame, repaired: DataFrame) -> DataFrame:
    """The ``repaired`` rows that are new or differ from the ``silver`` row of their order."""
    before = silver.select("id_commande", F.lit(True).alias("_known"), *[F.col(c).alias(f"_{c}") for c in COMPARED])
    same = F.lit(True)
    for name in COMPARED:
        same = same & F.col(name).eqNullSafe(F.col(f"_{name}"))
    changed = repaired.join(before, "id_commande", "left").filter(F.col("_known").isNull() | ~same)
    outcome = F.when(F.col("_known"), F.lit("corrected")).otherwise(F.lit("recovered"))
    return changed.withColumns({"outcome": outcome, "previous_total_eur": F.col("_montant_total_eur")}).select(*REPAIR_COLUMNS)


def repair_french_lines(spark: SparkSession, layers: Layers) -> DataFrame:
    """Repair the orders of the raw sales table of ``layers`` in its silver and quarantine
    tables. Returns one row per order that came back or changed."""
    raw = spark.table(layers.table("bronze", "ventes_raw"))
    silver_table, quarantine_table = layers.table("silver", "ventes_clean"), layers.table("bronze", "ventes_quarantine")
    silver, quarantine = read_table(spark, silver_table, list(SILVER_COLUMNS)), read_table(spark, quarantine_table, list(QUARANTINE_COLUMNS))

    ids = materialize(raw.filter(in_french() & (F.col("id_commande") != "")).select("id_commande").distinct())
    lines = materialize(raw.join(ids, "id_commande", "left_semi"))
    repaired = materialize(silver_sales(lines, read=type_with_french))
    changes = materialize(repaired_orders(silver, repaired))
    refused = quarantine_lines(lines.select(*SALES_COLUMNS, F.col("_source_file").alias("source_file")), read=type_with_french)

    kept = silver.join(ids, "id_commande", "left_anti").select(*SILVER_COLUMNS)
    sink_overwrite(kept.unionByName(repaired), silver_table, layers.fmt)
    others = quarantine.join(ids, "id_commande", "left_anti").select(*QUARANTINE_COLUMNS)
    sink_overwrite(others.unionByName(refused), quarantine_table, layers.fmt)
    return changes


def sales_quarantine_repair(spark: SparkSession, data_dir: str, *, layers: Layers | None = None) -> DataFrame:
    """Load the sales lines, silver and the quarantine, then repair what is written in French
    notation. Returns the orders that came back or changed. The tables are new unless
    ``layers`` names others."""
    layers = layers or fresh_layers("reprise")
    silver_sales_clean(spark, data_dir, layers=layers)
    sales_rejects_quarantine(spark, data_dir, layers=layers)
    return repair_french_lines(spark, layers)


# Silver before and after the notations are rewritten in the feed, compared order by order.
SALES_QUARANTINE_REPAIR_SQL = rf"""
WITH plain AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(prix_unitaire_eur, ' *[+-]?[0-9]+,[0-9]+ *')
         THEN replace(prix_unitaire_eur, ',', '.') ELSE prix_unitaire_eur END AS prix_unitaire_eur,
    CASE WHEN regexp_full_match(montant_total_eur, ' *[+-]?[0-9]+,[0-9]+ *')
         THEN replace(montant_total_eur, ',', '.') ELSE montant_total_eur END AS montant_total_eur,
    CASE WHEN regexp_full_match(date_commande, '[0-9][0-9]/[0-9][0-9]/[0-9][0-9][0-9][0-9]')
         THEN date_commande[7:10] || '-' || date_commande[4:5] || '-' || date_commande[1:2] ELSE date_commande END AS date_commande)
  FROM sales_feed),
before AS ({SILVER_SALES_SQL} SELECT * FROM silver),
after AS ({SILVER_SALES_SQL.replace("FROM sales_feed", "FROM plain")} SELECT * FROM silver)
SELECT a.id_commande, CASE WHEN b.id_commande IS NULL THEN 'recovered' ELSE 'corrected' END AS outcome,
       b.montant_total_eur AS previous_total_eur, {", ".join("a." + c for c in COMPARED)}, a._source_file
FROM after a LEFT JOIN before b USING (id_commande)
WHERE b.id_commande IS NULL OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in COMPARED)}"""
