"""Sales totals per customer, product and day, straight from the silver rows.

One grouping gives the measures of a name together with the attribute its dimension
keeps, so a report neither numbers the names nor joins the sales to a dimension. Tasks
combine their rows before the shuffle, so a hot customer costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comptoir.functions.calendar import month_start
from comptoir.operators.aggregate import count_and_revenue
from comptoir.plans.star import calendar_parts


def name_totals(silver: DataFrame, name: str, attribute: str) -> DataFrame:
    """Per non-NULL value of ``name``: its greatest ``attribute``, ``nb_commandes``, exact
    ``chiffre_affaires`` and ``units``."""
    extra = [F.max(attribute).alias(attribute), F.sum("quantite").cast("bigint").alias("units")]
    return count_and_revenue(silver.filter(F.col(name).isNotNull()), [name], extra=extra)


def name_month_totals(silver: DataFrame, name: str, attribute: str) -> DataFrame:
    """Both measures per non-NULL ``name`` and order month, with ``annee``, ``trimestre``
    and ``mois``.

    The attribute is the greatest of all the name's rows, undated ones included. It is
    found among the name's months, so its window holds one row per month."""
    months = count_and_revenue(
        silver.filter(F.col(name).isNotNull()).withColumn("_month", month_start("date_commande")),
        [name, "_month"],
        extra=[F.max(attribute).alias(attribute)],
    )
    kept = months.withColumn(attribute, F.max(attribute).over(Window.partitionBy(name)))
    return kept.filter(F.col("_month").isNotNull()).select(
        name, attribute, F.year("_month").alias("annee"), F.quarter("_month").alias("trimestre"),
        F.month("_month").alias("mois"), "nb_commandes", "chiffre_affaires",
    )


def day_totals(silver: DataFrame) -> DataFrame:
    """Per order day: its calendar columns, both measures and ``n_amounts``, the number of
    rows that state a total."""
    days = count_and_revenue(
        silver.filter(F.col("date_commande").isNotNull()),
        ["date_commande"],
        extra=[F.count("montant_total_eur").alias("n_amounts")],
    )
    return days.withColumns(calendar_parts())
