"""Grouped measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.functions.measures import exact_sum


def group_max(df: DataFrame, key: str, attrs: Sequence[str]) -> DataFrame:
    """One row per key value (NULL included) with the greatest non-NULL value of each
    attribute in code-point order.

    Spark sorts rows to find the greatest text, so repeated ones are dropped first."""
    return df.select(key, *attrs).distinct().groupBy(key).agg(*[F.max(a).alias(a) for a in attrs])


def count_and_revenue(
    df: DataFrame,
    keys: Sequence[str],
    *,
    id_col: str = "id_commande",
    amount_col: str = "montant_total_eur",
    extra: Sequence = (),
) -> DataFrame:
    """Per group: ``nb_commandes`` (non-NULL ids, not distinct) and ``chiffre_affaires``
    as an exact decimal sum of the stated totals (NULL when all are NULL).

    Partial aggregation runs in every map task, so a hot group is combined before
    the shuffle. The decimal result can be re-aggregated exactly."""
    return df.groupBy(*keys).agg(
        F.count(id_col).alias("nb_commandes"),
        exact_sum(amount_col).alias("chiffre_affaires"),
        *extra,
    )


def publish_revenue(df: DataFrame, columns: Sequence[str] = ("chiffre_affaires",)) -> DataFrame:
    """Turn exact decimal revenue columns into doubles for publication."""
    return df.withColumns({c: F.col(c).cast("double") for c in columns})
