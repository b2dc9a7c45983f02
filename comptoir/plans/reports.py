"""Revenue reports.

Over a stored star schema a report aggregates the fact on its surrogate key first (tasks
combine their rows, so a hot customer or day is small before any shuffle) and only then
joins the per-key result to the dimension. The jobs that start from the landed lines take
the same totals straight from silver (``plans.totals``). Revenue is the exact decimal
sum of the stated line totals, published as a double; it never uses the gross amount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.calendar import iso_week_year
from comptoir.functions.measures import ratio
from comptoir.operators.aggregate import count_and_revenue, publish_revenue
from comptoir.plans.context import SalesRun
from comptoir.plans.totals import day_totals, name_month_totals, name_totals

MEASURES = ("nb_commandes", "chiffre_affaires")


def _by_key(fact: DataFrame, key: str) -> DataFrame:
    return count_and_revenue(fact.filter(F.col(key).isNotNull()), [key])


def _regroup(df: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate per-key measures on coarser keys, still exactly."""
    return df.groupBy(*keys).agg(
        F.sum("nb_commandes").cast("bigint").alias("nb_commandes"),
        F.sum("chiffre_affaires").alias("chiffre_affaires"),
    )


def revenue_desc(*ties: str) -> list:
    """Revenue descending with NULLs last, then the tie columns ascending."""
    return [F.col("chiffre_affaires").desc_nulls_last(), *[F.col(t).asc_nulls_first() for t in ties]]


# customers and countries -------------------------------------------------------


def client_revenue(fact: DataFrame, dim_client: DataFrame) -> DataFrame:
    """Per customer of the dimension having facts: client, pays and the two measures
    (exact decimal revenue). Facts with a NULL customer key drop out (inner join)."""
    per_key = _by_key(fact, "sk_client")
    return per_key.join(dim_client, "sk_client", "inner").select("client", "pays", *MEASURES)


def ranked_clients(per_client: DataFrame) -> DataFrame:
    """Every customer by revenue, highest first, ties by name; no limit."""
    return publish_revenue(per_client).select("client", "pays", *MEASURES).orderBy(*revenue_desc("client"))


def top_clients(fact: DataFrame, dim_client: DataFrame) -> DataFrame:
    """``ranked_clients`` over the star schema."""
    return ranked_clients(client_revenue(fact, dim_client))


def country_totals(per_client: DataFrame) -> DataFrame:
    """Measures per customer country as kept by the dimension (NULL its own group)."""
    per_country = _regroup(per_client, ["pays"])
    return publish_revenue(per_country).select("pays", *MEASURES).orderBy(*revenue_desc("pays"))


def revenue_by_country_report(fact: DataFrame, dim_client: DataFrame) -> DataFrame:
    """``country_totals`` over the star schema."""
    return country_totals(client_revenue(fact, dim_client))


# periods ------------------------------------------------------------------------


def daily_measures(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per order day with facts: the dimension's calendar columns and the two measures
    (exact). Facts with a NULL date key drop out."""
    return _by_key(fact, "sk_date").join(dim_date, "sk_date", "inner")


def sales_over_time(fact: DataFrame, dim_date: DataFrame, grain: str = "month") -> DataFrame:
    """``period_totals`` over the star schema."""
    return period_totals(daily_measures(fact, dim_date), grain)


def period_totals(days: DataFrame, grain: str = "month") -> DataFrame:
    """Measures per ``day``, ``week`` (ISO year and week), ``month``, ``quarter`` or
    ``year``; periods without sales are absent; ordered by period."""
    if grain == "day":
        out = days.select("date_commande", *MEASURES)
        keys = ["date_commande"]
    elif grain == "week":
        days = days.withColumn("iso_year", iso_week_year("date_commande"))
        keys = ["iso_year", "semaine"]
        out = _regroup(days, keys)
    elif grain == "month":
        keys = ["annee", "mois"]
        out = _regroup(days, keys)
    elif grain == "quarter":
        keys = ["annee", "trimestre"]
        out = _regroup(days, keys)
    elif grain == "year":
        keys = ["annee"]
        out = _regroup(days, keys)
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return publish_revenue(out).select(*keys, *MEASURES).orderBy(*keys)


# price segments ------------------------------------------------------------------


def sales_by_segment(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """``segment_totals`` over the star schema."""
    return segment_totals(_by_key(fact, "sk_produit").join(dim_product, "sk_produit", "inner"))


def segment_totals(per_product: DataFrame) -> DataFrame:
    """Measures and share of revenue per product segment (the dimension's label).
    The share window runs over at most three rows."""
    per_segment = _regroup(per_product, ["segment_prix"])
    total = F.sum("chiffre_affaires").over(Window.partitionBy())
    out = per_segment.withColumn("revenue_share", ratio(F.col("chiffre_affaires"), total))
    return publish_revenue(out).select("segment_prix", *MEASURES, "revenue_share").orderBy("segment_prix")


# jobs -------------------------------------------------------------------------------


def top_clients_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by revenue: order count and summed stated totals per customer and country."""
    return ranked_clients(name_totals(SalesRun(spark, data_dir).silver_rows, "client", "pays"))


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per customer country."""
    return country_totals(name_totals(SalesRun(spark, data_dir).silver_rows, "client", "pays"))


def sales_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per order day."""
    return period_totals(day_totals(SalesRun(spark, data_dir).silver_rows), "day")


def sales_by_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per ISO week."""
    return period_totals(day_totals(SalesRun(spark, data_dir).silver_rows), "week")


def sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per calendar month."""
    return period_totals(day_totals(SalesRun(spark, data_dir).silver_rows), "month")


def sales_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per calendar quarter."""
    return period_totals(day_totals(SalesRun(spark, data_dir).silver_rows), "quarter")


def sales_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per calendar year."""
    return period_totals(day_totals(SalesRun(spark, data_dir).silver_rows), "year")


def sales_by_price_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, revenue and revenue share per product price segment."""
    return segment_totals(name_totals(SalesRun(spark, data_dir).silver_rows, "produit", "segment_prix"))


def top_clients_by_country(per_client: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue customers of each country (NULL country a group of its own)."""
    from comptoir.operators.ranking import top_k_within

    ranked = top_k_within(per_client, ["pays"], revenue_desc("client"), k, "rank_in_country")
    return publish_revenue(ranked).select("pays", "rank_in_country", "client", *MEASURES)


def top_clients_per_country(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten highest-revenue customers of each country."""
    per_client = name_totals(SalesRun(spark, data_dir).silver_rows, "client", "pays")
    return top_clients_by_country(per_client, k).orderBy(F.col("pays").asc_nulls_first(), "rank_in_country")


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count and revenue per customer country and calendar month."""
    keys = ["pays", "annee", "mois"]
    months = name_month_totals(SalesRun(spark, data_dir).silver_rows, "client", "pays")
    return publish_revenue(_regroup(months, keys)).orderBy(F.col("pays").asc_nulls_first(), "annee", "mois")


def segment_revenue_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and share per product segment within each calendar quarter. The share
    window is per quarter, over at most three rows."""
    keys = ["annee", "trimestre", "segment_prix"]
    grouped = _regroup(name_month_totals(SalesRun(spark, data_dir).silver_rows, "produit", "segment_prix"), keys)
    total = F.sum("chiffre_affaires").over(Window.partitionBy("annee", "trimestre"))
    out = grouped.withColumn("quarter_share", ratio(F.col("chiffre_affaires"), total))
    return publish_revenue(out).orderBy(*keys)


# DuckDB statements of the reports (extend the star-schema CTEs).
def _report_sql():
    from comptoir.plans.star import STAR_SCHEMA_SQL as S

    m = (
        "CAST(count(f.id_commande) AS BIGINT) AS nb_commandes, "
        "CAST(sum(CAST(f.montant_total_eur AS DECIMAL(38,6))) AS DOUBLE) AS chiffre_affaires"
    )
    return {
        "top_clients_revenue": S + f"""SELECT c.client, c.pays, {m}
            FROM fact f JOIN dim_client c ON f.sk_client = c.sk_client
            GROUP BY c.client, c.pays ORDER BY chiffre_affaires DESC NULLS LAST, c.client""",
        "revenue_by_country": S + f"""SELECT c.pays, {m}
            FROM fact f JOIN dim_client c ON f.sk_client = c.sk_client
            GROUP BY c.pays ORDER BY chiffre_affaires DESC NULLS LAST, c.pays""",
        "sales_by_day": S + f"""SELECT d.date_commande, {m}
            FROM fact f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY d.date_commande ORDER BY 1""",
        "sales_by_iso_week": S + f"""SELECT CAST(isoyear(d.date_commande) AS INTEGER) AS iso_year, d.semaine, {m}
            FROM fact f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1, 2 ORDER BY 1, 2""",
        "sales_by_month": S + f"""SELECT d.annee, d.mois, {m}
            FROM fact f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1, 2 ORDER BY 1, 2""",
        "sales_by_quarter": S + f"""SELECT d.annee, d.trimestre, {m}
            FROM fact f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1, 2 ORDER BY 1, 2""",
        "sales_by_year": S + f"""SELECT d.annee, {m}
            FROM fact f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1 ORDER BY 1""",
        "sales_by_price_segment": S + f""", seg AS (
            SELECT p.segment_prix, {m} FROM fact f JOIN dim_product p ON f.sk_produit = p.sk_produit GROUP BY 1)
            SELECT segment_prix, nb_commandes, chiffre_affaires,
                   CASE WHEN sum(chiffre_affaires) OVER () <> 0 THEN chiffre_affaires / sum(chiffre_affaires) OVER () END
                   AS revenue_share
            FROM seg ORDER BY 1""",
        "revenue_by_country_month": S + f"""SELECT c.pays, d.annee, d.mois, {m}
            FROM fact f JOIN dim_client c ON f.sk_client = c.sk_client JOIN dim_date d ON f.sk_date = d.sk_date
            GROUP BY 1, 2, 3""",
        "segment_revenue_by_quarter": S + f""", q AS (
            SELECT d.annee, d.trimestre, p.segment_prix, {m}
            FROM fact f JOIN dim_product p ON f.sk_produit = p.sk_produit JOIN dim_date d ON f.sk_date = d.sk_date
            GROUP BY 1, 2, 3)
            SELECT *, CASE WHEN sum(chiffre_affaires) OVER (PARTITION BY annee, trimestre) <> 0
                      THEN chiffre_affaires / sum(chiffre_affaires) OVER (PARTITION BY annee, trimestre) END AS quarter_share
            FROM q""",
        "top_clients_per_country": S + f""", r AS (
            SELECT c.client, c.pays, {m}
            FROM fact f JOIN dim_client c ON f.sk_client = c.sk_client GROUP BY c.client, c.pays)
            SELECT pays, rank_in_country, client, nb_commandes, chiffre_affaires FROM (
              SELECT *, CAST(row_number() OVER (PARTITION BY pays ORDER BY chiffre_affaires DESC NULLS LAST, client)
                             AS INTEGER) AS rank_in_country FROM r)
            WHERE rank_in_country <= 10""",
    }


REPORT_SQL = _report_sql()
TOP_CLIENTS_REVENUE_SQL = REPORT_SQL["top_clients_revenue"]
REVENUE_BY_COUNTRY_SQL = REPORT_SQL["revenue_by_country"]
SALES_BY_DAY_SQL = REPORT_SQL["sales_by_day"]
SALES_BY_ISO_WEEK_SQL = REPORT_SQL["sales_by_iso_week"]
SALES_BY_MONTH_SQL = REPORT_SQL["sales_by_month"]
SALES_BY_QUARTER_SQL = REPORT_SQL["sales_by_quarter"]
SALES_BY_YEAR_SQL = REPORT_SQL["sales_by_year"]
SALES_BY_PRICE_SEGMENT_SQL = REPORT_SQL["sales_by_price_segment"]
REVENUE_BY_COUNTRY_MONTH_SQL = REPORT_SQL["revenue_by_country_month"]
SEGMENT_REVENUE_BY_QUARTER_SQL = REPORT_SQL["segment_revenue_by_quarter"]
TOP_CLIENTS_PER_COUNTRY_SQL = REPORT_SQL["top_clients_per_country"]
