"""Period analytics over the monthly and daily revenue series: running year-to-date
totals, year-over-year growth, weekday profile, anomalous days, a complete calendar,
and how late lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.calendar import iso_weekday, month_start, utc_date
from comptoir.functions.measures import exact_sum, ratio
from comptoir.operators.aggregate import publish_revenue
from comptoir.plans.context import SalesRun
from comptoir.plans.reports import period_totals
from comptoir.plans.star import calendar_parts
from comptoir.plans.totals import day_totals

SECONDS_PER_DAY = 86_400


def running_by_month(monthly: DataFrame) -> DataFrame:
    """Year-to-date revenue and orders per month; the window is per year (12 rows)."""
    w = Window.partitionBy("annee").orderBy("mois").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select(
        "annee",
        "mois",
        "chiffre_affaires",
        F.sum("chiffre_affaires").over(w).alias("ytd_revenue"),
        F.sum("nb_commandes").over(w).cast("bigint").alias("ytd_orders"),
    )


def running_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue with its year-to-date running total."""
    days = day_totals(SalesRun(spark, data_dir).silver_rows)
    monthly = days.groupBy("annee", "mois").agg(
        F.sum("nb_commandes").alias("nb_commandes"), F.sum("chiffre_affaires").alias("chiffre_affaires")
    )
    # running sums stay exact (decimal) and are published as doubles
    return publish_revenue(running_by_month(monthly), ["chiffre_affaires", "ytd_revenue"]).orderBy("annee", "mois")


def growth_yoy(monthly: DataFrame) -> DataFrame:
    """Each month against the same month of the previous year (a keyed self-lookup
    on the monthly series, which has one row per month)."""
    prev = monthly.select(
        (F.col("annee") + 1).alias("annee"), "mois", F.col("chiffre_affaires").alias("prev_year_revenue")
    )
    joined = monthly.join(prev, ["annee", "mois"], "left")
    growth = F.when(
        F.col("prev_year_revenue") != 0, F.col("chiffre_affaires") / F.col("prev_year_revenue") - F.lit(1.0)
    )
    return joined.select("annee", "mois", "chiffre_affaires", "prev_year_revenue", growth.alias("growth"))


def revenue_growth_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue against the same month a year earlier."""
    monthly = period_totals(day_totals(SalesRun(spark, data_dir).silver_rows), "month")
    return growth_yoy(monthly).orderBy("annee", "mois")


def weekday_profile(days: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per ISO weekday, from daily totals."""
    by_day = days.withColumn("iso_weekday", iso_weekday("date_commande"))
    out = by_day.groupBy("iso_weekday").agg(
        F.sum("nb_commandes").cast("bigint").alias("nb_commandes"),
        F.sum("chiffre_affaires").alias("chiffre_affaires"),
        F.sum("n_amounts").alias("_n_amounts"),
    )
    return publish_revenue(out).select(
        "iso_weekday", "nb_commandes", "chiffre_affaires",
        ratio(F.col("chiffre_affaires"), F.col("_n_amounts")).alias("avg_order_value"),
    ).orderBy("iso_weekday")


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order count, revenue and average order value per ISO weekday."""
    return weekday_profile(day_totals(SalesRun(spark, data_dir).silver_rows))


def anomaly_days(daily: DataFrame, z_limit: float = 3.0, lookback_days: int = 28, min_days: int = 7) -> DataFrame:
    """Days whose revenue departs by more than ``z_limit`` sample deviations from the
    mean of the preceding ``lookback_days`` days (a range window over day numbers;
    the window ends the day before)."""
    rows = daily.filter(F.col("chiffre_affaires").isNotNull()).withColumn(
        "_day", F.unix_date("date_commande").cast("long")
    )
    w = Window.orderBy("_day").rangeBetween(-lookback_days, -1)
    stats = rows.select(
        "date_commande",
        "chiffre_affaires",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("chiffre_affaires").over(w).alias("baseline_mean"),
        F.stddev_samp("chiffre_affaires").over(w).alias("baseline_std"),
    ).filter(F.col("_n") >= min_days)
    z = F.when(
        F.col("baseline_std") > 0, (F.col("chiffre_affaires") - F.col("baseline_mean")) / F.col("baseline_std")
    )
    return stats.withColumn("z", z).filter((F.col("baseline_std") > 0) & (F.abs("z") > z_limit)).select(
        "date_commande", "chiffre_affaires", "baseline_mean", "baseline_std", "z"
    )


def sales_anomaly_days(spark: SparkSession, data_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Days whose revenue departs by more than three deviations from the prior four weeks.

    The window is ordered over the daily series, which holds one row per calendar day
    with sales (a few thousand rows for decades of data), not over sales lines."""
    daily = period_totals(day_totals(SalesRun(spark, data_dir).silver_rows), "day")
    return anomaly_days(daily, z_limit).orderBy("date_commande")


def calendar_filled(silver: DataFrame) -> DataFrame:
    """Every day between the first and last order date, with calendar parts, weekday,
    the day's silver row count and a sales flag."""
    dated = silver.filter(F.col("date_commande").isNotNull())
    counts = dated.groupBy("date_commande").agg(F.count(F.lit(1)).alias("n_orders"))
    span = counts.agg(F.min("date_commande").alias("_lo"), F.max("date_commande").alias("_hi"))
    days = span.filter(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 day"))).alias("date_commande")
    )
    filled = days.join(counts, "date_commande", "left").withColumn(
        "n_orders", F.coalesce("n_orders", F.lit(0).cast("bigint"))
    )
    return filled.withColumns(calendar_parts()).select(
        "sk_date", "date_commande", "annee", "trimestre", "mois", "semaine",
        iso_weekday("date_commande").alias("iso_weekday"), "n_orders",
        (F.col("n_orders") > 0).alias("has_sales"),
    )


def calendar_dimension_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete calendar over the sales period, days without sales included."""
    return calendar_filled(SalesRun(spark, data_dir).silver).orderBy("date_commande")


def lateness(silver: DataFrame, listing: DataFrame) -> DataFrame:
    """Silver rows per landing month and lateness band."""
    landed = listing.select(F.col("file_name").alias("_source_file"), utc_date("modified_at").alias("landed_date"))
    rows = silver.select("_source_file", "date_commande").join(landed, "_source_file")
    lag = F.datediff("landed_date", "date_commande")
    band = (
        F.when(F.col("date_commande").isNull(), F.lit("no_date"))
        .when(lag < 0, F.lit("future"))
        .when(lag <= 7, F.lit("0-7"))
        .when(lag <= 30, F.lit("8-30"))
        .when(lag <= 365, F.lit("31-365"))
        .otherwise(F.lit("over_365"))
    )
    tagged = rows.withColumns({"lag_days": lag, "band": band, "landing_month": month_start("landed_date")})
    return tagged.groupBy("landing_month", "band").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("lag_days").cast("int").alias("max_lag_days")
    )


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late sales lines arrive: silver lines per landing month and lateness band."""
    run = SalesRun(spark, data_dir)
    return lateness(run.silver, run.listing).orderBy("landing_month", "band")


# DuckDB statements of the period queries (extend the star-schema CTEs).
def _periods_sql() -> dict[str, str]:
    from comptoir.plans.star import STAR_SCHEMA_SQL as S

    monthly = """, m AS (
          SELECT d.annee, d.mois, count(f.id_commande) AS nb, sum(CAST(f.montant_total_eur AS DECIMAL(38,6))) AS rev
          FROM fact f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1, 2)"""
    return {
        "running_revenue_by_month": S + monthly + """
            SELECT annee, mois, CAST(rev AS DOUBLE) AS chiffre_affaires,
                   CAST(sum(rev) OVER (PARTITION BY annee ORDER BY mois ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS ytd_revenue,
                   CAST(sum(nb) OVER (PARTITION BY annee ORDER BY mois ROWS UNBOUNDED PRECEDING) AS BIGINT) AS ytd_orders
            FROM m""",
        "revenue_growth_yoy": S + monthly + """, md AS (SELECT annee, mois, CAST(rev AS DOUBLE) AS ca FROM m)
            SELECT a.annee, a.mois, a.ca AS chiffre_affaires, b.ca AS prev_year_revenue,
                   CASE WHEN b.ca <> 0 THEN a.ca / b.ca - 1 END AS growth
            FROM md a LEFT JOIN md b ON b.annee = a.annee - 1 AND b.mois = a.mois""",
        "weekday_sales_profile": S + """
            SELECT CAST(isodow(d.date_commande) AS INTEGER) AS iso_weekday, CAST(count(f.id_commande) AS BIGINT) AS nb_commandes,
                   CAST(sum(CAST(f.montant_total_eur AS DECIMAL(38,6))) AS DOUBLE) AS chiffre_affaires,
                   CASE WHEN count(f.montant_total_eur) > 0
                        THEN CAST(sum(CAST(f.montant_total_eur AS DECIMAL(38,6))) AS DOUBLE) / count(f.montant_total_eur) END
                   AS avg_order_value
            FROM fact f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1""",
        "sales_anomaly_days": S + """, dd AS (
              SELECT d.date_commande, CAST(sum(CAST(f.montant_total_eur AS DECIMAL(38,6))) AS DOUBLE) AS ca
              FROM fact f JOIN dim_date d ON f.sk_date = d.sk_date GROUP BY 1),
            x AS (SELECT date_commande, ca, count(*) OVER w AS n, avg(ca) OVER w AS mu, stddev_samp(ca) OVER w AS sd
                  FROM dd WHERE ca IS NOT NULL
                  WINDOW w AS (ORDER BY date_commande RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
            SELECT date_commande, ca AS chiffre_affaires, mu AS baseline_mean, sd AS baseline_std, (ca - mu) / sd AS z
            FROM x WHERE n >= 7 AND sd > 0 AND abs((ca - mu) / sd) > 3""",
        "calendar_dimension_filled": S + """, c AS (
              SELECT date_commande, count(*) AS n FROM silver WHERE date_commande IS NOT NULL GROUP BY 1),
            days AS (SELECT CAST(unnest(generate_series((SELECT min(date_commande) FROM c), (SELECT max(date_commande) FROM c),
                                                        INTERVAL 1 DAY)) AS DATE) AS d)
            SELECT strftime(d, '%Y%m%d') AS sk_date, d AS date_commande, CAST(year(d) AS INTEGER) AS annee,
                   CAST(quarter(d) AS INTEGER) AS trimestre, CAST(month(d) AS INTEGER) AS mois,
                   CAST(weekofyear(d) AS INTEGER) AS semaine, CAST(isodow(d) AS INTEGER) AS iso_weekday,
                   CAST(coalesce(c.n, 0) AS BIGINT) AS n_orders, coalesce(c.n, 0) > 0 AS has_sales
            FROM days LEFT JOIN c ON c.date_commande = days.d""",
        "late_rows_report": S + """, l AS (
              SELECT regexp_extract(path, '[^/]*$', 0) AS f, CAST(timezone('UTC', modified_at) AS DATE) AS landed_date
              FROM landing_files),
            r AS (SELECT s.date_commande, l.landed_date, CAST(l.landed_date - s.date_commande AS INTEGER) AS lag
                  FROM silver s JOIN l ON l.f = s._source_file),
            b AS (SELECT *, CASE WHEN date_commande IS NULL THEN 'no_date' WHEN lag < 0 THEN 'future' WHEN lag <= 7 THEN '0-7'
                                 WHEN lag <= 30 THEN '8-30' WHEN lag <= 365 THEN '31-365' ELSE 'over_365' END AS band FROM r)
            SELECT CAST(date_trunc('month', landed_date) AS DATE) AS landing_month, band, CAST(count(*) AS BIGINT) AS n_rows,
                   CAST(max(lag) AS INTEGER) AS max_lag_days
            FROM b GROUP BY 1, 2""",
    }


PERIODS_SQL = _periods_sql()
RUNNING_REVENUE_BY_MONTH_SQL = PERIODS_SQL["running_revenue_by_month"]
REVENUE_GROWTH_YOY_SQL = PERIODS_SQL["revenue_growth_yoy"]
WEEKDAY_SALES_PROFILE_SQL = PERIODS_SQL["weekday_sales_profile"]
SALES_ANOMALY_DAYS_SQL = PERIODS_SQL["sales_anomaly_days"]
CALENDAR_DIMENSION_FILLED_SQL = PERIODS_SQL["calendar_dimension_filled"]
LATE_ROWS_REPORT_SQL = PERIODS_SQL["late_rows_report"]


def restatement(silver: DataFrame, listing: DataFrame) -> DataFrame:
    """Revenue of each order month as known after each landing month.

    Silver rows are attributed to the landing month of their file; per order month the
    exact revenue is accumulated over landing months (a window per order month, whose
    rows are bounded by the number of landing months), and compared with the final value."""
    landed = listing.select(F.col("file_name").alias("_source_file"), month_start(utc_date("modified_at")).alias("landing_month"))
    rows = silver.filter(F.col("date_commande").isNotNull()).select(
        month_start("date_commande").alias("order_month"), "_source_file", "montant_total_eur"
    ).join(landed, "_source_file")
    per = rows.groupBy("order_month", "landing_month").agg(
        F.count(F.lit(1)).alias("n_lines"), exact_sum("montant_total_eur").alias("_rev")
    )
    upto = Window.partitionBy("order_month").orderBy("landing_month").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("order_month")
    out = per.select(
        "order_month",
        "landing_month",
        "n_lines",
        F.sum("n_lines").over(upto).alias("n_lines_known"),
        F.sum("_rev").over(upto).alias("revenue_known"),
        F.sum("_rev").over(whole).alias("revenue_final"),
    )
    return out.select(
        "order_month", "landing_month", "n_lines", F.col("n_lines_known").cast("bigint").alias("n_lines_known"),
        F.col("revenue_known").cast("double").alias("revenue_known"),
        ratio(F.col("revenue_known"), F.col("revenue_final")).alias("share_of_final"),
    )


def revenue_restatement_by_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each order month's revenue grows as later files land."""
    run = SalesRun(spark, data_dir)
    return restatement(run.silver, run.listing).orderBy("order_month", "landing_month")


def _restatement_sql() -> str:
    from comptoir.plans.star import STAR_SCHEMA_SQL as S

    return S + """, l AS (
          SELECT regexp_extract(path, '[^/]*$', 0) AS f,
                 CAST(date_trunc('month', CAST(timezone('UTC', modified_at) AS DATE)) AS DATE) AS landing_month
          FROM landing_files),
        per AS (SELECT CAST(date_trunc('month', s.date_commande) AS DATE) AS order_month, l.landing_month,
                       count(*) AS n, sum(CAST(s.montant_total_eur AS DECIMAL(38,6))) AS rev
                FROM silver s JOIN l ON l.f = s._source_file WHERE s.date_commande IS NOT NULL GROUP BY 1, 2),
        w AS (SELECT order_month, landing_month, n,
                     sum(n) OVER (PARTITION BY order_month ORDER BY landing_month ROWS UNBOUNDED PRECEDING) AS nk,
                     sum(rev) OVER (PARTITION BY order_month ORDER BY landing_month ROWS UNBOUNDED PRECEDING) AS rk,
                     sum(rev) OVER (PARTITION BY order_month) AS rf FROM per)
        SELECT order_month, landing_month, CAST(n AS BIGINT) AS n_lines, CAST(nk AS BIGINT) AS n_lines_known,
               CAST(rk AS DOUBLE) AS revenue_known, CASE WHEN rf <> 0 THEN CAST(rk AS DOUBLE) / CAST(rf AS DOUBLE) END AS share_of_final
        FROM w"""


REVENUE_RESTATEMENT_BY_LANDING_SQL = _restatement_sql()
