"""Customer analytics: order history, acquisition, cohort retention, RFM scores,
revenue concentration, country conflicts, split names and probable duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.calendar import month_start
from comptoir.functions.measures import exact_sum
from comptoir.functions.text import name_key
from comptoir.operators.aggregate import publish_revenue
from comptoir.operators.graph import connected_components
from comptoir.operators.keys import ordered_positions
from comptoir.plans.context import SalesRun
from comptoir.plans.reports import revenue_desc
from comptoir.plans.totals import name_totals
from comptoir.session import materialize

# Names shorter than this are only linked when their keys are equal.
FUZZY_MIN_KEY_LENGTH = 8


def first_last_orders(silver: DataFrame) -> DataFrame:
    """Per non-NULL customer: first and last order date, rows, distinct active days and
    exact revenue (decimal)."""
    return silver.filter(F.col("client").isNotNull()).groupBy("client").agg(
        F.min("date_commande").alias("first_order"),
        F.max("date_commande").alias("last_order"),
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("date_commande").alias("active_days"),
        exact_sum("montant_total_eur").alias("revenue"),
    )


def client_first_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last order date, order count, active days and revenue."""
    return publish_revenue(first_last_orders(SalesRun(spark, data_dir).silver_rows), ["revenue"])


def new_clients(silver: DataFrame) -> DataFrame:
    """Customers per month of first order and their spend in that month. Rows are
    first summed per (customer, month), so the join to each customer's first month
    works on a per-month table, not on the sales lines."""
    dated = silver.filter(F.col("client").isNotNull() & F.col("date_commande").isNotNull())
    monthly = dated.groupBy("client", month_start("date_commande").alias("month")).agg(
        exact_sum("montant_total_eur").alias("spend")
    )
    first = monthly.groupBy("client").agg(F.min("month").alias("month"))
    in_first = monthly.join(first, ["client", "month"], "inner")
    out = in_first.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_new_clients"), F.sum("spend").alias("first_month_revenue")
    )
    return publish_revenue(out, ["first_month_revenue"]).select(
        F.year("month").alias("annee"), F.month("month").alias("mois"), "n_new_clients", "first_month_revenue"
    )


def new_clients_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers placing their first order in each month, and their spend that month."""
    return new_clients(SalesRun(spark, data_dir).silver).orderBy("annee", "mois")


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Share of each first-order cohort active n calendar months later."""
    active = (
        silver.filter(F.col("client").isNotNull() & F.col("date_commande").isNotNull())
        .select("client", month_start("date_commande").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("client").agg(F.min("month").alias("cohort_month"))
    tagged = active.join(cohorts, "client").withColumn(
        "months_since", F.months_between("month", "cohort_month").cast("int")
    )
    counts = tagged.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("n_active"))
    sizes = counts.filter(F.col("months_since") == 0).select("cohort_month", F.col("n_active").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "n_active",
        (F.col("n_active") / F.col("cohort_size")).alias("retention"),
    )


def client_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohort retention by months since first order."""
    return cohort_retention(SalesRun(spark, data_dir).silver).orderBy("cohort_month", "months_since")


def _quintile(position: str, n: int) -> F.Column:
    return (F.lit(5) - F.floor(F.lit(5) * (F.col(position) - F.lit(1)) / F.lit(n))).cast("int")


def recency_frequency_value(history: DataFrame, ref_date) -> DataFrame:
    """Days from the last order to ``ref_date``, order count and revenue of every customer
    with a dated order."""
    return history.filter(F.col("last_order").isNotNull()).select(
        "client",
        F.datediff(F.lit(ref_date), "last_order").cast("int").alias("recency_days"),
        F.col("n_orders").alias("frequency"),
        F.col("revenue").cast("double").alias("monetary"),
    )


def dated_history(run: SalesRun) -> tuple:
    """The order history of all customers and the day after the greatest order date. Both
    read the few silver columns they need from one copy."""
    orders = materialize(run.silver_rows.select("client", "date_commande", "montant_total_eur"))
    return first_last_orders(orders), orders.agg(F.date_add(F.max("date_commande"), 1)).first()[0]


def rfm_scores(history: DataFrame, ref_date) -> DataFrame:
    """Recency, frequency and monetary value with 1-5 quintile scores (5 is best).
    Positions come from distributed global orderings, not one-task windows."""
    base = materialize(recency_frequency_value(history, ref_date))
    n = base.count()
    if n == 0:
        return base.withColumns({"r_score": F.lit(None).cast("int"), "f_score": F.lit(None).cast("int"), "m_score": F.lit(None).cast("int")})
    client = F.col("client").asc()
    r = ordered_positions(base, [F.col("recency_days").asc(), client], "_p").withColumn("r_score", _quintile("_p", n)).drop("_p")
    f = ordered_positions(r, [F.col("frequency").desc(), client], "_p").withColumn("f_score", _quintile("_p", n)).drop("_p")
    m = ordered_positions(f, [F.col("monetary").desc_nulls_last(), client], "_p").withColumn("m_score", _quintile("_p", n)).drop("_p")
    return m.select("client", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def client_rfm_scores(spark: SparkSession, data_dir: str, ref_date=None) -> DataFrame:
    """Recency, frequency and monetary value per customer, scored 1 to 5 by quintile.
    ``ref_date`` defaults to the day after the greatest silver order date."""
    history, day_after = dated_history(SalesRun(spark, data_dir))
    return rfm_scores(history, day_after if ref_date is None else ref_date)


def pareto(per_client: DataFrame) -> DataFrame:
    """Rank, share and cumulative share of total revenue per customer; ``top_80``
    marks customers reached before 80 % of revenue is accumulated."""
    ranked = ordered_positions(per_client, revenue_desc("client"), "revenue_rank", running=["chiffre_affaires"])
    ranked = ranked.withColumn("revenue_rank", F.col("revenue_rank").cast("int"))
    # the ranked rows are read back from their cut, so the total costs one small scan
    total = ranked.agg(F.sum("chiffre_affaires")).first()[0]
    T = F.lit(total).cast("decimal(38,6)") if total is not None else F.lit(None).cast("decimal(38,6)")
    valid_total = T.isNotNull() & (T != 0)
    rev = F.col("chiffre_affaires")
    share = F.when(valid_total & rev.isNotNull(), rev.cast("double") / T.cast("double"))
    cum = F.when(valid_total & rev.isNotNull(), F.col("chiffre_affaires_running").cast("double") / T.cast("double"))
    before = F.coalesce(F.col("chiffre_affaires_running"), F.lit(0)) - F.coalesce(rev, F.lit(0))
    top = F.when(valid_total, (before.cast("double") / T.cast("double")) < F.lit(0.8)).otherwise(F.lit(False))
    return ranked.select(
        "client", "revenue_rank", rev.cast("double").alias("chiffre_affaires"),
        share.alias("share"), cum.alias("cumulative_share"), top.alias("top_80"),
    )


def client_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue concentration across customers."""
    return pareto(name_totals(SalesRun(spark, data_dir).silver_rows, "client", "pays")).orderBy("revenue_rank")


def multi_country(silver: DataFrame) -> DataFrame:
    """Customers seen under two or more countries. Rows are first counted per
    (customer, country); the country list of a customer is bounded by the countries."""
    pairs = silver.filter(F.col("client").isNotNull() & F.col("pays").isNotNull()).groupBy("client", "pays").agg(
        F.count(F.lit(1)).alias("_n")
    )
    per_client = pairs.groupBy("client").agg(
        F.array_sort(F.collect_list("pays")).alias("countries"),
        F.max("pays").alias("kept_country"),
        F.sum("_n").alias("_total"),
        F.max_by("_n", "pays").alias("_kept_n"),
    )
    return per_client.filter(F.size("countries") >= 2).select(
        "client",
        F.size("countries").alias("n_countries"),
        "countries",
        "kept_country",
        (F.col("_total") - F.col("_kept_n")).cast("bigint").alias("n_rows_other"),
    )


def client_multi_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers recorded under more than one country, with the country kept."""
    return multi_country(SalesRun(spark, data_dir).silver).orderBy("client")


def name_variants(silver: DataFrame) -> DataFrame:
    """Names that share a normalised key (case and white space ignored)."""
    names = silver.filter(F.col("client").isNotNull()).groupBy("client").agg(F.count(F.lit(1)).alias("_n"))
    keyed = names.withColumn("name_key", name_key("client"))
    grouped = keyed.groupBy("name_key").agg(
        F.array_sort(F.collect_list("client")).alias("variants"), F.sum("_n").cast("bigint").alias("n_rows")
    )
    return grouped.filter(F.size("variants") >= 2).select(
        "name_key", F.size("variants").alias("n_variants"), "variants", "n_rows"
    )


def client_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer names equal once case and white space are ignored."""
    return name_variants(SalesRun(spark, data_dir).silver).orderBy("name_key")


def one_edit_links(keys: DataFrame, min_length: int = FUZZY_MIN_KEY_LENGTH) -> DataFrame:
    """Pairs of distinct keys (both at least ``min_length`` characters) at edit
    distance one, found through shared one-deletion variants instead of comparing
    all pairs:

    * a replacement at position i: both keys minus their character i are equal. All
      keys sharing (variant, i) differ only there, so each is linked to the least
      one of the group, which keeps the links linear in the number of variants;
    * an insertion or deletion: the shorter key equals the longer minus one character.
    """
    long_keys = keys.filter(F.length("k") >= min_length)
    positions = F.sequence(F.lit(1), F.length("k"))
    variants = long_keys.select(
        "k", F.explode(positions).alias("i")
    ).withColumn("v", F.concat(F.substring("k", 1, F.col("i") - 1), F.expr("substring(k, i + 1)")))
    least = variants.groupBy("v", "i").agg(F.min("k").alias("dst"))
    replace_links = variants.join(least, ["v", "i"]).select(F.col("k").alias("src"), "dst").filter(
        F.col("src") != F.col("dst")
    )
    shorter = long_keys.select(F.col("k").alias("v"))
    indel_links = variants.filter(F.length("v") >= min_length).join(shorter, "v").select(
        F.col("k").alias("src"), F.col("v").alias("dst")
    )
    return replace_links.unionByName(indel_links).distinct()


def entity_resolution(silver: DataFrame) -> DataFrame:
    """Clusters of customer names linked by equal keys or one edit between keys of
    eight or more characters, taken transitively."""
    names = silver.filter(F.col("client").isNotNull()).select("client").distinct().withColumn("k", name_key("client"))
    keys = names.select("k").distinct()
    links = one_edit_links(keys)
    comp = connected_components(keys.select(F.col("k").alias("id")), links)
    named = names.join(comp.withColumnRenamed("id", "k"), "k")
    clusters = named.groupBy("component").agg(
        F.min("client").alias("cluster_id"), F.count(F.lit(1)).alias("cluster_size")
    )
    return named.join(clusters, "component").select("client", "cluster_id", "cluster_size")


def client_entity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probable duplicate customers, linked transitively through near-identical names."""
    return entity_resolution(SalesRun(spark, data_dir).silver)


# DuckDB statements of the customer queries (extend the star-schema CTEs).
def _clients_sql() -> dict[str, str]:
    from comptoir.plans.star import STAR_SCHEMA_SQL as S

    money = "sum(CAST(montant_total_eur AS DECIMAL(38,6)))"
    first_last = f"""SELECT client, min(date_commande) AS first_order, max(date_commande) AS last_order,
        CAST(count(*) AS BIGINT) AS n_orders, CAST(count(DISTINCT date_commande) AS BIGINT) AS active_days,
        {money} AS revenue FROM silver WHERE client IS NOT NULL GROUP BY client"""
    score = "CAST(5 - floor(5 * (row_number() OVER (ORDER BY {o}) - 1) / count(*) OVER ()) AS INTEGER)"
    return {
        "client_first_last_order": S + f", h AS ({first_last}) SELECT client, first_order, last_order, n_orders, active_days, CAST(revenue AS DOUBLE) AS revenue FROM h",
        "new_clients_by_month": S + f""", h AS ({first_last}),
            nm AS (SELECT CAST(year(first_order) AS INTEGER) AS annee, CAST(month(first_order) AS INTEGER) AS mois,
                          count(*) AS n FROM h WHERE first_order IS NOT NULL GROUP BY 1, 2),
            sp AS (SELECT CAST(year(h.first_order) AS INTEGER) AS annee, CAST(month(h.first_order) AS INTEGER) AS mois,
                          sum(CAST(s.montant_total_eur AS DECIMAL(38,6))) AS r
                   FROM h JOIN silver s ON s.client = h.client AND year(s.date_commande) = year(h.first_order)
                        AND month(s.date_commande) = month(h.first_order) GROUP BY 1, 2)
            SELECT nm.annee, nm.mois, CAST(nm.n AS BIGINT) AS n_new_clients, CAST(sp.r AS DOUBLE) AS first_month_revenue
            FROM nm LEFT JOIN sp ON nm.annee = sp.annee AND nm.mois = sp.mois""",
        "client_cohort_retention": S + """, act AS (
              SELECT DISTINCT client, CAST(date_trunc('month', date_commande) AS DATE) AS m
              FROM silver WHERE client IS NOT NULL AND date_commande IS NOT NULL),
            co AS (SELECT client, min(m) AS cm FROM act GROUP BY 1),
            t AS (SELECT co.cm AS cohort_month,
                         CAST((year(a.m) * 12 + month(a.m)) - (year(co.cm) * 12 + month(co.cm)) AS INTEGER) AS months_since,
                         count(*) AS n FROM act a JOIN co ON a.client = co.client GROUP BY 1, 2),
            sz AS (SELECT cohort_month, n AS size FROM t WHERE months_since = 0)
            SELECT t.cohort_month, t.months_since, CAST(sz.size AS BIGINT) AS cohort_size, CAST(t.n AS BIGINT) AS n_active,
                   t.n / sz.size AS retention
            FROM t JOIN sz ON t.cohort_month = sz.cohort_month""",
        "client_rfm_scores": S + f""", h AS ({first_last}),
            base AS (SELECT client, CAST((SELECT max(date_commande) + 1 FROM silver) - last_order AS INTEGER) AS recency_days,
                            n_orders AS frequency, CAST(revenue AS DOUBLE) AS monetary FROM h WHERE last_order IS NOT NULL)
            SELECT client, recency_days, frequency, monetary,
                   {score.format(o="recency_days ASC, client")} AS r_score,
                   {score.format(o="frequency DESC, client")} AS f_score,
                   {score.format(o="monetary DESC NULLS LAST, client")} AS m_score
            FROM base""",
        "client_revenue_pareto": S + """, r AS (
              SELECT c.client, sum(CAST(f.montant_total_eur AS DECIMAL(38,6))) AS rev
              FROM fact f JOIN dim_client c ON f.sk_client = c.sk_client GROUP BY c.client),
            k AS (SELECT client, rev,
                         CAST(row_number() OVER (ORDER BY rev DESC NULLS LAST, client) AS INTEGER) AS revenue_rank,
                         sum(rev) OVER (ORDER BY rev DESC NULLS LAST, client ROWS UNBOUNDED PRECEDING) AS run,
                         sum(rev) OVER () AS tot FROM r)
            SELECT client, revenue_rank, CAST(rev AS DOUBLE) AS chiffre_affaires,
                   CASE WHEN tot <> 0 AND rev IS NOT NULL THEN CAST(rev AS DOUBLE) / CAST(tot AS DOUBLE) END AS share,
                   CASE WHEN tot <> 0 AND rev IS NOT NULL THEN CAST(run AS DOUBLE) / CAST(tot AS DOUBLE) END AS cumulative_share,
                   CASE WHEN tot IS NOT NULL AND tot <> 0
                        THEN CAST(coalesce(run, 0) - coalesce(rev, 0) AS DOUBLE) / CAST(tot AS DOUBLE) < 0.8 ELSE false END AS top_80
            FROM k""",
        "client_multi_country": S + """, pc AS (
              SELECT client, pays, count(*) AS n FROM silver WHERE client IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2),
            g AS (SELECT client, list_sort(list(pays)) AS countries, max(pays) AS kept, sum(n) AS tot FROM pc GROUP BY 1)
            SELECT g.client, CAST(len(g.countries) AS INTEGER) AS n_countries, g.countries, g.kept AS kept_country,
                   CAST(g.tot - pc.n AS BIGINT) AS n_rows_other
            FROM g JOIN pc ON g.client = pc.client AND g.kept = pc.pays WHERE len(g.countries) >= 2""",
        "client_name_variants": S + r""", nm AS (SELECT client, count(*) AS n FROM silver WHERE client IS NOT NULL GROUP BY 1),
            k AS (SELECT lower(trim(regexp_replace(client, '[\s\x{0B}\pZ\x{85}]+', ' ', 'g'), ' ')) AS name_key, client, n FROM nm)
            SELECT name_key, CAST(count(*) AS INTEGER) AS n_variants, list_sort(list(client)) AS variants,
                   CAST(sum(n) AS BIGINT) AS n_rows
            FROM k GROUP BY 1 HAVING count(*) >= 2""",
    }


CLIENTS_SQL = _clients_sql()
CLIENT_FIRST_LAST_ORDER_SQL = CLIENTS_SQL["client_first_last_order"]
NEW_CLIENTS_BY_MONTH_SQL = CLIENTS_SQL["new_clients_by_month"]
CLIENT_COHORT_RETENTION_SQL = CLIENTS_SQL["client_cohort_retention"]
CLIENT_RFM_SCORES_SQL = CLIENTS_SQL["client_rfm_scores"]
CLIENT_REVENUE_PARETO_SQL = CLIENTS_SQL["client_revenue_pareto"]
CLIENT_MULTI_COUNTRY_SQL = CLIENTS_SQL["client_multi_country"]
CLIENT_NAME_VARIANTS_SQL = CLIENTS_SQL["client_name_variants"]


# Days without an order after which a customer counts as churned.
CHURN_DAYS = 90


def _month_end_events(spans: DataFrame, start, end, kind: str) -> DataFrame:
    """+1 on the first month end on or after ``start``, -1 on the first month end after
    ``end`` (none when ``end`` is NULL, an open interval); empty intervals are dropped."""
    on, off = F.last_day(start), F.when(end.isNotNull(), F.last_day(F.date_add(end, 1)))
    rows = spans.select(on.alias("_on"), off.alias("_off"), end.alias("_end")).filter(
        F.col("_end").isNull() | (F.col("_on") <= F.col("_end"))
    )
    pairs = F.array(
        F.struct(F.col("_on").alias("month_end"), F.lit(1).alias("d")),
        F.struct(F.col("_off").alias("month_end"), F.lit(-1).alias("d")),
    )
    return rows.select(F.inline(pairs)).filter(F.col("month_end").isNotNull()).withColumn("kind", F.lit(kind))


def churn_monthly(silver: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Per month end between the first and last order month: customers active (last
    order at most ``churn_days`` days before the month end) and churned (older).

    Between two consecutive order days of a customer (distinct days, so the window per
    customer is bounded by the calendar) the customer is active, then churned; each such
    interval becomes +1 / -1 events on month ends, summed with a running total over the
    months, a series bounded by the calendar. No customer-by-month grid is built."""
    days = silver.filter(F.col("client").isNotNull() & F.col("date_commande").isNotNull()).select(
        "client", "date_commande"
    ).distinct()
    nxt = F.lead("date_commande").over(Window.partitionBy("client").orderBy("date_commande"))
    spans = days.withColumn("_next", nxt)
    o, n = F.col("date_commande"), F.col("_next")
    active_end = F.when(n.isNull(), F.date_add(o, churn_days)).otherwise(
        F.least(F.date_add(o, churn_days), F.date_sub(n, 1))
    )
    churned_end = F.when(n.isNotNull(), F.date_sub(n, 1))
    events = _month_end_events(spans, o, active_end, "active").unionByName(
        _month_end_events(spans, F.date_add(o, churn_days + 1), churned_end, "churned")
    )
    per = events.groupBy("month_end").agg(
        F.sum(F.when(F.col("kind") == "active", F.col("d")).otherwise(0)).alias("_a"),
        F.sum(F.when(F.col("kind") == "churned", F.col("d")).otherwise(0)).alias("_c"),
    )
    span = days.agg(F.min("date_commande").alias("lo"), F.max("date_commande").alias("hi"))
    months = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("interval 1 month"))).alias("m")
    ).select(F.last_day("m").alias("month_end"))
    running = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    counts = months.join(per, "month_end", "full_outer").select(
        "month_end",
        F.sum(F.coalesce("_a", F.lit(0))).over(running).cast("bigint").alias("n_active"),
        F.sum(F.coalesce("_c", F.lit(0))).over(running).cast("bigint").alias("n_churned"),
    )
    in_range = counts.join(months, "month_end", "left_semi")
    total = F.col("n_active") + F.col("n_churned")
    return in_range.withColumn("churn_rate", F.when(total > 0, F.col("n_churned") / total))


def client_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and churned customers at every month end (90 days without an order)."""
    return churn_monthly(SalesRun(spark, data_dir).silver).orderBy("month_end")


def _churn_sql() -> str:
    from comptoir.plans.star import STAR_SCHEMA_SQL as S

    return S + f""", d AS (SELECT DISTINCT client, date_commande FROM silver WHERE client IS NOT NULL AND date_commande IS NOT NULL),
        me AS (SELECT CAST(last_day(CAST(unnest(generate_series(date_trunc('month', (SELECT min(date_commande) FROM d)),
                                                                date_trunc('month', (SELECT max(date_commande) FROM d)),
                                                                INTERVAL 1 MONTH)) AS DATE)) AS DATE) AS month_end),
        lastorder AS (SELECT me.month_end, d.client, max(d.date_commande) AS lo
                      FROM me JOIN d ON d.date_commande <= me.month_end GROUP BY 1, 2)
        SELECT month_end,
               CAST(count_if(month_end - lo <= {CHURN_DAYS}) AS BIGINT) AS n_active,
               CAST(count_if(month_end - lo > {CHURN_DAYS}) AS BIGINT) AS n_churned,
               count_if(month_end - lo > {CHURN_DAYS}) / count(*) AS churn_rate
        FROM lastorder GROUP BY 1"""


CLIENT_CHURN_MONTHLY_SQL = _churn_sql()


def country_history(silver: DataFrame, dim_client: DataFrame) -> DataFrame:
    """Every (customer, country) seen in silver with its first and last order date and
    line count; ``is_latest`` marks the country of the customer's latest dated order
    (ties by the greatest country), next to the country the dimension keeps. Rows are
    counted per (customer, country) first, so a customer's history is one row per
    country it was seen under."""
    pairs = silver.filter(F.col("client").isNotNull() & F.col("pays").isNotNull()).groupBy("client", "pays").agg(
        F.min("date_commande").alias("first_seen"),
        F.max("date_commande").alias("last_seen"),
        F.count(F.lit(1)).alias("n_lines"),
    )
    w = Window.partitionBy("client").orderBy(F.col("last_seen").desc_nulls_last(), F.col("pays").desc())
    ranked = pairs.withColumn("is_latest", F.row_number().over(w) == 1)
    keyed = ranked.join(dim_client.select("sk_client", "client", F.col("pays").alias("kept_country")), "client")
    return keyed.select("sk_client", "client", "pays", "first_seen", "last_seen", "n_lines", "is_latest", "kept_country")


def dim_client_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The countries each customer was recorded under over time, keyed like the dimension."""
    run = SalesRun(spark, data_dir)
    return country_history(run.silver, run.dim_client).orderBy("sk_client", "first_seen", "pays")


def _history_sql() -> str:
    from comptoir.plans.star import STAR_SCHEMA_SQL as S

    return S + """, p AS (
          SELECT client, pays, min(date_commande) AS first_seen, max(date_commande) AS last_seen, count(*) AS n
          FROM silver WHERE client IS NOT NULL AND pays IS NOT NULL GROUP BY 1, 2),
        r AS (SELECT *, row_number() OVER (PARTITION BY client ORDER BY last_seen DESC NULLS LAST, pays DESC) = 1 AS is_latest FROM p)
        SELECT c.sk_client, r.client, r.pays, r.first_seen, r.last_seen, CAST(r.n AS BIGINT) AS n_lines, r.is_latest,
               c.pays AS kept_country
        FROM r JOIN dim_client c ON c.client = r.client"""


DIM_CLIENT_COUNTRY_HISTORY_SQL = _history_sql()
