"""How customers come back: the time to their next order, and the months they share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.plans.context import SalesRun
from comptoir.plans.silver import SILVER_SALES_SQL
from comptoir.session import materialize

# 2^16 kept hashes: counts are exact up to that many customers, and off by less than 2 % of
# the two months' customers beyond (four standard errors).
SKETCH_BITS = 16


def waiting_times(orders: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the time to the next order (``client, date_commande``).

    Every order day of a customer starts a wait until their next one. The last wait is still
    going on when the data ends, which says that it is longer, not how long it is; such waits
    count among the waiting and never among the returned."""
    days = orders.filter(F.col("client").isNotNull() & F.col("date_commande").isNotNull()).select("client", "date_commande").distinct()
    last = days.agg(F.max("date_commande")).first()[0]
    following = F.lead("date_commande").over(Window.partitionBy("client").orderBy("date_commande"))
    waits = days.withColumn("next", following).select(
        F.datediff(F.coalesce("next", F.lit(last).cast("date")), "date_commande").alias("days"), F.col("next").isNotNull().alias("ended")
    )
    # one row for each length in days, so the running steps below stay small
    lengths = waits.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.count_if("ended").alias("n_returned"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    ended = lengths.withColumn("n_waiting", F.sum("n").over(longer)).filter(F.col("n_returned") > 0)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    stay = F.collect_list(1 - F.col("n_returned") / F.col("n_waiting")).over(so_far)
    share = F.aggregate(stay, F.lit(1.0), lambda product, x: product * x)
    return ended.select("days", "n_waiting", "n_returned", share.alias("share_waiting"))


def shared_clients(orders: DataFrame) -> DataFrame:
    """For any two months, how many customers bought in both, only in the earlier or only in
    the later one. Each month is summed up by a sketch of its customers' hashes, so pairs of
    months are compared without their orders."""
    known = orders.filter(F.col("client").isNotNull() & F.col("date_commande").isNotNull())
    months = known.groupBy(F.trunc("date_commande", "month").alias("month")).agg(F.theta_sketch_agg(F.xxhash64("client"), F.lit(SKETCH_BITS)).alias("clients"))
    months = materialize(months)  # one row for each calendar month
    a, b = (months.select(F.col("month").alias(f"month_{x}"), F.col("clients").alias(x)) for x in "ab")
    count = lambda sketch: F.theta_sketch_estimate(sketch).cast("long")
    return a.join(b, F.col("month_a") < F.col("month_b")).select(
        "month_a",
        "month_b",
        count(F.theta_intersection("a", "b")).alias("n_both"),
        count(F.theta_difference("a", "b")).alias("n_only_a"),
        count(F.theta_difference("b", "a")).alias("n_only_b"),
    )


def next_order_waiting_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long customers take to order again, also counting those who have not come back."""
    return waiting_times(SalesRun(spark, data_dir).silver)


def clients_shared_between_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated numbers of customers that each two months share or do not share."""
    return shared_clients(SalesRun(spark, data_dir).silver_rows)


NEXT_ORDER_WAITING_TIME_SQL = SILVER_SALES_SQL + """,
days AS (SELECT DISTINCT client, date_commande AS d FROM silver WHERE client IS NOT NULL AND date_commande IS NOT NULL),
waits AS (SELECT d, lead(d) OVER (PARTITION BY client ORDER BY d) AS n, max(d) OVER () AS z FROM days),
lengths AS (SELECT coalesce(n, z) - d AS days, n IS NOT NULL AS ended FROM waits),
counted AS (
  SELECT l.days, (SELECT count(*) FROM lengths x WHERE x.days >= l.days) AS n_waiting, count(*) AS n_returned
  FROM lengths l WHERE ended GROUP BY l.days)
SELECT CAST(days AS INTEGER) AS days, n_waiting, n_returned,
       (SELECT product(1 - y.n_returned / y.n_waiting) FROM counted y WHERE y.days <= c.days) AS share_waiting
FROM counted c"""

# Exact counts, which the estimates stay near.
CLIENTS_SHARED_SQL = SILVER_SALES_SQL + """,
bought AS (SELECT DISTINCT client, CAST(date_trunc('month', date_commande) AS DATE) AS m FROM silver
           WHERE client IS NOT NULL AND date_commande IS NOT NULL),
sizes AS (SELECT m, count(*) AS n FROM bought GROUP BY m),
shared AS (SELECT a.m AS ma, b.m AS mb, count(*) AS n FROM bought a JOIN bought b ON a.client = b.client AND a.m < b.m GROUP BY ALL)
SELECT a.m AS month_a, b.m AS month_b, coalesce(shared.n, 0) AS n_both, a.n - coalesce(shared.n, 0) AS n_only_a,
       b.n - coalesce(shared.n, 0) AS n_only_b
FROM sizes a JOIN sizes b ON a.m < b.m LEFT JOIN shared ON ma = a.m AND mb = b.m"""
