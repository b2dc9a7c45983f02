"""Revenue to expect from each customer over the next 90 days, tested on the latest 90.

The forecast is a customer's order rate so far times the value of an order. Few orders say
little about what the next one is worth, so their mean is drawn towards that of all customers
by credibility weights: the more orders differ within customers, compared with how much
customers differ from each other, the more orders it takes to trust a customer's own mean.
The weights come from sums over customers, so one pass over the orders is enough.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.measures import exact_sum
from comptoir.plans.context import SalesRun
from comptoir.session import materialize

PERIOD_DAYS = 90


def _total(days: Column) -> Column:
    return F.coalesce(exact_sum(F.when(days, F.col("montant_total_eur"))).cast("double"), F.lit(0.0))


def client_totals(orders: DataFrame, test_start: _dt.date) -> DataFrame:
    """Per customer with an order before ``test_start``: number of those orders, their amounts'
    number, sum and sum of squares, and the revenue of the periods before and after that day."""
    day, amount = F.col("date_commande"), F.col("montant_total_eur")
    before = day < F.lit(test_start)
    recent = before & (day >= F.date_sub(F.lit(test_start), PERIOD_DAYS))
    totals = orders.groupBy("client").agg(
        F.count_if(before).alias("n_orders"),
        F.count(F.when(before, amount)).alias("n"),
        _total(before).alias("amount"),
        F.coalesce(F.sum(F.when(before, amount * amount)), F.lit(0.0)).alias("squares"),
        _total(~before).alias("actual_eur"),
        _total(recent).alias("previous_eur"),
    )
    return totals.filter("n_orders > 0")


def order_value_credibility(totals: DataFrame) -> tuple[float, float]:
    """Mean order value of all customers, and how many orders a customer needs for their own
    mean to weigh as much (infinite when customers do not differ)."""
    known = totals.filter("n > 0")
    s = known.agg(
        F.count(F.lit(1)).alias("clients"),
        F.sum("n").alias("n"),
        F.sum("amount").alias("amount"),
        F.sum(F.col("squares") - F.col("amount") * F.col("amount") / F.col("n")).alias("within"),
        F.sum(F.col("amount") * F.col("amount") / F.col("n")).alias("between"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("n_squares"),
    ).first()
    if not s.clients:
        return 0.0, float("inf")
    mean = s.amount / s.n
    within = s.within / (s.n - s.clients) if s.n > s.clients else 0.0
    spread = s.n - s.n_squares / s.n  # zero for a single customer
    between = (s.between - s.n * mean * mean - (s.clients - 1) * within) / spread if spread > 0 else 0.0
    return mean, within / between if between > 0 else float("inf")


def expected_revenue(orders: DataFrame) -> DataFrame:
    """Expected and actual revenue of every customer in the last 90 days of ``orders`` (``client,
    date_commande, montant_total_eur``), learned only from the orders before."""
    orders = orders.filter(F.col("client").isNotNull() & F.col("date_commande").isNotNull())
    first, last = orders.agg(F.min("date_commande"), F.max("date_commande")).first()
    test_start = (last or _dt.date(1970, 1, 1)) - _dt.timedelta(days=PERIOD_DAYS - 1)
    totals = materialize(client_totals(orders, test_start))
    mean, needed = order_value_credibility(totals)
    own = F.when(F.col("n") > 0, F.col("n") / (F.col("n") + F.lit(needed))).otherwise(0.0)
    value = own * F.coalesce(F.try_divide("amount", "n"), F.lit(0.0)) + (1 - own) * F.lit(mean)
    periods = max((test_start - first).days, 1) / PERIOD_DAYS if first else 1.0
    return totals.select("client", F.round(F.col("n_orders") / periods * value, 2).alias("predicted_eur"), "actual_eur", "previous_eur")


def client_revenue_next_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected revenue of each customer over the latest 90 days, beside what they spent then
    and in the 90 days before."""
    orders = SalesRun(spark, data_dir).silver_rows.select("client", "date_commande", "montant_total_eur")
    return expected_revenue(materialize(orders))
