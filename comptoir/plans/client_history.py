"""Customer dimension with history: one version for each period in which a customer's
country stayed the same."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.plans.context import SalesRun
from comptoir.plans.incremental import DEFAULT_CUTOFF
from comptoir.plans.orders import OrderBook, OrderChanges, silver_order
from comptoir.session import materialize
from comptoir.sources.catalog import Layers, fresh_layers, read_table, sink_overwrite

VERSION_COLUMNS = ("client", "pays", "valid_from", "valid_to", "is_current")


def client_versions(orders: DataFrame) -> DataFrame:
    """All versions of the customers in ``orders`` (``client, date_commande, pays``).

    The greatest country of a day counts; days without one are passed over, and a version
    lasts until the day on which another country begins. A customer without any such day has
    one open version with the greatest country of all orders. NULL is a customer too."""
    dated = F.col("date_commande").isNotNull() & F.col("pays").isNotNull()
    days = orders.filter(dated).groupBy("client", "date_commande").agg(F.max("pays").alias("pays"))
    in_order = Window.partitionBy("client").orderBy("date_commande")
    starts = days.withColumn("_before", F.lag("pays").over(in_order)).filter(~F.col("pays").eqNullSafe(F.col("_before")))
    valid_to = F.lead("date_commande").over(in_order)
    versions = starts.select("client", "pays", F.col("date_commande").alias("valid_from"), valid_to.alias("valid_to"))
    undated = orders.groupBy("client").agg(F.max("pays").alias("pays"), F.count_if(dated).alias("_days")).filter("_days = 0")
    open_ = undated.select("client", "pays", *[F.lit(None).cast("date").alias(c) for c in ("valid_from", "valid_to")])
    return versions.unionByName(open_).withColumn("is_current", F.col("valid_to").isNull())


class ClientHistory:
    """The versions in a table of the gold layer. Changes of an order book renew those of the
    customers they touch; taking them again changes nothing."""

    def __init__(self, spark: SparkSession, layers: Layers) -> None:
        self.spark, self.layers, self.table = spark, layers, layers.table("gold", "dim_client_versions")

    def versions(self) -> DataFrame:
        return read_table(self.spark, self.table, list(VERSION_COLUMNS))

    def follow(self, changes: OrderChanges) -> dict[str, int]:
        if not self.spark.catalog.tableExists(self.table):  # every customer is new
            return {self.table: sink_overwrite(client_versions(changes.orders), self.table, self.layers.fmt)}
        clients = materialize(changes.new.select("client").union(changes.old.select("client")).distinct().withColumnRenamed("client", "_client"))
        rows = changes.orders.select("client", "date_commande", "pays")
        fresh = client_versions(rows.join(clients, rows["client"].eqNullSafe(clients["_client"]), "left_semi"))
        held = self.versions()
        others = held.join(clients, held["client"].eqNullSafe(clients["_client"]), "left_anti")
        return {self.table: sink_overwrite(others.unionByName(fresh), self.table, self.layers.fmt)}


def dim_client_scd2(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[_dt.datetime] = (DEFAULT_CUTOFF,),
    *,
    layers: Layers | None = None,
) -> DataFrame:
    """Take in the landed files in several loads, those before each of ``cutoffs`` first and
    the rest last, and return the customers' versions. Name the ``layers`` of an earlier run
    to go on from it."""
    layers = layers or fresh_layers("versions")
    run = SalesRun(spark, data_dir, layers=layers)
    book, history = OrderBook(spark, layers, silver_order), ClientHistory(spark, layers)
    for until in (*cutoffs, None):
        book.load(run.feed, run.listing, history.follow, until, run.at)
    return history.versions()


def _versions_sql() -> str:
    from comptoir.plans.silver import SILVER_SALES_SQL

    return SILVER_SALES_SQL + """,
        days AS (SELECT client, date_commande AS d, max(pays) AS pays FROM silver
                 WHERE date_commande IS NOT NULL AND pays IS NOT NULL GROUP BY ALL),
        marked AS (SELECT *, lag(pays) OVER (PARTITION BY client ORDER BY d) AS earlier FROM days),
        starts AS (SELECT client, pays, d AS valid_from, lead(d) OVER (PARTITION BY client ORDER BY d) AS valid_to
                   FROM marked WHERE pays IS DISTINCT FROM earlier)
        SELECT *, valid_to IS NULL AS is_current FROM starts
        UNION ALL
        SELECT client, max(pays), NULL, NULL, true FROM silver GROUP BY client
        HAVING count(*) FILTER (date_commande IS NOT NULL AND pays IS NOT NULL) = 0"""


DIM_CLIENT_SCD2_SQL = _versions_sql()
