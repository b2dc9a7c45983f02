"""Unit prices of each landed file against those of all earlier files.

A faulty delivery, with prices in cents or in another currency, shows in the distribution of
its prices long before anybody looks at a report. Each file's prices are kept as a sketch
that can be merged, so a new file is compared with all earlier ones without reading them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.text import parse_amount
from comptoir.plans.context import SalesRun
from comptoir.sources.catalog import Layers, create_layers, fresh_layers, sink_append

SKETCH_SIZE = 2000  # ranks are off by less than 0.002
POINTS = 250  # quantiles that stand for a distribution: shares are off by at most half of one
# Chance alone exceeds this many standard units about once in 1,000 files.
ALARM = 1.95


def price_summaries(lines: DataFrame) -> DataFrame:
    """``source_file, n_prices, prices``: how many positive unit prices each file holds, and
    their sketch."""
    price = parse_amount("prix_unitaire_eur")
    return (
        lines.select("source_file", price.alias("price"))
        .filter(F.col("price") > 0)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_prices"), F.kll_sketch_agg_double("price", F.lit(SKETCH_SIZE)).alias("prices"))
    )


def _quantiles(sketch: Column) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.array(*[F.lit((i + 0.5) / POINTS) for i in range(POINTS)]))


def _greatest_gap(a: Column, b: Column) -> Column:
    """The greatest difference, at any price, between the shares of two lists of quantiles that
    are at or below it. It can only change at one of the quantiles."""
    below = lambda quantiles, price: F.size(F.filter(quantiles, lambda q: q <= price))
    return F.array_max(F.transform(F.array_union(a, b), lambda price: F.abs(below(a, price) - below(b, price)))) / POINTS


def price_drift(summaries: DataFrame) -> DataFrame:
    """Compare each file with all that landed before it. ``summaries`` are those of
    ``price_summaries`` with ``modified_at``; there is one row per file."""
    earlier = Window.orderBy("modified_at", "source_file").rowsBetween(Window.unboundedPreceding, -1)
    merged = summaries.select(
        "source_file",
        "n_prices",
        F.coalesce(F.sum("n_prices").over(earlier), F.lit(0)).alias("n_before"),
        _quantiles(F.col("prices")).alias("own"),
        F.kll_merge_agg_double("prices", F.lit(SKETCH_SIZE)).over(earlier).alias("before"),
    ).repartition("source_file")
    both = merged.withColumn("before", F.when(F.col("n_before") > 0, _quantiles(F.col("before"))))
    found = both.select("source_file", "n_prices", "n_before", _greatest_gap(F.col("own"), F.col("before")).alias("distance"))
    chance = ALARM * F.sqrt((F.col("n_prices") + F.col("n_before")) / (F.col("n_prices") * F.col("n_before").cast("double")))
    drifted = F.when(F.col("n_before") > 0, F.col("distance") > chance).otherwise(False)
    return found.withColumn("drifted", drifted)


class PriceWatch:
    """The summaries of all files seen so far, in a table of the silver layer."""

    def __init__(self, spark: SparkSession, layers: Layers) -> None:
        self.spark, self.layers, self.table = spark, layers, layers.table("silver", "prix_par_fichier")
        create_layers(spark, layers)

    def add(self, lines: DataFrame, listing: DataFrame) -> int:
        """Summarise the files that are not in the table yet; return how many there were."""
        files = listing.select(F.col("file_name").alias("source_file"), "modified_at").distinct()
        if self.spark.catalog.tableExists(self.table):
            files = files.join(self.spark.table(self.table), "source_file", "left_anti")
        new = lines.join(files.select("source_file"), "source_file", "left_semi")
        return sink_append(price_summaries(new).join(files, "source_file"), self.table, self.layers.fmt)

    def report(self) -> DataFrame:
        """One row per file with prices (see ``price_drift``)."""
        return price_drift(self.spark.table(self.table))


def price_drift_by_file(spark: SparkSession, data_dir: str, *, layers: Layers | None = None) -> DataFrame:
    """Flag the landed files whose unit prices differ from those of all earlier files. Name the
    ``layers`` of an earlier run to read only the files that are new since."""
    run, watch = SalesRun(spark, data_dir), PriceWatch(spark, layers or fresh_layers("prix"))
    watch.add(run.feed, run.listing)
    return watch.report()


# Exact distances, which the reported ones stay near; "drifted" then follows from the distance.
PRICE_DISTANCE_SQL = r"""
WITH files AS (SELECT regexp_extract(path, '[^/]*$', 0) AS source_file, modified_at FROM landing_files),
numbered AS (SELECT source_file, row_number() OVER (ORDER BY modified_at, source_file) AS k FROM files),
prices AS (
  SELECT k, source_file, CAST(trim(prix_unitaire_eur, ' ') AS DOUBLE) AS p FROM sales_feed JOIN numbered USING (source_file)
  WHERE regexp_full_match(prix_unitaire_eur, ' *[+-]?[0-9]+(\.[0-9]+)? *') AND CAST(trim(prix_unitaire_eur, ' ') AS DOUBLE) > 0),
own AS (SELECT k, source_file, count(*) AS n_prices FROM prices GROUP BY ALL),
sized AS (SELECT o.*, (SELECT count(*) FROM prices x WHERE x.k < o.k) AS n_before FROM own o),
steps AS (SELECT DISTINCT o.k, x.p, count(*) FILTER (x.k = o.k) OVER w / n_prices AS a, count(*) FILTER (x.k < o.k) OVER w / n_before AS b
          FROM sized o JOIN prices x ON x.k <= o.k WHERE n_before > 0
          WINDOW w AS (PARTITION BY o.k ORDER BY x.p RANGE UNBOUNDED PRECEDING))
SELECT source_file, n_prices, CAST(n_before AS BIGINT) AS n_before, max(abs(a - b)) AS distance
FROM sized LEFT JOIN steps USING (k) GROUP BY ALL"""
