"""Behaviour segments of customers: k-means on standardised recency, frequency and
monetary value (log-scaled, since order counts and revenue are long-tailed).

Spark ML's k-means runs distributed: each iteration assigns points to centres inside
the tasks and only the k centre sums travel. One row per customer goes in, so the
job grows with customers, not sales lines."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.plans.clients import dated_history, recency_frequency_value
from comptoir.plans.context import SalesRun
from comptoir.session import materialize

N_SEGMENTS = 4
SEED = 7


def cluster_customers(rfm: DataFrame, k: int = N_SEGMENTS, seed: int = SEED) -> DataFrame:
    """K-means segments of customers, numbered 1..k by decreasing mean monetary value."""
    feats = rfm.select(
        "client",
        "recency_days",
        "frequency",
        "monetary",
        F.log1p(F.greatest(F.col("recency_days").cast("double"), F.lit(0.0))).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.coalesce(F.col("monetary"), F.lit(0.0)), F.lit(0.0))).alias("_m"),
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="segment", k=k, seed=seed),
        ]
    ).fit(feats)
    scored = model.transform(feats)
    # name segments by their mean monetary value, 1 = highest spending
    means = scored.groupBy("segment").agg(F.avg("_m").alias("_mm"))
    from pyspark.sql import Window

    order = means.withColumn("segment_rank", F.row_number().over(Window.orderBy(F.col("_mm").desc())))
    return scored.join(order.select("segment", "segment_rank"), "segment").select(
        "client", "recency_days", "frequency", "monetary", F.col("segment_rank").cast("int").alias("segment")
    )


def client_segments_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers clustered into behaviour segments from recency, frequency and value."""
    history, day_after = dated_history(SalesRun(spark, data_dir))
    return cluster_customers(materialize(recency_frequency_value(history, day_after)))
