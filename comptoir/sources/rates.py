"""Exchange-rate responses.

Each response body is JSON: an object with ``base``, ``date`` (publication day of the
rates) and ``rates``, an object from currency code to units of that currency per euro.
Bodies are parsed into Spark's VARIANT type, which keeps the JSON type of every value,
so a rate sent as a JSON string is told apart from a number without a Python parser.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Base currency of every response of the rate service.
BASE_CURRENCY = "EUR"
# Variant type names of JSON numbers.
NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def read_rate_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Raw responses: ``payload_id``, ``fetched_at``, ``http_status``, ``body``."""
    return spark.read.parquet(path).select("payload_id", "fetched_at", "http_status", "body")


def _is_number(v) -> F.Column:
    kind = F.schema_of_variant(v)
    return kind.isin(*NUMBER_TYPES) | kind.startswith("DECIMAL")


def parse_rate_payloads(payloads: DataFrame) -> DataFrame:
    """Add the parsed parts of each body.

    Added columns: ``is_object`` (body is a JSON object), ``date_text`` (the ``date``
    field when it is JSON text), ``rates`` (map from code to variant value, NULL when
    there is no ``rates`` object), ``n_rates`` and ``all_numeric``."""
    doc = F.try_parse_json("body")
    parsed = payloads.withColumn("_doc", doc)
    date_v = F.try_variant_get("_doc", "$.date", "variant")
    rates_v = F.try_variant_get("_doc", "$.rates", "variant")
    rates_is_object = F.schema_of_variant(rates_v).startswith("OBJECT")
    rates_map = F.when(rates_is_object, F.try_variant_get("_doc", "$.rates", "map<string,variant>"))
    return (
        parsed.withColumns(
            {
                "is_object": F.coalesce(F.schema_of_variant("_doc").startswith("OBJECT"), F.lit(False)),
                "date_text": F.when(
                    F.schema_of_variant(date_v) == F.lit("STRING"),
                    F.try_variant_get("_doc", "$.date", "string"),
                ),
                "rates": rates_map,
            }
        )
        .withColumns(
            {
                "n_rates": F.size("rates").try_cast("int"),
                "all_numeric": F.forall(F.map_values("rates"), _is_number),
            }
        )
        .withColumn("n_rates", F.when(F.col("rates").isNotNull(), F.col("n_rates")))
        .drop("_doc")
    )


def explode_rates(parsed: DataFrame) -> DataFrame:
    """One row per payload and rates entry of usable-shaped payloads.

    ``taux`` is the value as double when it is a JSON number, else NULL; the code is
    kept exactly as sent and the base is the service's constant ``EUR``."""
    entries = parsed.select(
        "payload_id",
        "fetched_at",
        "date_text",
        F.explode("rates").alias("target_currency", "_value"),
    )
    return entries.select(
        "payload_id",
        F.lit(BASE_CURRENCY).alias("base_currency"),
        "target_currency",
        F.when(_is_number(F.col("_value")), F.try_variant_get("_value", "$", "double")).alias("taux"),
        F.col("date_text").alias("date_update"),
        "fetched_at",
    )
