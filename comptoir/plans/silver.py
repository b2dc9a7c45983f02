"""Silver sales: one valid, typed and cleaned row per order id.

Typing never fails a load: unreadable numbers and dates become NULL. Rows without an
order id, with a quantity or unit price that is missing or not positive, are dropped
*before* deduplication, so an invalid copy can never displace a valid one. Among the
valid copies of an id, the first by (date, customer, product, country, quantity,
price, total, source file), ascending with NULLs last, is kept.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.text import (
    parse_amount,
    parse_iso_date,
    parse_quantity,
    price_band,
    strip_spaces,
    upper_country,
)
from comptoir.operators.dedup import first_per_key, ordering
from comptoir.session import as_utc, materialize, small_splits
from comptoir.sources.catalog import Layers, create_layers, read_table, sink_overwrite
from comptoir.sources.landing import SALES_COLUMNS

SILVER_COLUMNS = (
    "id_commande",
    "date_commande",
    "client",
    "produit",
    "pays",
    "quantite",
    "prix_unitaire_eur",
    "montant_total_eur",
    "_ingestion_ts",
    "_source_file",
    "_batch_id",
    "montant_brut",
    "segment_prix",
    "_silver_ts",
)

# Order deciding which valid copy of an order id is kept.
DEDUP_ORDER = (
    "date_commande",
    "client",
    "produit",
    "pays",
    "quantite",
    "prix_unitaire_eur",
    "montant_total_eur",
    "_source_file",
)

# Reasons a raw line does not reach silver, in the order they are tested.
REJECT_REASONS = ("missing_id", "bad_quantity", "bad_price", "duplicate_id")


def typed_columns() -> dict[str, Column]:
    """Typed and cleaned values of the business columns, from their raw text."""
    return {
        "date_commande": parse_iso_date("date_commande"),
        "client": strip_spaces("client"),
        "produit": strip_spaces("produit"),
        "pays": upper_country("pays"),
        "quantite": parse_quantity("quantite"),
        "prix_unitaire_eur": parse_amount("prix_unitaire_eur"),
        "montant_total_eur": parse_amount("montant_total_eur"),
    }


def derived_columns() -> dict[str, Column]:
    """The gross amount (quantity x unit price, rounded half-up to cents) and the price
    segment, from typed values."""
    return {
        "montant_brut": F.round(F.col("quantite") * F.col("prix_unitaire_eur"), 2),
        "segment_prix": price_band("prix_unitaire_eur"),
    }


def type_and_clean(df: DataFrame) -> DataFrame:
    """Replace the raw text columns by typed, cleaned values and add the derived ones."""
    return df.withColumns(typed_columns()).withColumns(derived_columns())


def reject_reason() -> Column:
    """First reason a typed row is invalid, NULL for a valid row."""
    q, p, i = F.col("quantite"), F.col("prix_unitaire_eur"), F.col("id_commande")
    return (
        F.when(i.isNull() | (i == F.lit("")), F.lit("missing_id"))
        .when(q.isNull() | (q <= F.lit(0)), F.lit("bad_quantity"))
        .when(p.isNull() | (p <= F.lit(0)), F.lit("bad_price"))
    )


def valid_rows(typed: DataFrame) -> DataFrame:
    """Rows passing the id, quantity and price filters (pushed below the dedup)."""
    i = F.col("id_commande")
    return typed.filter(
        i.isNotNull()
        & (i != F.lit(""))
        & (F.col("quantite") > F.lit(0))
        & (F.col("prix_unitaire_eur") > F.lit(0))
    )


def silver_sales(
    bronze: DataFrame, at: _dt.datetime | None = None, read: Callable[[DataFrame], DataFrame] = type_and_clean
) -> DataFrame:
    """Silver rows from bronze rows (``SILVER_COLUMNS``); ``read`` types the raw values."""
    at = as_utc(at)
    typed = read(bronze)
    kept = first_per_key(valid_rows(typed), ["id_commande"], ordering(DEDUP_ORDER))
    # derived here, for the kept rows only, they are not sorted and moved with all the others
    kept = kept.withColumns(derived_columns())
    return kept.withColumn("_silver_ts", F.lit(at).cast("timestamp")).select(*SILVER_COLUMNS)


def silver_sales_clean(spark: SparkSession, data_dir: str, *, at=None, layers: Layers = Layers()) -> DataFrame:
    """Load bronze, then build ``silver.ventes_clean`` from the bronze table, replacing it,
    and return the table as written."""
    from comptoir.plans.bronze import bronze_sales_load

    bronze_sales_load(spark, data_dir, at=at, layers=layers)
    create_layers(spark, layers)
    bronze = read_table(spark, layers.table("bronze", "ventes_raw"))
    table = layers.table("silver", "ventes_clean")
    with small_splits(spark):
        sink_overwrite(silver_sales(bronze, at), table, layers.fmt)
    return read_table(spark, table, list(SILVER_COLUMNS))


# Largest number of copies of one folded line expanded by a single task.
COPIES_PER_CHUNK = 100_000


def expand_copies(folded: DataFrame, count_col: str = "_copies") -> DataFrame:
    """One row per copy of each folded row. A row standing for many copies is first cut
    into chunks of at most ``COPIES_PER_CHUNK`` copies, the chunks are rebalanced across
    tasks, and each chunk is expanded where it lands, so no task emits all copies of a
    line that makes up a large share of the input."""
    n = F.col(count_col)
    chunks = folded.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - F.lit(1)) / F.lit(COPIES_PER_CHUNK)).cast("int")))
    ).withColumn("_in_chunk", F.least(F.lit(COPIES_PER_CHUNK), n - F.col("_chunk") * F.lit(COPIES_PER_CHUNK)))
    spread = chunks.hint("rebalance")
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_in_chunk")))).drop(
        "_chunk", "_in_chunk", "_copy"
    )


def quarantine_lines(lines: DataFrame, read: Callable[[DataFrame], DataFrame] = type_and_clean) -> DataFrame:
    """Every landed line that does not become the silver row of its id, with the
    first reason it was refused; ``read`` types the raw values.

    Invalid lines are refused as they are, and a valid line that is alone with its id is
    kept, so only the valid lines of repeated ids are compared. Their exact repeats are first
    folded into one row with a copy count (combined inside each task) and written once, since
    they are read twice; the kept version of every id is found with a grouped limit, and only
    then are the refused copies expanded back to one row per line. No step gathers
    all copies of one id in one task."""
    raw = [*SALES_COLUMNS, "source_file"]

    def typed_rows(df: DataFrame) -> DataFrame:
        return read(df.withColumns({f"_raw_{c}": F.col(c) for c in SALES_COLUMNS} | {"_source_file": F.col("source_file")}))

    judged = typed_rows(lines.select(*raw)).withColumn("reason", reject_reason())
    judged = materialize(judged.select(*[F.col(f"_raw_{c}").alias(c) for c in SALES_COLUMNS], "source_file", "reason"))
    invalid = judged.filter(F.col("reason").isNotNull())
    valid_lines = judged.filter(F.col("reason").isNull()).drop("reason")
    repeated = materialize(valid_lines.groupBy("id_commande").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("id_commande"))
    folded = valid_lines.join(repeated, "id_commande", "left_semi").groupBy(*raw).agg(F.count(F.lit(1)).alias("_copies"))
    valid = typed_rows(materialize(folded))

    tie_break = [F.col(f"_raw_{c}").asc_nulls_last() for c in SALES_COLUMNS]
    winners = first_per_key(valid, ["id_commande"], ordering(DEDUP_ORDER) + tie_break).select(
        F.col("id_commande").alias("_w_id"), *[F.col(f"_raw_{c}").alias(f"_w_{c}") for c in SALES_COLUMNS], F.col("source_file").alias("_w_file")
    )
    cond = [valid["id_commande"] == winners["_w_id"], valid["source_file"].eqNullSafe(winners["_w_file"])]
    cond += [valid[f"_raw_{c}"].eqNullSafe(winners[f"_w_{c}"]) for c in SALES_COLUMNS]
    marked = valid.join(winners, cond, "left").withColumn(
        "_copies", F.col("_copies") - F.when(F.col("_w_file").isNotNull(), F.lit(1)).otherwise(F.lit(0))
    )
    duplicates = expand_copies(marked.filter(F.col("_copies") > 0)).select(
        *[F.col(f"_raw_{c}").alias(c) for c in SALES_COLUMNS], "source_file", F.lit("duplicate_id").alias("reason")
    )
    return invalid.unionByName(duplicates)


# DuckDB statement of the silver rows, over views ``sales_feed`` and ``landing_files``
# (a CTE prefix that later queries extend). It restates the rules above independently,
# so tests can compare the Spark plan with it.
SILVER_SALES_SQL = r"""
WITH landed AS (
  SELECT id_commande, date_commande, client, produit, pays, quantite, prix_unitaire_eur, montant_total_eur, source_file
  FROM sales_feed
  WHERE source_file IN (
    SELECT regexp_extract(path, '[^/]*$', 0) FROM landing_files WHERE ends_with(regexp_extract(path, '[^/]*$', 0), '.csv'))
),
typed AS (
  SELECT
    id_commande,
    CASE WHEN regexp_full_match(date_commande, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN CAST(try_strptime(date_commande, '%Y-%m-%d') AS DATE) END AS date_commande,
    trim(client, ' ') AS client,
    trim(produit, ' ') AS produit,
    upper(trim(pays, ' ')) AS pays,
    CASE WHEN regexp_full_match(quantite, ' *[+-]?[0-9]+(\.[0-9]+)? *')
         THEN TRY_CAST(regexp_extract(quantite, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END AS quantite,
    CASE WHEN regexp_full_match(prix_unitaire_eur, ' *[+-]?[0-9]+(\.[0-9]+)? *')
         THEN TRY_CAST(trim(prix_unitaire_eur, ' ') AS DOUBLE) END AS prix_unitaire_eur,
    CASE WHEN regexp_full_match(montant_total_eur, ' *[+-]?[0-9]+(\.[0-9]+)? *')
         THEN TRY_CAST(trim(montant_total_eur, ' ') AS DOUBLE) END AS montant_total_eur,
    source_file AS _source_file
  FROM landed
),
valid AS (
  SELECT * FROM typed
  WHERE id_commande IS NOT NULL AND id_commande <> '' AND quantite > 0 AND prix_unitaire_eur > 0
),
silver AS (
  SELECT id_commande, date_commande, client, produit, pays, quantite, prix_unitaire_eur, montant_total_eur, _source_file,
         round(quantite * prix_unitaire_eur, 2) AS montant_brut,
         CASE WHEN prix_unitaire_eur < 50 THEN 'Petit prix'
              WHEN prix_unitaire_eur < 500 THEN 'Milieu de gamme' ELSE 'Premium' END AS segment_prix
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_commande
      ORDER BY date_commande ASC NULLS LAST, client ASC NULLS LAST, produit ASC NULLS LAST, pays ASC NULLS LAST,
               quantite ASC NULLS LAST, prix_unitaire_eur ASC NULLS LAST, montant_total_eur ASC NULLS LAST,
               _source_file ASC NULLS LAST) AS rn
    FROM valid)
  WHERE rn = 1
)
"""
