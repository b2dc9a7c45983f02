"""Load audits: refused lines, landing-folder reconciliation, per-file accounting,
repeated order ids, column profiles, layer row counts and bounded previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.functions.text import parse_amount, parse_iso_date, parse_quantity
from comptoir.plans.context import SalesRun
from comptoir.plans.silver import quarantine_lines
from comptoir.sources.catalog import Layers, create_layers, read_table, sink_overwrite
from comptoir.sources.landing import SALES_COLUMNS, SALES_FILE_SUFFIX

QUARANTINE_COLUMNS = (*SALES_COLUMNS, "source_file", "reason")
REASON_COUNTS = ("missing_id", "bad_quantity", "bad_price", "duplicate_id")


def sales_rejects_quarantine(spark: SparkSession, data_dir: str, *, layers: Layers = Layers()) -> DataFrame:
    """Write every landed line that does not reach silver, with its first refusal
    reason, to ``bronze.ventes_quarantine`` and return it."""
    run = SalesRun(spark, data_dir, layers=layers)
    create_layers(spark, layers)
    table = layers.table("bronze", "ventes_quarantine")
    sink_overwrite(quarantine_lines(run.lines), table, layers.fmt)
    return read_table(spark, table, list(QUARANTINE_COLUMNS))


def landing_check(listing: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per listed object plus one per received file missing from the listing."""
    received = feed.groupBy(F.col("source_file").alias("file_name")).agg(F.count(F.lit(1)).alias("_n"))
    joined = listing.join(received, "file_name", "full_outer")
    is_csv = F.col("file_name").endswith(SALES_FILE_SUFFIX)
    n_lines = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("path").isNull(), F.lit("not_listed"))
        .when(~is_csv, F.lit("ignored"))
        .when(n_lines == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_name",
        "modified_at",
        "size_bytes",
        is_csv.alias("is_sales_file"),
        n_lines.alias("n_lines"),
        status.alias("status"),
    )


def landing_folder_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the landing listing with the lines received, per object."""
    run = SalesRun(spark, data_dir)
    return landing_check(run.listing, run.feed)


def file_audit(feed: DataFrame, listing: DataFrame, silver: DataFrame, refused: DataFrame) -> DataFrame:
    """Per received file: lines, lines kept in silver, refusals per reason, exact
    repeats over all nine columns, and the file's landing time."""
    lines = feed.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_lines"))
    distinct_rows = (
        feed.groupBy(*SALES_COLUMNS, "source_file").agg(F.count(F.lit(1)).alias("_c"))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("_distinct"))
    )
    kept = silver.groupBy(F.col("_source_file").alias("source_file")).agg(F.count(F.lit(1)).alias("n_kept"))
    reasons = refused.groupBy("source_file").agg(
        *[F.count_if(F.col("reason") == F.lit(r)).alias(f"n_{r}") for r in REASON_COUNTS]
    )
    landed = listing.select(F.col("file_name").alias("source_file"), F.col("modified_at").alias("landed_at"))
    out = lines.join(distinct_rows, "source_file").join(kept, "source_file", "left").join(reasons, "source_file", "left")
    out = out.join(landed, "source_file", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "source_file",
        "landed_at",
        "n_lines",
        F.coalesce("n_kept", zero).alias("n_kept"),
        *[F.coalesce(f"n_{r}", zero).alias(f"n_{r}") for r in REASON_COUNTS],
        (F.col("n_lines") - F.col("_distinct")).alias("n_exact_repeats"),
    )


def file_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines received, kept, refused by reason, and exact repeats."""
    run = SalesRun(spark, data_dir)
    return file_audit(run.feed, run.listing, run.silver_rows, quarantine_lines(run.lines))


def duplicate_ids(feed: DataFrame) -> DataFrame:
    """Order ids (NULL included, compared exactly) on two or more raw lines, with how
    many distinct versions and files they span. Both counts come from grouped
    aggregations, so no list of an id's copies is ever gathered."""
    versions = feed.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    per_id = versions.groupBy("id_commande").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
    ).filter(F.col("n_rows") > 1)
    files = (
        feed.select("id_commande", "source_file").distinct()
        .groupBy(F.col("id_commande").alias("_id"))
        .agg(F.count(F.lit(1)).alias("n_files"))
    )
    joined = per_id.join(files, per_id["id_commande"].eqNullSafe(files["_id"]), "inner")
    return joined.select(
        "id_commande", "n_rows", "n_distinct_rows", "n_files", (F.col("n_distinct_rows") > 1).alias("conflicting")
    )


def raw_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids repeated in the raw feed and how their copies differ."""
    return duplicate_ids(SalesRun(spark, data_dir).feed)


# Parsers whose NULL on a non-NULL value means the text could not be read.
_PARSED = {
    "date_commande": parse_iso_date,
    "quantite": parse_quantity,
    "prix_unitaire_eur": parse_amount,
    "montant_total_eur": parse_amount,
}


def null_profile(feed: DataFrame) -> DataFrame:
    """Per business column: rows, NULL, empty, space-padded and unreadable values and
    exact distinct non-NULL values. One scan computes the counts of all columns."""
    measures = []
    for c in SALES_COLUMNS:
        v = F.col(c)
        unparsed = F.count_if(v.isNotNull() & _PARSED[c](v).isNull()) if c in _PARSED else F.lit(0)
        measures += [
            F.count_if(v.isNull()).alias(f"{c}__null"),
            F.count_if(v == F.lit("")).alias(f"{c}__empty"),
            F.count_if((v != F.lit("")) & (v.startswith(" ") | v.endswith(" "))).alias(f"{c}__padded"),
            unparsed.cast("bigint").alias(f"{c}__unparsed"),
        ]
    counts = feed.agg(F.count(F.lit(1)).alias("n_rows"), *measures)
    # Distinct counts: one (column, value) pair stream, so each column's distinct
    # values are counted exactly with one shuffle for all eight columns.
    pairs = feed.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in SALES_COLUMNS])).alias("p")
    ).select("p.column_name", "p.value").filter(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    rows = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("n_rows").alias("n_rows"),
                        F.col(f"{c}__null").cast("bigint").alias("n_null"),
                        F.col(f"{c}__empty").cast("bigint").alias("n_empty"),
                        F.col(f"{c}__padded").cast("bigint").alias("n_padded"),
                        F.col(f"{c}__unparsed").alias("n_unparsed"),
                    )
                    for c in SALES_COLUMNS
                ]
            )
        )
    )
    return rows.join(distinct, "column_name", "left").select(
        "column_name", "n_rows", "n_null", "n_empty", "n_padded", "n_unparsed",
        F.coalesce("n_distinct", F.lit(0).cast("bigint")).alias("n_distinct"),
    )


def feed_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, empty, padded and unreadable values of each raw sales column."""
    return null_profile(SalesRun(spark, data_dir).feed)


def preview(df: DataFrame, n: int = 5, order_by=("id_commande",)) -> DataFrame:
    """The first ``n`` rows under an ordering that makes rows unique; a top-n, so
    only n rows per task reach the final merge."""
    cols = ["id_commande", "client", "montant_total_eur", "segment_prix"]
    return df.select(*cols).orderBy(*[F.col(c).asc_nulls_last() for c in order_by]).limit(n)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A bounded preview of the silver table: first n rows by order id."""
    return preview(SalesRun(spark, data_dir).silver_rows, n)


def reconciliation(silver: DataFrame) -> DataFrame:
    """Silver lines whose stated total differs from quantity x unit price."""
    total, gross = F.col("montant_total_eur"), F.col("montant_brut")
    diff = total - gross
    status = (
        F.when(total.isNull(), F.lit("missing"))
        .when(total <= 0, F.lit("non_positive"))
        .when(F.abs(diff) <= F.lit(0.005), F.lit("match"))
        .when(total < gross, F.lit("discount"))
        .otherwise(F.lit("over"))
    )
    rows = silver.select("id_commande", "montant_brut", "montant_total_eur", diff.alias("difference"), status.alias("status"))
    implied = F.when(F.col("status").isin("discount", "over") & (gross != 0), F.lit(1.0) - total / gross)
    return rows.filter(F.col("status") != "match").select(
        "id_commande", "montant_brut", "montant_total_eur", "difference", implied.alias("implied_discount"), "status"
    )


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver lines whose stated total does not match quantity x unit price."""
    return reconciliation(SalesRun(spark, data_dir).silver_rows)


# DuckDB statements of the audits, over views sales_feed and landing_files.
_RAW = "id_commande, date_commande, client, produit, pays, quantite, prix_unitaire_eur, montant_total_eur"

RAW_DUPLICATE_IDS_SQL = f"""
WITH v AS (SELECT id_commande, count(*) AS c FROM (SELECT DISTINCT {_RAW} FROM sales_feed) GROUP BY id_commande),
n AS (SELECT id_commande, count(*) AS n_rows, count(DISTINCT source_file) AS n_files FROM sales_feed GROUP BY id_commande)
SELECT n.id_commande, CAST(n.n_rows AS BIGINT) AS n_rows, CAST(v.c AS BIGINT) AS n_distinct_rows,
       CAST(n.n_files AS BIGINT) AS n_files, v.c > 1 AS conflicting
FROM n JOIN v ON n.id_commande IS NOT DISTINCT FROM v.id_commande
WHERE n.n_rows > 1
"""


def _profile_sql() -> str:
    patterns = {
        "date_commande": "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                         "THEN try_strptime({c}, '%Y-%m-%d') END",
        "quantite": "CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+(\\.[0-9]+)? *') "
                    "THEN TRY_CAST(regexp_extract({c}, '^ *([+-]?[0-9]+)', 1) AS INTEGER) END",
        "prix_unitaire_eur": "CASE WHEN regexp_full_match({c}, ' *[+-]?[0-9]+(\\.[0-9]+)? *') "
                             "THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END",
    }
    patterns["montant_total_eur"] = patterns["prix_unitaire_eur"]
    parts = []
    for c in SALES_COLUMNS:
        unparsed = f"count_if({c} IS NOT NULL AND ({patterns[c].format(c=c)}) IS NULL)" if c in patterns else "0"
        parts.append(
            f"SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count_if({c} IS NULL) AS BIGINT) AS n_null, "
            f"CAST(count_if({c} = '') AS BIGINT) AS n_empty, "
            f"CAST(count_if({c} <> '' AND (starts_with({c}, ' ') OR ends_with({c}, ' '))) AS BIGINT) AS n_padded, "
            f"CAST({unparsed} AS BIGINT) AS n_unparsed, CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM sales_feed"
        )
    return " UNION ALL ".join(parts)


FEED_NULL_PROFILE_SQL = _profile_sql()

LANDING_FOLDER_CHECK_SQL = """
WITH l AS (SELECT regexp_extract(path, '[^/]*$', 0) AS file_name, path, modified_at, size_bytes FROM landing_files),
r AS (SELECT source_file AS file_name, count(*) AS n FROM sales_feed GROUP BY 1),
j AS (SELECT coalesce(l.file_name, r.file_name) AS file_name, l.path, l.modified_at, l.size_bytes,
             CAST(coalesce(r.n, 0) AS BIGINT) AS n_lines
      FROM l FULL OUTER JOIN r ON l.file_name = r.file_name)
SELECT file_name, modified_at, size_bytes, ends_with(file_name, '.csv') AS is_sales_file, n_lines,
       CASE WHEN path IS NULL THEN 'not_listed' WHEN NOT ends_with(file_name, '.csv') THEN 'ignored'
            WHEN n_lines = 0 THEN 'empty' ELSE 'ok' END AS status
FROM j
"""


def _quarantine_cte() -> str:
    from comptoir.plans.silver import SILVER_SALES_SQL

    body = SILVER_SALES_SQL.replace(
        "    source_file AS _source_file\n  FROM landed",
        "    source_file AS _source_file,\n    " + ", ".join(f"{c} AS raw_{c}" for c in SALES_COLUMNS)
        + "\n  FROM landed",
    )
    order = ("date_commande ASC NULLS LAST, client ASC NULLS LAST, produit ASC NULLS LAST, pays ASC NULLS LAST, "
             "quantite ASC NULLS LAST, prix_unitaire_eur ASC NULLS LAST, montant_total_eur ASC NULLS LAST, "
             "_source_file ASC NULLS LAST, " + ", ".join(f"raw_{c} ASC NULLS LAST" for c in SALES_COLUMNS))
    return body + f""",
reasons AS (
  SELECT *, CASE WHEN id_commande IS NULL OR id_commande = '' THEN 'missing_id'
                 WHEN quantite IS NULL OR quantite <= 0 THEN 'bad_quantity'
                 WHEN prix_unitaire_eur IS NULL OR prix_unitaire_eur <= 0 THEN 'bad_price' END AS reason0
  FROM typed
),
ranked AS (
  SELECT *, CASE WHEN reason0 IS NULL THEN row_number() OVER (PARTITION BY reason0 IS NULL, id_commande ORDER BY {order}) END AS rn
  FROM reasons
),
quarantine AS (
  SELECT {", ".join(f"raw_{c} AS {c}" for c in SALES_COLUMNS)}, _source_file AS source_file,
         coalesce(reason0, 'duplicate_id') AS reason
  FROM ranked WHERE reason0 IS NOT NULL OR rn > 1
)
"""


QUARANTINE_CTE_SQL = _quarantine_cte()
SALES_REJECTS_QUARANTINE_SQL = QUARANTINE_CTE_SQL + "SELECT * FROM quarantine"

FILE_LOAD_AUDIT_SQL = QUARANTINE_CTE_SQL + f""",
lines AS (SELECT source_file, count(*) AS n_lines FROM sales_feed GROUP BY 1),
dist AS (SELECT source_file, count(*) AS d FROM (SELECT DISTINCT {_RAW}, source_file FROM sales_feed) GROUP BY 1),
kept AS (SELECT _source_file AS source_file, count(*) AS n_kept FROM silver GROUP BY 1),
rej AS (SELECT source_file, count_if(reason = 'missing_id') AS a, count_if(reason = 'bad_quantity') AS b,
               count_if(reason = 'bad_price') AS c, count_if(reason = 'duplicate_id') AS d FROM quarantine GROUP BY 1),
land AS (SELECT regexp_extract(path, '[^/]*$', 0) AS source_file, modified_at FROM landing_files)
SELECT l.source_file, land.modified_at AS landed_at, CAST(l.n_lines AS BIGINT) AS n_lines,
       CAST(coalesce(k.n_kept, 0) AS BIGINT) AS n_kept, CAST(coalesce(r.a, 0) AS BIGINT) AS n_missing_id,
       CAST(coalesce(r.b, 0) AS BIGINT) AS n_bad_quantity, CAST(coalesce(r.c, 0) AS BIGINT) AS n_bad_price,
       CAST(coalesce(r.d, 0) AS BIGINT) AS n_duplicate_id, CAST(l.n_lines - dist.d AS BIGINT) AS n_exact_repeats
FROM lines l JOIN dist ON l.source_file = dist.source_file
LEFT JOIN kept k ON l.source_file = k.source_file LEFT JOIN rej r ON l.source_file = r.source_file
LEFT JOIN land ON l.source_file = land.source_file
"""


def _star():
    from comptoir.plans.star import STAR_SCHEMA_SQL

    return STAR_SCHEMA_SQL


AMOUNT_RECONCILIATION_SQL = _star() + """,
r AS (
  SELECT id_commande, montant_brut, montant_total_eur, montant_total_eur - montant_brut AS difference,
         CASE WHEN montant_total_eur IS NULL THEN 'missing' WHEN montant_total_eur <= 0 THEN 'non_positive'
              WHEN abs(montant_total_eur - montant_brut) <= 0.005 THEN 'match'
              WHEN montant_total_eur < montant_brut THEN 'discount' ELSE 'over' END AS status
  FROM silver)
SELECT id_commande, montant_brut, montant_total_eur, difference,
       CASE WHEN status IN ('discount', 'over') AND montant_brut <> 0 THEN 1 - montant_total_eur / montant_brut END
       AS implied_discount, status
FROM r WHERE status <> 'match'
"""

PREVIEW_ROWS_SQL = _star() + """
SELECT id_commande, client, montant_total_eur, segment_prix FROM silver ORDER BY id_commande LIMIT 5
"""


def discounts(silver: DataFrame) -> DataFrame:
    """Per order month and the line's own price segment: lines, discounted lines (stated
    total below the gross amount by more than half a cent), gross and stated revenue
    (exact) and the mean implied discount of the discounted lines."""
    rows = silver.filter(F.col("date_commande").isNotNull() & F.col("montant_total_eur").isNotNull() & (F.col("montant_brut") > 0))
    discounted = F.col("montant_total_eur") < F.col("montant_brut") - F.lit(0.005)
    implied = F.lit(1.0) - F.col("montant_total_eur") / F.col("montant_brut")
    out = rows.groupBy(
        F.year("date_commande").alias("annee"), F.month("date_commande").alias("mois"), "segment_prix"
    ).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(discounted).alias("n_discounted"),
        F.sum(F.col("montant_brut").try_cast("decimal(38,6)")).alias("gross_revenue"),
        F.sum(F.col("montant_total_eur").try_cast("decimal(38,6)")).alias("stated_revenue"),
        F.avg(F.when(discounted, implied)).alias("mean_discount"),
    )
    return out.select(
        "annee", "mois", "segment_prix", "n_lines", "n_discounted",
        F.col("gross_revenue").cast("double").alias("gross_revenue"),
        F.col("stated_revenue").cast("double").alias("stated_revenue"),
        (F.col("gross_revenue") - F.col("stated_revenue")).cast("double").alias("discount_amount"),
        "mean_discount",
    )


def discount_by_segment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts granted per month and price segment, from stated totals against gross."""
    return discounts(SalesRun(spark, data_dir).silver_rows).orderBy("annee", "mois", "segment_prix")


DISCOUNT_BY_SEGMENT_MONTH_SQL = _star() + """
SELECT CAST(year(date_commande) AS INTEGER) AS annee, CAST(month(date_commande) AS INTEGER) AS mois, segment_prix,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(count_if(montant_total_eur < montant_brut - 0.005) AS BIGINT) AS n_discounted,
       CAST(sum(CAST(montant_brut AS DECIMAL(38,6))) AS DOUBLE) AS gross_revenue,
       CAST(sum(CAST(montant_total_eur AS DECIMAL(38,6))) AS DOUBLE) AS stated_revenue,
       CAST(sum(CAST(montant_brut AS DECIMAL(38,6))) - sum(CAST(montant_total_eur AS DECIMAL(38,6))) AS DOUBLE) AS discount_amount,
       avg(CASE WHEN montant_total_eur < montant_brut - 0.005 THEN 1 - montant_total_eur / montant_brut END) AS mean_discount
FROM silver WHERE date_commande IS NOT NULL AND montant_total_eur IS NOT NULL AND montant_brut > 0
GROUP BY 1, 2, 3
"""


def arrival_lag(silver: DataFrame, listing: DataFrame) -> DataFrame:
    """Per landed file: silver lines with an order date, and the least, mean and greatest
    number of days between the order dates and the file's landing day (UTC), with the
    lines more than 30 days old when they landed."""
    from comptoir.functions.calendar import utc_date

    landed = listing.select(F.col("file_name").alias("_source_file"), "modified_at", utc_date("modified_at").alias("_day"))
    rows = silver.filter(F.col("date_commande").isNotNull()).select("_source_file", "date_commande").join(landed, "_source_file")
    lag = F.datediff("_day", "date_commande")
    return rows.groupBy(F.col("_source_file").alias("source_file"), F.col("modified_at").alias("landed_at")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(lag).alias("min_lag_days"),
        F.avg(lag).alias("mean_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag > 30).alias("n_older_than_30_days"),
    )


def file_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old the orders of each landed file were when it landed."""
    run = SalesRun(spark, data_dir)
    return arrival_lag(run.silver, run.listing).orderBy("landed_at", "source_file")


FILE_ARRIVAL_LAG_SQL = _star() + """, l AS (
  SELECT regexp_extract(path, '[^/]*$', 0) AS f, modified_at, CAST(timezone('UTC', modified_at) AS DATE) AS d FROM landing_files)
SELECT s._source_file AS source_file, l.modified_at AS landed_at, CAST(count(*) AS BIGINT) AS n_lines,
       CAST(min(l.d - s.date_commande) AS INTEGER) AS min_lag_days, avg(l.d - s.date_commande) AS mean_lag_days,
       CAST(max(l.d - s.date_commande) AS INTEGER) AS max_lag_days,
       CAST(count_if(l.d - s.date_commande > 30) AS BIGINT) AS n_older_than_30_days
FROM silver s JOIN l ON l.f = s._source_file WHERE s.date_commande IS NOT NULL GROUP BY 1, 2
"""
