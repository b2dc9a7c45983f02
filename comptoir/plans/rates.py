"""Exchange rates: response classification, append-only history, current rates,
one rate per publication day, a gap-free daily series, and rate analytics.

Rates are units of the target currency per euro. Currency codes are compared exactly
as sent ('chf' is not 'CHF').
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comptoir.functions.calendar import month_start
from comptoir.functions.text import parse_iso_date
from comptoir.operators.dedup import first_per_key
from comptoir.plans.context import SalesRun
from comptoir.session import as_utc
from comptoir.sources.catalog import Layers, create_layers, read_table, sink_append, sink_overwrite
from comptoir.sources.rates import explode_rates, parse_rate_payloads

# Currencies published in the current-rates table.
CURRENT_CURRENCIES = ("USD", "GBP", "CHF")

HISTORY_COLUMNS = ("payload_id", "base_currency", "target_currency", "taux", "date_update", "_ingestion_ts")
CURRENT_COLUMNS = ("base_currency", "target_currency", "taux", "date_update")


# classification -------------------------------------------------------------------


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Parsed payloads with ``problem`` (first reason the response is unusable, NULL
    when usable) and ``usable``."""
    p = parse_rate_payloads(payloads)
    rates = F.col("rates")
    has_all = F.forall(F.array(*[F.lit(c) for c in CURRENT_CURRENCIES]), lambda c: F.map_contains_key(rates, c))
    problem = (
        F.when(F.col("http_status") != F.lit(200), F.lit("http_error"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .when(~F.col("is_object"), F.lit("bad_json"))
        .when(rates.isNull() | F.col("date_text").isNull(), F.lit("no_rates"))
        .when(parse_iso_date("date_text").isNull(), F.lit("bad_date"))
        .when(~F.col("all_numeric"), F.lit("non_numeric_rate"))
        .when(~has_all, F.lit("missing_currency"))
    )
    return p.withColumn("problem", problem).withColumn("usable", F.col("problem").isNull())


class UnusablePayloadError(ValueError):
    """Raised by ``require_usable`` when a batch holds responses that cannot be used."""


def require_usable(payloads: DataFrame, shown: int = 20) -> DataFrame:
    """Fail on a batch holding any unusable response, naming the problems found (with
    up to ``shown`` payload ids per problem); return the classified batch otherwise.
    Only the per-problem summary (one row per problem kind) reaches the Spark driver."""
    from comptoir.operators.ranking import top_k_within

    classified = classify_payloads(payloads)
    bad = classified.filter(~F.col("usable")).select("problem", "payload_id")
    counts = {r.problem: r.n for r in bad.groupBy("problem").agg(F.count(F.lit(1)).alias("n")).collect()}
    if counts:
        examples: dict[str, list] = {}
        for r in top_k_within(bad, ["problem"], [F.col("payload_id").asc()], shown, "_r").collect():
            examples.setdefault(r.problem, []).append(r.payload_id)
        lines = [f"{p}: {n} response(s), e.g. {sorted(examples.get(p, []))}" for p, n in sorted(counts.items())]
        raise UnusablePayloadError("unusable rate responses:\n" + "\n".join(lines))
    return classified


def loadable_payloads(payloads: DataFrame) -> DataFrame:
    """Responses that are flattened into the history: status 200 and a JSON object
    holding a text date and a rates object (other defects are kept and visible)."""
    p = parse_rate_payloads(payloads)
    return p.filter(
        (F.col("http_status") == F.lit(200)) & F.col("is_object") & F.col("rates").isNotNull() & F.col("date_text").isNotNull()
    )


QUARANTINE_COLUMNS = ("payload_id", "fetched_at", "usable", "problem", "n_rates")


def rate_payload_quarantine(spark: SparkSession, data_dir: str, *, layers: Layers = Layers()) -> DataFrame:
    """Classify every response (``usable``, the ``problem`` that makes it unusable, its
    number of rates), write the refused ones with their status and body to
    ``bronze.taux_change_quarantine``, and return the classification."""
    run = SalesRun(spark, data_dir, layers=layers)
    create_layers(spark, layers)
    classified = classify_payloads(run.payloads)
    refused = classified.filter(~F.col("usable")).select(*QUARANTINE_COLUMNS, "http_status", "body")
    sink_overwrite(refused, layers.table("bronze", "taux_change_quarantine"), layers.fmt)
    return classified.select(*QUARANTINE_COLUMNS)


# history and current rates -----------------------------------------------------------


def bronze_rates(payloads: DataFrame, at: _dt.datetime | None = None, *, keep_fetched_at: bool = False) -> DataFrame:
    """One history row per loadable response and rates entry, stamped with the load time."""
    rows = explode_rates(loadable_payloads(payloads)).withColumn(
        "_ingestion_ts", F.lit(as_utc(at)).cast("timestamp")
    )
    cols = list(HISTORY_COLUMNS) + (["fetched_at"] if keep_fetched_at else [])
    return rows.select(*cols)


def current_rates(history: DataFrame, currencies=CURRENT_CURRENCIES) -> DataFrame:
    """Rates of the latest publication day D for the given currencies; a currency
    absent on D is absent here (older days are not carried forward). ``history`` needs
    ``fetched_at``: among several responses for D, the latest fetched wins, ties by the
    smaller rate. The latest day is found before currencies are filtered."""
    dated = history.withColumn("_d", parse_iso_date("date_update"))
    latest = dated.agg(F.max("_d").alias("_d"))
    on_day = dated.join(latest, "_d", "left_semi").filter(
        F.col("target_currency").isin(*currencies) & F.col("taux").isNotNull()
    )
    best = first_per_key(on_day, ["target_currency"], [F.col("fetched_at").desc(), F.col("taux").asc()])
    return best.select(
        F.col("base_currency"), "target_currency", "taux", F.col("_d").alias("date_update")
    )


def latest_per_day(history: DataFrame) -> DataFrame:
    """One rate per (publication day, exact code): the latest fetched, ties by smaller
    rate; with its payload id and the number of rows for the pair."""
    dated = history.withColumn("rate_date", parse_iso_date("date_update")).filter(
        F.col("rate_date").isNotNull() & F.col("taux").isNotNull()
    )
    newest = F.struct("fetched_at", -F.col("taux"), -F.col("payload_id"))
    best = dated.groupBy("rate_date", "target_currency").agg(
        F.max_by(F.struct("taux", "payload_id"), newest).alias("best"), F.count(F.lit(1)).alias("n_payloads")
    )
    return best.select("rate_date", "target_currency", "best.taux", "best.payload_id", "n_payloads")


def daily_filled(per_day: DataFrame, currencies=CURRENT_CURRENCIES) -> DataFrame:
    """Every calendar day from a currency's first to last publication day, carrying
    the last published rate forward. Each published rate is expanded over the days
    until the next publication, so no join of days against rates is needed."""
    rows = per_day.filter(F.col("target_currency").isin(*currencies))
    w = Window.partitionBy("target_currency").orderBy("rate_date")
    spans = rows.withColumn("_next", F.lead("rate_date").over(w))
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("rate_date"))
    days = spans.withColumn("day", F.explode(F.sequence(F.col("rate_date"), last_day, F.expr("interval 1 day"))))
    return days.select(
        "day",
        "target_currency",
        "taux",
        F.col("rate_date").alias("source_date"),
        F.datediff("day", "rate_date").cast("int").alias("days_carried"),
    )


# jobs ------------------------------------------------------------------------------------


def _history_with_fetch(run: SalesRun) -> DataFrame:
    return bronze_rates(run.payloads, run.at, keep_fetched_at=True)


def bronze_rates_append(spark: SparkSession, data_dir: str, *, at=None, layers: Layers = Layers()) -> DataFrame:
    """Append one row per currency of each loadable response to
    ``bronze.taux_change_raw``; return the rows this run appended."""
    run = SalesRun(spark, data_dir, at, layers)
    create_layers(spark, layers)
    batch = bronze_rates(run.payloads, run.at)
    table = layers.table("bronze", "taux_change_raw")
    sink_append(batch, table, layers.fmt)
    stamp = F.lit(run.at).cast("timestamp")
    return read_table(spark, table, list(HISTORY_COLUMNS)).filter(F.col("_ingestion_ts") == stamp)


def silver_rates_current(spark: SparkSession, data_dir: str, *, at=None, layers: Layers = Layers()) -> DataFrame:
    """Replace ``silver.taux_change`` with the latest day's USD, GBP and CHF rates."""
    run = SalesRun(spark, data_dir, at, layers)
    create_layers(spark, layers)
    table = layers.table("silver", "taux_change")
    sink_overwrite(current_rates(_history_with_fetch(run)), table, layers.fmt)
    return read_table(spark, table, list(CURRENT_COLUMNS))


def rates_refresh(spark: SparkSession, data_dir: str, *, at=None, layers: Layers = Layers()) -> DataFrame:
    """Whole rate job over one batch of responses: ensure the layers, append every
    currency to the history, then replace the current USD/GBP/CHF table from the
    same batch. Returns the current table."""
    run = SalesRun(spark, data_dir, at, layers)
    create_layers(spark, layers)
    batch = _history_with_fetch(run)
    sink_append(batch.select(*HISTORY_COLUMNS), layers.table("bronze", "taux_change_raw"), layers.fmt)
    table = layers.table("silver", "taux_change")
    sink_overwrite(current_rates(batch), table, layers.fmt)
    return read_table(spark, table, list(CURRENT_COLUMNS))


def rate_history_latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rate per publication day and exact currency code, the latest fetched."""
    return latest_per_day(_history_with_fetch(SalesRun(spark, data_dir)))


def rate_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily USD, GBP and CHF rates on every calendar day, carried forward."""
    return daily_filled(latest_per_day(_history_with_fetch(SalesRun(spark, data_dir))))


def outliers(per_day: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Published rates moving more than ``threshold`` from the same code's previous publication."""
    w = Window.partitionBy("target_currency").orderBy("rate_date")
    prev = per_day.withColumns({"prev_date": F.lag("rate_date").over(w), "prev_taux": F.lag("taux").over(w)})
    moved = prev.withColumn(
        "rel_change", F.when(F.col("prev_taux") > 0, F.col("taux") / F.col("prev_taux") - F.lit(1.0))
    )
    return moved.filter(
        F.col("prev_date").isNotNull() & (F.col("prev_taux") > 0) & (F.abs("rel_change") > F.lit(threshold))
    ).select("rate_date", "target_currency", "taux", "prev_date", "prev_taux", "rel_change")


def rate_outliers(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Published rates that move more than ``threshold`` from the currency's previous one."""
    return outliers(latest_per_day(_history_with_fetch(SalesRun(spark, data_dir))), threshold)


def rate_volatility_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency and month: publication days, range, mean and sample deviation."""
    per_day = latest_per_day(_history_with_fetch(SalesRun(spark, data_dir)))
    return per_day.groupBy("target_currency", month_start("rate_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("taux").alias("min_taux"),
        F.max("taux").alias("max_taux"),
        F.avg("taux").alias("mean_taux"),
        F.stddev_samp("taux").alias("stddev_taux"),
    )


def cross_rates(current: DataFrame, currencies=CURRENT_CURRENCIES) -> DataFrame:
    """Every ordered pair of distinct currencies among EUR and the current ones:
    units of ``to_currency`` per one ``from_currency``. The current table has at most
    one row per listed currency, so its rates are gathered into one small map and the
    pairs come from the fixed code list, without joining the table to itself."""
    codes = ["EUR", *currencies]
    pairs = [(a, b) for a in codes for b in codes if a != b]
    book = current.agg(
        F.map_concat(
            F.create_map(F.lit("EUR"), F.lit(1.0)),
            F.map_from_entries(F.collect_list(F.struct("target_currency", "taux"))),
        ).alias("_book"),
        F.max("date_update").alias("rate_date"),
    ).filter(F.col("rate_date").isNotNull())
    legs = book.select(
        "_book",
        "rate_date",
        F.inline(F.array(*[F.struct(F.lit(a).alias("from_currency"), F.lit(b).alias("to_currency")) for a, b in pairs])),
    )
    base = F.element_at("_book", F.col("from_currency"))
    rate = F.when(base != 0, F.element_at("_book", F.col("to_currency")) / base)
    return legs.select("from_currency", "to_currency", rate.alias("rate"), "rate_date").filter(
        F.col("rate").isNotNull()
    )


def cross_rates_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross rates between EUR and the current USD, GBP and CHF rates."""
    run = SalesRun(spark, data_dir)
    return cross_rates(current_rates(_history_with_fetch(run)))


# DuckDB statements of the rate queries, over the view rate_payloads.
RATE_HISTORY_CTE_SQL = r"""
WITH p AS (
  SELECT payload_id, fetched_at, http_status, body, TRY_CAST(body AS JSON) AS j FROM rate_payloads
),
q AS (
  SELECT *, json_type(j) AS jt, json_type(j, '$.rates') AS rt, json_type(j, '$.date') AS dt,
         json_extract_string(j, '$.date') AS d
  FROM p
),
entries AS (
  SELECT q.payload_id, e.key, e.type, e.value FROM q, json_each(q.j, '$.rates') AS e WHERE q.rt = 'OBJECT'
),
history AS (
  SELECT q.payload_id, 'EUR' AS base_currency, e.key AS target_currency,
         CASE WHEN e.type IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(e.value AS DOUBLE) END AS taux,
         q.d AS date_update, q.fetched_at
  FROM q JOIN entries e ON q.payload_id = e.payload_id
  WHERE q.http_status = 200 AND q.jt = 'OBJECT' AND q.dt = 'VARCHAR'
),
per_day AS (
  SELECT rate_date, target_currency, taux, payload_id, n_payloads FROM (
    SELECT CASE WHEN regexp_full_match(date_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(date_update, '%Y-%m-%d') AS DATE) END AS rate_date,
           target_currency, taux, payload_id,
           count(*) OVER (PARTITION BY rate_date, target_currency) AS n_payloads,
           row_number() OVER (PARTITION BY rate_date, target_currency ORDER BY fetched_at DESC, taux ASC, payload_id ASC) AS rn
    FROM history WHERE taux IS NOT NULL)
  WHERE rate_date IS NOT NULL AND rn = 1
)
"""

RATE_PAYLOAD_QUARANTINE_SQL = RATE_HISTORY_CTE_SQL + r""",
agg AS (
  SELECT payload_id, count(*) AS n,
         count_if(type NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')) AS non_num,
         bool_or(key = 'USD') AS usd, bool_or(key = 'GBP') AS gbp, bool_or(key = 'CHF') AS chf
  FROM entries GROUP BY payload_id
),
c AS (
  SELECT q.payload_id, q.fetched_at,
    CASE WHEN q.http_status <> 200 THEN 'http_error'
         WHEN q.body IS NULL THEN 'no_body'
         WHEN q.j IS NULL OR q.jt IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
         WHEN q.rt IS DISTINCT FROM 'OBJECT' OR q.dt IS DISTINCT FROM 'VARCHAR' THEN 'no_rates'
         WHEN NOT regexp_full_match(q.d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(q.d, '%Y-%m-%d') IS NULL THEN 'bad_date'
         WHEN coalesce(a.non_num, 0) > 0 THEN 'non_numeric_rate'
         WHEN NOT (coalesce(a.usd, false) AND coalesce(a.gbp, false) AND coalesce(a.chf, false)) THEN 'missing_currency'
    END AS problem,
    CASE WHEN q.rt = 'OBJECT' THEN CAST(coalesce(a.n, 0) AS INTEGER) END AS n_rates
  FROM q LEFT JOIN agg a ON q.payload_id = a.payload_id
)
SELECT payload_id, fetched_at, problem IS NULL AS usable, problem, n_rates FROM c
"""

RATE_HISTORY_LATEST_PER_DAY_SQL = RATE_HISTORY_CTE_SQL + "SELECT rate_date, target_currency, taux, payload_id, CAST(n_payloads AS BIGINT) AS n_payloads FROM per_day"

RATE_DAILY_FILLED_SQL = RATE_HISTORY_CTE_SQL + r""",
cur AS (SELECT * FROM per_day WHERE target_currency IN ('USD', 'GBP', 'CHF')),
span AS (SELECT target_currency, min(rate_date) AS lo, max(rate_date) AS hi FROM cur GROUP BY 1),
days AS (SELECT target_currency, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT d.day, d.target_currency, c.taux, c.rate_date AS source_date, CAST(d.day - c.rate_date AS INTEGER) AS days_carried
FROM days d ASOF JOIN cur c ON d.target_currency = c.target_currency AND d.day >= c.rate_date
"""

CURRENT_RATES_CTE_SQL = RATE_HISTORY_CTE_SQL + r""",
dated AS (
  SELECT *, CASE WHEN regexp_full_match(date_update, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(try_strptime(date_update, '%Y-%m-%d') AS DATE) END AS dd
  FROM history
),
cand AS (
  SELECT *, row_number() OVER (PARTITION BY target_currency ORDER BY fetched_at DESC, taux ASC) AS rn
  FROM dated WHERE dd = (SELECT max(dd) FROM dated) AND target_currency IN ('USD', 'GBP', 'CHF') AND taux IS NOT NULL
),
cur_rates AS (SELECT 'EUR' AS base_currency, target_currency, taux, dd AS date_update FROM cand WHERE rn = 1)
"""

SILVER_RATES_CURRENT_SQL = CURRENT_RATES_CTE_SQL + "SELECT * FROM cur_rates"
RATES_REFRESH_SQL = SILVER_RATES_CURRENT_SQL

CROSS_RATES_CURRENT_SQL = CURRENT_RATES_CTE_SQL + r""",
legs AS (
  SELECT target_currency AS c, taux, date_update FROM cur_rates
  UNION ALL SELECT 'EUR', 1.0, (SELECT max(date_update) FROM cur_rates) WHERE EXISTS (SELECT 1 FROM cur_rates)
)
SELECT a.c AS from_currency, b.c AS to_currency, b.taux / a.taux AS rate, a.date_update AS rate_date
FROM legs a JOIN legs b ON a.c <> b.c
"""

RATE_OUTLIERS_SQL = RATE_HISTORY_CTE_SQL + r""",
l AS (
  SELECT rate_date, target_currency, taux,
         lag(rate_date) OVER (PARTITION BY target_currency ORDER BY rate_date) AS prev_date,
         lag(taux) OVER (PARTITION BY target_currency ORDER BY rate_date) AS prev_taux
  FROM per_day)
SELECT rate_date, target_currency, taux, prev_date, prev_taux, taux / prev_taux - 1 AS rel_change
FROM l WHERE prev_date IS NOT NULL AND prev_taux > 0 AND abs(taux / prev_taux - 1) > 0.2
"""

RATE_VOLATILITY_MONTHLY_SQL = RATE_HISTORY_CTE_SQL + r"""
SELECT target_currency, CAST(date_trunc('month', rate_date) AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_days,
       min(taux) AS min_taux, max(taux) AS max_taux, avg(taux) AS mean_taux, stddev_samp(taux) AS stddev_taux
FROM per_day GROUP BY 1, 2
"""


def publication_gaps(per_day: DataFrame, currencies=CURRENT_CURRENCIES) -> DataFrame:
    """Runs of calendar days without a published rate, per currency: the day after a
    publication up to the day before the next one. The window per currency holds one
    row per publication day."""
    w = Window.partitionBy("target_currency").orderBy("rate_date")
    rows = per_day.filter(F.col("target_currency").isin(*currencies)).withColumn("_next", F.lead("rate_date").over(w))
    gaps = rows.filter(F.datediff("_next", "rate_date") > 1)
    return gaps.select(
        "target_currency",
        F.date_add("rate_date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "rate_date") - 1).cast("int").alias("gap_days"),
    )


def rate_publication_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of days without a USD, GBP or CHF publication, over which rates are
    carried forward."""
    per_day = latest_per_day(_history_with_fetch(SalesRun(spark, data_dir)))
    return publication_gaps(per_day).orderBy("target_currency", "gap_start")


RATE_PUBLICATION_GAPS_SQL = RATE_HISTORY_CTE_SQL + r""",
n AS (SELECT target_currency, rate_date, lead(rate_date) OVER (PARTITION BY target_currency ORDER BY rate_date) AS nx
      FROM per_day WHERE target_currency IN ('USD', 'GBP', 'CHF'))
SELECT target_currency, CAST(rate_date + 1 AS DATE) AS gap_start, CAST(nx - 1 AS DATE) AS gap_end,
       CAST(nx - rate_date - 1 AS INTEGER) AS gap_days
FROM n WHERE nx - rate_date > 1
"""
