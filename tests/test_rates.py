"""Rate responses: history appends, current snapshot, classification and daily series."""

import datetime as dt
import json
import uuid

from comptoir.plans.rates import (
    HISTORY_COLUMNS,
    bronze_rates,
    classify_payloads,
    cross_rates,
    current_rates,
    daily_filled,
    latest_per_day,
)
from comptoir.sources.catalog import Layers, create_layers, read_table, sink_append, sink_overwrite

SCHEMA = "payload_id bigint, fetched_at timestamp, http_status int, body string"

# Invented rate responses.
FIRST = {"date": "2024-06-03", "rates": {"EUR": 1, "USD": 1.1, "GBP": 0.85, "CHF": 0.98, "JPY": 170}}
SECOND = {"date": "2024-06-04", "rates": {"EUR": 1, "USD": 1.2, "GBP": 0.86, "chf": 0.97}}


def _payloads(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _load(spark, layers, payloads, at):
    batch = bronze_rates(payloads, at, keep_fetched_at=True)
    sink_append(batch.select(*HISTORY_COLUMNS), layers.table("bronze", "taux_change_raw"))
    sink_overwrite(current_rates(batch), layers.table("silver", "taux_change"))
    history = read_table(spark, layers.table("bronze", "taux_change_raw"))
    current = read_table(spark, layers.table("silver", "taux_change"))
    return history, current


def test_two_loads_keep_history_and_only_latest_current(spark):
    layers = Layers(prefix=f"t{uuid.uuid4().hex[:6]}_")
    create_layers(spark, layers)
    t0 = dt.datetime(2024, 6, 3, 9, tzinfo=dt.timezone.utc)
    one = _payloads(spark, [(1, t0, 200, json.dumps(FIRST))])
    two = _payloads(spark, [(2, t0 + dt.timedelta(days=1), 200, json.dumps(SECOND))])
    history, current = _load(spark, layers, one, t0)
    assert history.count() == 5 and current.count() == 3
    history, current = _load(spark, layers, two, t0)
    assert history.count() == 9
    got = sorted((r.target_currency, r.taux, r.date_update) for r in current.collect())
    assert got == [("GBP", 0.86, dt.date(2024, 6, 4)), ("USD", 1.2, dt.date(2024, 6, 4))]
    history, current = _load(spark, layers, two, t0)
    assert history.count() == 13 and current.count() == 2


def test_classification_of_bad_responses(spark):
    t = dt.datetime(2024, 6, 3, tzinfo=dt.timezone.utc)
    good = json.dumps(FIRST)
    rows = [
        (1, t, 429, None),
        (2, t, 200, None),
        (3, t, 200, '{"date": "2024-06-03", "rates": {"USD": 1.1'),  # truncated
        (4, t, 200, '{"error": "quota"}'),
        (5, t, 200, '{"date": "2024-02-30", "rates": {"USD": 1.1, "GBP": 0.8, "CHF": 0.9}}'),
        (6, t, 200, '{"date": "2024-06-03", "rates": {"USD": "1.1", "GBP": 0.8, "CHF": 0.9}}'),
        (7, t, 200, json.dumps(SECOND)),
        (8, t, 200, good),
        (9, t, 503, good),
        (10, t, 200, "[1, 2]"),
    ]
    got = {r.payload_id: (r.usable, r.problem, r.n_rates) for r in classify_payloads(_payloads(spark, rows)).collect()}
    assert got[1] == (False, "http_error", None)
    assert got[2] == (False, "no_body", None)
    assert got[3] == (False, "bad_json", None)
    assert got[4] == (False, "no_rates", None)
    assert got[5] == (False, "bad_date", 3)
    assert got[6] == (False, "non_numeric_rate", 3)
    assert got[7] == (False, "missing_currency", 4)
    assert got[8] == (True, None, 5)
    assert got[9] == (False, "http_error", 5)
    assert got[10] == (False, "bad_json", None)
    # a string rate is kept in the history with a NULL rate; lower-case codes stay apart
    hist = bronze_rates(_payloads(spark, rows), t).collect()
    assert any(r.payload_id == 6 and r.target_currency == "USD" and r.taux is None for r in hist)
    assert any(r.payload_id == 7 and r.target_currency == "chf" for r in hist)
    assert not any(r.payload_id in (1, 2, 3, 4, 9, 10) for r in hist)


def test_latest_per_day_filled_series_and_cross_rates(spark):
    t = dt.datetime(2024, 1, 1, 8, tzinfo=dt.timezone.utc)
    def body(day, usd):
        return json.dumps({"date": day, "rates": {"EUR": 1, "USD": usd, "GBP": 0.9, "CHF": 0.95}})
    rows = [
        (1, t, 200, body("2024-01-01", 1.10)),
        (2, t + dt.timedelta(hours=5), 200, body("2024-01-01", 1.12)),  # later fetch wins
        (3, t + dt.timedelta(days=3), 200, body("2024-01-04", 1.20)),
    ]
    history = bronze_rates(_payloads(spark, rows), t, keep_fetched_at=True)
    per_day = {(r.rate_date.isoformat(), r.target_currency): (r.taux, r.payload_id, r.n_payloads)
               for r in latest_per_day(history).collect()}
    assert per_day[("2024-01-01", "USD")] == (1.12, 2, 2)
    filled = {(r.day.isoformat(), r.target_currency): (r.taux, r.days_carried)
              for r in daily_filled(latest_per_day(history)).collect()}
    assert filled[("2024-01-03", "USD")] == (1.12, 2)
    assert filled[("2024-01-04", "USD")] == (1.20, 0)
    assert len([k for k in filled if k[1] == "USD"]) == 4
    pairs = {(r.from_currency, r.to_currency): r.rate for r in cross_rates(current_rates(history)).collect()}
    assert len(pairs) == 12
    for (a, b), rate in pairs.items():
        assert abs(rate * pairs[(b, a)] - 1) < 1e-12
    assert abs(pairs[("EUR", "USD")] - 1.2) < 1e-12


def test_zero_rates_do_not_break_ansi_division(spark):
    t = dt.datetime(2024, 1, 1, 8, tzinfo=dt.timezone.utc)
    # invented responses with a zero rate
    rows = [(1, t, 200, json.dumps({"date": "2024-01-01", "rates": {"USD": 0, "GBP": 0.9, "CHF": 0.95}})),
            (2, t + dt.timedelta(days=1), 200, json.dumps({"date": "2024-01-02", "rates": {"USD": 1.1, "GBP": 0, "CHF": 0.95}}))]
    from comptoir.plans.rates import outliers

    history = bronze_rates(_payloads(spark, rows), t, keep_fetched_at=True)
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert outliers(latest_per_day(history)).count() == 1  # GBP 0.9 -> 0
    pairs = cross_rates(current_rates(history)).collect()
    assert all(r.from_currency != "GBP" for r in pairs)
