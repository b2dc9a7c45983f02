"""Column functions against a plain-Python statement of each rule, on awkward values."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from comptoir.functions import (
    iso_week,
    iso_week_year,
    iso_weekday,
    name_key,
    parse_amount,
    parse_iso_date,
    parse_quantity,
    price_band,
    strip_spaces,
    upper_country,
    utc_date,
)

NUMBERS = ["3", "3.7", " 3 ", "+3", "-1", "0", "3.", ".5", "1e2", "abc", "", None, "12,50", "n/a", "007",
           "99999999999", " 12.50", "1 000", "\t3", "3.0", "٣"]
DATES = ["2024-02-29", "2023-02-29", "2024-02-30", "2024-2-05", "24-02-05", " 2024-01-01", "2024-01-01 ",
         "16/12/2023", "", None, "2024-13-01", "2021-01-01", "0001-01-01"]
NAMES = [" Alba ", " Alba", "Alba\t", "  Maison   Dupont ", "ÉCOLE du Nord", "a b", None, ""]


def _quantity(s):
    if s is None:
        return None
    m = re.fullmatch(r" *([+-]?[0-9]+)(\.[0-9]+)? *", s)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def _amount(s):
    if s is None or not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", s):
        return None
    return float(s.strip(" "))


def _date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def _one(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.x for r in df.select("i", expr(F.col("v")).alias("x")).orderBy("i").collect()]


def test_numbers(spark):
    assert _one(spark, NUMBERS, parse_quantity) == [_quantity(s) for s in NUMBERS]
    assert _one(spark, NUMBERS, parse_amount) == [_amount(s) for s in NUMBERS]


def test_dates(spark):
    assert _one(spark, DATES, parse_iso_date) == [_date(s) for s in DATES]


def test_names(spark):
    assert _one(spark, NAMES, strip_spaces) == [None if s is None else s.strip(" ") for s in NAMES]
    assert _one(spark, NAMES, upper_country) == [None if s is None else s.strip(" ").upper() for s in NAMES]
    expected = [None if s is None else " ".join(s.split()).lower() for s in NAMES]
    assert _one(spark, NAMES, name_key) == expected


def test_price_band_and_gross_amount(spark):
    prices = [0.01, 49.99, 50.0, 50.01, 499.99, 500.0, 1e6]
    df = spark.createDataFrame([(p,) for p in prices], "p double")
    assert [r.b for r in df.select(price_band("p").alias("b")).collect()] == [
        "Petit prix", "Petit prix", "Milieu de gamme", "Milieu de gamme", "Milieu de gamme", "Premium", "Premium"]
    pairs = [(3, 10.05), (7, 1.15), (2, 49.99), (1, 0.005)]
    df = spark.createDataFrame(pairs, "q int, p double")
    got = [r.g for r in df.select(F.round(F.col("q") * F.col("p"), 2).alias("g")).collect()]
    want = [float(Decimal(repr(q * p)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for q, p in pairs]
    assert got == want


def test_calendar(spark):
    days = [dt.date(2024, 12, 30), dt.date(2021, 1, 1), dt.date(2024, 1, 7), dt.date(2024, 1, 8)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(iso_week("d").alias("w"), iso_week_year("d").alias("y"), iso_weekday("d").alias("wd")).collect()
    assert [(r.w, r.y, r.wd) for r in rows] == [(d.isocalendar()[1], d.isocalendar()[0], d.isoweekday()) for d in days]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t").alias("d")).first().d == dt.date(2024, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_lineage_stamp_uses_one_clock_in_utc(spark):
    from comptoir.plans.bronze import stamp_lineage
    from comptoir.sources.landing import SALES_COLUMNS

    at = dt.datetime(2024, 1, 2, 23, 4, 5, tzinfo=dt.timezone(dt.timedelta(hours=-5)))
    lines = spark.createDataFrame([tuple(["x"] * len(SALES_COLUMNS)) + ("f.csv",)], ", ".join(f"{c} string" for c in [*SALES_COLUMNS, "source_file"]))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
        row = stamp_lineage(lines, at).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row._batch_id == "20240103_040405"
    assert row._source_file == "f.csv"
    # PySpark returns the instant as a naive datetime in the process's local time
    assert row._ingestion_ts.astimezone(dt.timezone.utc) == at.astimezone(dt.timezone.utc)
