"""Column expressions built from Spark's own functions (JVM-side, code-generated)."""

from comptoir.functions.calendar import (
    date_key,
    iso_week,
    iso_weekday,
    iso_week_year,
    month_start,
    utc_date,
)
from comptoir.functions.measures import exact_sum, money, ratio
from comptoir.functions.text import (
    name_key,
    parse_amount,
    parse_iso_date,
    parse_quantity,
    price_band,
    strip_spaces,
    upper_country,
)

__all__ = [
    "date_key",
    "exact_sum",
    "iso_week",
    "iso_week_year",
    "iso_weekday",
    "money",
    "month_start",
    "name_key",
    "parse_amount",
    "parse_iso_date",
    "parse_quantity",
    "price_band",
    "ratio",
    "strip_spaces",
    "upper_country",
    "utc_date",
]
