"""Typing and cleaning of the text fields of a sales line.

Every rule maps a value it cannot read to NULL instead of failing the job, so one
bad line never stops a load; the filters of the silver layer then decide what is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quantity: optional spaces, optional sign, digits, optional '.digits', optional spaces.
QUANTITY_PATTERN = r"^ *([+-]?[0-9]+)(\.[0-9]+)? *\z"
# Money: the same shape, read as a whole decimal number ('12,50' and 'n/a' do not match).
AMOUNT_PATTERN = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"
# Order date: exactly four, two and two digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A run of Unicode white space: ASCII white space, the separator categories and NEL.
UNICODE_SPACE_RUN = r"[\s\p{Z}\u0085]+"

# Price bands of the product catalogue: upper bounds (exclusive) and their labels,
# with the label for everything at or above the last bound. Labels stay in French,
# as the reports publish them; their alphabetical order matters to the dimensions.
PRICE_BOUNDS = (50.0, 500.0)
PRICE_LABELS = ("Petit prix", "Milieu de gamme", "Premium")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quantity(c: Column | str) -> Column:
    """Integer part of a plain number ('3.7' gives 3); NULL for anything else."""
    c = _col(c)
    head = F.regexp_extract(c, QUANTITY_PATTERN, 1)
    return F.when(c.rlike(QUANTITY_PATTERN), head.try_cast("int"))


def parse_amount(c: Column | str) -> Column:
    """A plain decimal number as double; NULL for any other text."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), F.trim(c, F.lit(" ")).try_cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text naming a real day as a date; NULL otherwise."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strip_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces at both ends only; tabs, no-break spaces and case stay."""
    return F.trim(_col(c), F.lit(" "))


def upper_country(c: Column | str) -> Column:
    """Strip spaces at both ends, then upper-case (accents included)."""
    return F.upper(strip_spaces(c))


def price_band(price: Column | str) -> Column:
    """Segment label of a unit price; a bound itself belongs to the higher band."""
    price = _col(price)
    expr = None
    for bound, label in zip(PRICE_BOUNDS, PRICE_LABELS):
        expr = (F.when if expr is None else expr.when)(price < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(PRICE_LABELS[-1]))


def name_key(c: Column | str) -> Column:
    """Normalised customer name: Unicode white space trimmed, inner runs made one space,
    lower-cased. Names that share a key are very likely one customer typed differently."""
    squeezed = F.regexp_replace(_col(c), UNICODE_SPACE_RUN, " ")
    return F.lower(F.trim(squeezed, F.lit(" ")))
