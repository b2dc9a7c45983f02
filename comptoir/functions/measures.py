"""Money measures.

Double sums depend on the order rows meet in, so two runs over the same data (or
two engines) can disagree in the last digits. Revenue is therefore summed in
decimal and only turned back into a double at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A double amount as an exact decimal (NULL when it does not fit)."""
    return _col(c).try_cast(MONEY_TYPE)


def exact_sum(c: Column | str) -> Column:
    """Exact decimal sum of a double amount; NULL when every value is NULL.

    The result stays decimal so partial sums can be summed again exactly;
    cast it to double when publishing."""
    return F.sum(money(c))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when either is NULL or den is 0."""
    num, den = _col(num), _col(den)
    return F.when(den != F.lit(0), num.cast("double") / den.cast("double"))
