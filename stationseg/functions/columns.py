"""Scalar column expressions used by the segment jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, is kept."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def finite(c: str | Column) -> Column:
    """True when the value is neither NULL, NaN nor infinite."""
    x = _col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(_INF))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; NULL when either side is NULL or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def raw_ratio(num: str | Column, den: str | Column) -> Column:
    """IEEE division: x/0 is +-inf and 0/0 is NaN; NULL inputs give NULL.

    ANSI mode makes ``/`` raise on a zero divisor, so the zero cases are
    spelled out with the IEEE results.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return (
        F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
        .when(d != 0, n / d)
        .when(n > 0, F.lit(_INF))
        .when(n < 0, F.lit(-_INF))
        .otherwise(F.lit(float("nan")))
    )


def replace_infinite(c: str | Column, value: float = 0.0) -> Column:
    """+inf and -inf become ``value``; NaN and NULL stay as they are."""
    x = _col(c)
    return F.when(F.abs(x) == F.lit(_INF), F.lit(value)).otherwise(x)


def loyalty_ratio(top_visits: str | Column, visits: str | Column) -> Column:
    """Visits to the member's top station over a visit count."""
    return safe_ratio(top_visits, visits)


def commute_ratio(commute: str | Column = "commute", all_day: str | Column = "all_day") -> Column:
    """Share of a pair's visits made in commuting hours."""
    return safe_ratio(commute, all_day)


def weekend_ratio(weekday: str | Column = "weekday", weekend: str | Column = "weekend") -> Column:
    """Share of a pair's visits made on Saturday or Sunday."""
    return safe_ratio(weekend, _col(weekend) + _col(weekday))


def threshold(p: str | Column, cut: float = 0.9, inclusive: bool = True) -> Column:
    """0/1 flag from a probability: p >= cut (scoring) or p > cut (evaluating)."""
    x = _col(p)
    hit = x >= F.lit(cut) if inclusive else x > F.lit(cut)
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(hit.cast("int"))


def positive_share(n0: str | Column, n1: str | Column) -> Column:
    """Share of class 1 among both class counts; NULL when both are 0."""
    return safe_ratio(n1, _col(n0) + _col(n1))


def district_code(h_code: str | Column = "h_code") -> Column:
    """First five characters of an area code; shorter codes are kept whole."""
    return F.substring(_col(h_code), 1, 5)
