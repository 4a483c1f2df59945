"""Exact percentage arithmetic on counts.

Rounding a ratio of two integers through doubles can land on the wrong side of a half
(57 of 200 is 28.5%, which a double may hold as 28.499...). These helpers round in
integer arithmetic instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_percent(part: str | Column, total: str | Column) -> Column:
    """``round(100 * part / total)`` with halves away from zero, for non-negative counts,
    computed exactly as ``(200*part + total) div (2*total)``. NULL when total is 0."""
    p, t = _col(part).cast("long"), _col(total).cast("long")
    return F.when(t == 0, F.lit(None).cast("long")).otherwise(
        F.call_function("div", p * 200 + t, t * 2)
    )


def percent_label(part: str | Column, total: str | Column) -> Column:
    """Whole-percent text such as ``'29%'``; NULL when total is 0."""
    return F.concat(rounded_percent(part, total).cast("string"), F.lit("%"))


def share_label(part: str | Column, total: str | Column) -> Column:
    """Share rounded to two decimals, times 100, as text with two decimals: ``'33.00%'``."""
    return F.concat(rounded_percent(part, total).cast("string"), F.lit(".00%"))


def percent_of(part: str | Column, total: str | Column) -> Column:
    """Unrounded ``100 * part / total`` as a double; NULL when total is 0."""
    return F.try_divide(_col(part).cast("double") * 100.0, _col(total).cast("double"))
