"""Calendar Column expressions over wall-clock (``timestamp_ntz``) trip times.

Ride length follows the calendar-age convention: the difference of two timestamps is
taken field by field (time of day, then day of month, then months), borrowing 24 hours
or the length of the earlier timestamp's month when a field goes negative. When the
ride ends before it starts, the age is taken the other way round and every field is
negated. To order and compare ages, a month counts as 30 days.

All expressions are built from Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Season boundaries on month*100 + day of month, both ends inclusive, first match wins.
SPRING = (320, 621)
SUMMER = (622, 922)
FALL = (923, 1221)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _second_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


# Columns added by ``with_ride_age``; ``drop(*AGE_PARTS)`` removes them again.
AGE_PARTS = ("_age_sign", "_age_months", "_age_days", "_age_tod")


def with_ride_age(df: DataFrame, start: str = "start_time", end: str = "end_time") -> DataFrame:
    """Adds the calendar age from ``start`` to ``end`` as four columns (``AGE_PARTS``):
    the sign, whole months (years*12 + months), days and seconds of the time of day, all
    NULL when either timestamp is NULL.

    Each step is its own projection. Catalyst keeps a projection whose non-trivial
    outputs are used more than once instead of inlining them, so every intermediate is
    computed once per row and the generated code stays small enough to be compiled.
    """
    s, e = F.col(start), F.col(end)
    missing = s.isNull() | e.isNull()
    staged = df.withColumns(
        {
            "_age_sign": F.when(missing, F.lit(None).cast("int")).when(e < s, F.lit(-1)).otherwise(F.lit(1)),
            "_age_lo": F.when(missing, F.lit(None)).otherwise(F.least(s, e)),
            "_age_hi": F.when(missing, F.lit(None)).otherwise(F.greatest(s, e)),
        }
    )
    lo, hi = F.col("_age_lo"), F.col("_age_hi")
    staged = staged.withColumns(
        {
            "_age_tod0": _second_of_day(hi) - _second_of_day(lo),
            "_age_d0": F.dayofmonth(hi) - F.dayofmonth(lo),
            "_age_m0": (F.year(hi) * 12 + F.month(hi)) - (F.year(lo) * 12 + F.month(lo)),
            "_age_mlen": F.dayofmonth(F.last_day(lo)),
        }
    ).drop("_age_lo", "_age_hi")
    staged = staged.withColumn("_age_bd", (F.col("_age_tod0") < 0).cast("int"))
    staged = staged.withColumns(
        {
            "_age_tod": F.col("_age_tod0") + F.col("_age_bd") * SECONDS_PER_DAY,
            "_age_d1": F.col("_age_d0") - F.col("_age_bd"),
        }
    ).drop("_age_tod0", "_age_d0", "_age_bd")
    staged = staged.withColumn("_age_bm", (F.col("_age_d1") < 0).cast("int"))
    staged = staged.withColumns(
        {
            "_age_days": F.col("_age_d1") + F.col("_age_bm") * F.col("_age_mlen"),
            "_age_months": F.col("_age_m0") - F.col("_age_bm"),
        }
    )
    return staged.drop("_age_d1", "_age_bm", "_age_m0", "_age_mlen")


def age_seconds() -> Column:
    """Sortable ride length in seconds from ``with_ride_age`` columns:
    ``sign * ((months*30 + days)*86400 + time of day)``. Equal to elapsed seconds for
    rides under 28 days."""
    return (
        F.col("_age_sign")
        * ((F.col("_age_months").cast("long") * 30 + F.col("_age_days")) * SECONDS_PER_DAY + F.col("_age_tod"))
    ).cast("long")


def age_whole_months() -> Column:
    """Whole calendar months (years*12 + months), signed, from ``with_ride_age``."""
    return F.col("_age_sign") * F.col("_age_months")


def age_fields() -> Column:
    """Struct ``years, months, days, hours, minutes, seconds`` from ``with_ride_age``;
    negative ages have every field negative, NULL timestamps give a NULL struct."""
    sg, months, days, tod = (F.col(c) for c in AGE_PARTS)
    fields = F.struct(
        (sg * F.floor(months / 12)).cast("int").alias("years"),
        (sg * F.pmod(months, F.lit(12))).cast("int").alias("months"),
        (sg * days).cast("int").alias("days"),
        (sg * F.floor(tod / 3600)).cast("int").alias("hours"),
        (sg * F.floor(F.pmod(tod, F.lit(3600)) / 60)).cast("int").alias("minutes"),
        (sg * F.pmod(tod, F.lit(60))).cast("int").alias("seconds"),
    )
    return F.when(sg.isNull(), F.lit(None)).otherwise(fields)


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Plain elapsed seconds between two wall-clock timestamps, independent of the
    session time zone (no daylight-saving shifts)."""
    of_day = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    start, end = _col(start), _col(end)
    return F.datediff(end, start).cast("long") * 86400 + of_day(end) - of_day(start)


def start_year(ts: str | Column) -> Column:
    return F.year(_col(ts))


def is_weekend(ts: str | Column) -> Column:
    """Saturday or Sunday by the wall clock (``dayofweek``: 1 Sunday ... 7 Saturday)."""
    return F.dayofweek(_col(ts)).isin(1, 7)


def day_type(ts: str | Column) -> Column:
    return F.when(is_weekend(ts), F.lit("weekend")).otherwise(F.lit("weekday"))


def padded_hour(ts: str | Column) -> Column:
    """Start hour as two-digit text, ``'00'`` to ``'23'``."""
    return F.lpad(F.hour(_col(ts)).cast("string"), 2, "0")


def month_day(ts: str | Column) -> Column:
    """``month*100 + day of month``: March 20 is 320."""
    ts = _col(ts)
    return F.month(ts) * 100 + F.dayofmonth(ts)


def season_of(ts: str | Column) -> Column:
    """Spring 03-20..06-21, Summer 06-22..09-22, Fall 09-23..12-21, else Winter
    (also for a NULL timestamp)."""
    md = month_day(ts)
    return (
        F.when(md.between(*SPRING), F.lit("Spring"))
        .when(md.between(*SUMMER), F.lit("Summer"))
        .when(md.between(*FALL), F.lit("Fall"))
        .otherwise(F.lit("Winter"))
    )
