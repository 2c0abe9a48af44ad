"""Small shared column expressions: durations, shares, bands and rounding."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def ts(value) -> Column:
    """A timestamp literal from text or a datetime (interpreted in the session time zone)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast(T.TimestampType())


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as double, NULL when either end is NULL."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(e) - F.unix_micros(s)) / F.lit(1_000_000.0)


def percent(part: Column, whole: Column) -> Column:
    """100 x part / whole in double, NULL when the whole is 0 or NULL."""
    return F.when(whole != 0, F.lit(100.0) * part.cast("double") / whole.cast("double"))


def round_half_up_1(c: Column) -> Column:
    """Round half away from zero to one decimal, as decimal(5,1)."""
    return F.round(c, 1).cast(T.DecimalType(5, 1))


# Compliance risk bands on a 0-100 score: at least 80 is low risk, at least 50 medium, else high.
RISK_LOW_MIN = 80
RISK_MEDIUM_MIN = 50


def risk_band(score: Column) -> Column:
    """'LOW' at 80 and above, 'MEDIUM' at 50 and above, otherwise (and for NULL) 'HIGH'."""
    return (F.when(score >= RISK_LOW_MIN, F.lit("LOW"))
            .when(score >= RISK_MEDIUM_MIN, F.lit("MEDIUM"))
            .otherwise(F.lit("HIGH")))


def trimmed_upper(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))
