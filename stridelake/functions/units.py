"""Unit conversions of activity measures.

Distances arrive in metres, speeds in m/s and durations in seconds. Speed is
rounded to two decimals (ties to even on the scaled value) before pace is
taken from it, so pace matches the speed shown beside it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2(x: Column) -> Column:
    """Two decimals, ties to even on ``x * 100``, in double arithmetic."""
    return F.rint(x * 100) / 100


def distance_km(distance_m: Column) -> Column:
    return distance_m / 1000


def speed_kmh(speed_ms: Column) -> Column:
    return F.rint(speed_ms * 3.6 * 100) / 100


def pace_min_per_km(speed_kmh_col: Column) -> Column:
    """Decimal minutes per km; null for a zero or null speed."""
    return F.when(speed_kmh_col != 0, F.lit(60.0) / speed_kmh_col)


def minutes(seconds: Column) -> Column:
    return seconds / 60


def hours_from_minutes(minutes_col: Column) -> Column:
    return minutes_col / 60
