"""Pace-zone distance columns of laps.

Zone ``k`` (1 to 5) holds the lap distance when the lap's ``pace_zone`` is
``k`` and 0 otherwise; a missing or out-of-range zone puts the lap in no
column, although its distance still counts in the activity's lap distance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZONE_IDS = (1, 2, 3, 4, 5)
ZONE_COLUMNS = [f"z{k}" for k in ZONE_IDS]


def zone_distances(pace_zone: Column, distance: Column) -> list[Column]:
    return [F.when(pace_zone == k, distance).otherwise(F.lit(0.0)).alias(f"z{k}") for k in ZONE_IDS]
