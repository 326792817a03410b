"""Pace-zone totals of laps and their shares per activity.

Laps are summed per activity *before* the join to activities, so the join
sees one row per activity on each side; both sides come out of aggregations
keyed on the activity id and are already partitioned on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.zones import ZONE_COLUMNS, zone_distances
from ..schemas import ARRIVAL_COLUMNS


def with_zone_distances(laps: DataFrame) -> DataFrame:
    """Add z1..z5: the lap's distance in the column of its pace zone, 0 elsewhere."""
    return laps.select("*", *zone_distances(F.col("pace_zone"), F.col("distance")))


def _zero_if_null(c):
    return F.coalesce(c, F.lit(0.0))


def zone_totals(laps: DataFrame, first_start: bool = False) -> DataFrame:
    """Per activity: z1..z5 and lap_distance summed over its laps (0.0 when all are null).

    With ``first_start``, also the start text of the activity's first lap, in
    arrival order, that has one.
    """
    zoned = laps if "z1" in laps.columns else with_zone_distances(laps)
    aggs = [_zero_if_null(F.sum(z)).alias(z) for z in ZONE_COLUMNS]
    aggs.append(_zero_if_null(F.sum("distance")).alias("lap_distance"))
    if first_start:
        has_start = F.col("start_date_local").isNotNull()
        aggs.append(
            F.min_by("start_date_local", F.when(has_start, F.struct(*ARRIVAL_COLUMNS))).alias("first_start")
        )
    return zoned.groupBy("activity").agg(*aggs)


def zone_shares(totals: DataFrame) -> DataFrame:
    """z1..z5 with z1_pct..z5_pct: each zone's share of lap distance in percent.

    A zero lap distance gives null percentages; laps without a zone still count
    in the denominator, so shares can total under 100.
    """
    cols = [F.col("activity")]
    for z in ZONE_COLUMNS:
        cols.append(F.col(z))
        cols.append(F.when(F.col("lap_distance") != 0, F.col(z) / F.col("lap_distance") * 100).alias(f"{z}_pct"))
    return totals.select(*cols)


ZONE_SHARE_COLUMNS = [c for z in ZONE_COLUMNS for c in (z, f"{z}_pct")]


def attach_zone_shares(activities: DataFrame, laps: DataFrame) -> DataFrame:
    """Left-join zone distances and shares onto activities; no laps gives nulls."""
    shares = zone_shares(zone_totals(laps))
    return activities.join(shares, activities["id"] == shares["activity"], "left").drop("activity")
