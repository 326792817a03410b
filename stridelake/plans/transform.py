"""The lap and activity transforms.

Both derive every column from the raw fields of the landed records, never
from already converted values, so running them again over the same input
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import titles
from ..operators.activities import unit_columns, with_labels, with_week_session
from ..operators.dedup import first_by_arrival
from ..operators.plans import assign_plan_ids, continue_plan_ids
from ..operators.zones import ZONE_SHARE_COLUMNS, attach_zone_shares, with_zone_distances

LAP_COLUMNS = schemas.names(schemas.LAP)
STORED_LAP_COLUMNS = schemas.names(schemas.STORED_LAP)
ACTIVITY_COLUMNS = schemas.names(schemas.ACTIVITY)
TRANSFORMED_COLUMNS = schemas.names(schemas.TRANSFORMED_ACTIVITY)
STORED_COLUMNS = schemas.names(schemas.STORED_ACTIVITY)


def transform_laps(lap_records: DataFrame) -> DataFrame:
    """First copy of each lap id, the 18 lap fields and z1..z5 (an empty input gives an empty table)."""
    laps = first_by_arrival(lap_records)
    return with_zone_distances(laps).select(*STORED_LAP_COLUMNS)


def transform_activities(
    activities: DataFrame, laps: DataFrame, known_plans: DataFrame | None = None, keep_arrival: bool = False
) -> DataFrame:
    """Titles parsed, units converted, plan ids assigned and zones attached.

    ``activities`` holds one record per id (the first in arrival order) with
    the 33 raw fields and the arrival columns. ``laps`` are the transformed
    laps. ``known_plans`` holds plan ids already stored, which new activities
    keep using. Distance becomes km and average speed rounded km/h.
    """
    df = with_week_session(with_labels(activities))
    df = df.withColumns(unit_columns())
    df = continue_plan_ids(df, known_plans) if known_plans is not None else assign_plan_ids(df)
    df = attach_zone_shares(df, laps)
    df = df.withColumns({"distance": F.col("distance_km"), "average_speed": F.col("speed_kmh")})
    extra = schemas.ARRIVAL_COLUMNS if keep_arrival else []
    return df.select(*TRANSFORMED_COLUMNS, *extra)


def label_view(df: DataFrame, label: str) -> DataFrame:
    return df.withColumn(label, titles.read_view(F.col(label)))


__all__ = ["transform_laps", "transform_activities", "ZONE_SHARE_COLUMNS", "ACTIVITY_COLUMNS"]
