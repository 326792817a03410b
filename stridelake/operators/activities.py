"""The activity table and its derived columns.

*The activities* are the first record of each listed id in arrival order
(see :mod:`stridelake.operators.dedup`). Every analysis starts from them;
each loader takes the columns a query needs, so the feed scan reads only
those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar, titles, units
from ..sources.feeds import read_activity_records, read_lap_records
from .dedup import first_by_arrival


def load_activities(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The activities of the store at ``root``: one row per listed id, first record winning."""
    return first_by_arrival(read_activity_records(spark, root, columns))


def load_laps(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The laps of the store at ``root``: one row per lap id, first record winning."""
    return first_by_arrival(read_lap_records(spark, root, columns))


def with_labels(df: DataFrame) -> DataFrame:
    """Add the four stored title labels (sentinels kept)."""
    return df.select("*", *titles.title_labels(F.col("name")))


def with_read_view(df: DataFrame, *labels: str) -> DataFrame:
    """Replace stored labels by their read view, where ``'None'`` and ``''`` are null."""
    return df.withColumns({label: titles.read_view(F.col(label)) for label in labels})


def with_week_session(df: DataFrame) -> DataFrame:
    """Add week_no, plan_weeks, session_no and sessions_per_week from the labels."""
    return df.select(
        "*", *titles.week_numbers(F.col("week_label")), *titles.session_numbers(F.col("session_label"))
    )


def with_start(df: DataFrame) -> DataFrame:
    """Add ``start_local`` (wall-clock timestamp) and ``date`` from ``start_date_local``."""
    return df.withColumns(
        {
            "start_local": calendar.start_local(F.col("start_date_local")),
            "date": calendar.start_date(F.col("start_date_local")),
        }
    )


def unit_columns(distance: str = "distance", speed: str = "average_speed", moving_time: str = "moving_time") -> dict:
    """distance_km, speed_kmh, average_pace, moving_time_minute and moving_time_hour from raw fields."""
    kmh = units.speed_kmh(F.col(speed))
    minute = units.minutes(F.col(moving_time))
    return {
        "distance_km": units.distance_km(F.col(distance)),
        "speed_kmh": kmh,
        "average_pace": units.pace_min_per_km(kmh),
        "moving_time_minute": minute,
        "moving_time_hour": units.hours_from_minutes(minute),
    }


def labelled_activities(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The activities with their stored title labels, plan week and session numbers."""
    needed = sorted(set(columns) | {"name"})
    return with_week_session(with_labels(load_activities(spark, root, needed)))
