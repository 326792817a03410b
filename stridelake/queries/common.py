"""Shared pieces of the named queries: the activity base and its SQL statement.

``ACTIVITIES_CTE`` states *the activities* in SQL: the first record of each
non-null id of the activity feed in arrival order. The other SQL constants
are built on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activities as acts
from ..operators.plans import assign_plan_ids

ACTIVITY_FIELDS_SQL = """id, athlete.id AS athlete, name, type, start_date_local, distance, moving_time,
    total_elevation_gain, sport_type, workout_type, timezone, utc_offset, achievement_count,
    kudos_count, comment_count, average_speed, max_speed, average_cadence, average_watts,
    max_watts, weighted_average_watts, kilojoules, device_watts, has_heartrate,
    average_heartrate, max_heartrate, elev_high, elev_low, upload_id_str, external_id,
    pr_count, total_photo_count, suffer_score"""

LAP_FIELDS_SQL = """id, activity.id AS activity, athlete.id AS athlete, lap_index, split, start_index,
    end_index, moving_time, start_date_local, distance, average_speed, max_speed,
    total_elevation_gain, average_cadence, average_watts, average_heartrate, max_heartrate,
    pace_zone"""

ACTIVITIES_CTE = f"""
WITH activities AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {ACTIVITY_FIELDS_SQL}, fetched_at, landed_file, "position",
           row_number() OVER (PARTITION BY id ORDER BY fetched_at, landed_file, "position") AS rn
    FROM activity_feed WHERE id IS NOT NULL) t
  WHERE rn = 1
),
labelled AS (
  SELECT *,
    coalesce(string_split(name, ' - ')[1], 'None') AS week_label,
    coalesce(string_split(name, ' - ')[2], 'None') AS session_label,
    coalesce(string_split(name, ' - ')[3], 'None') AS plan_label,
    coalesce(string_split(name, ' - ')[4], 'None') AS type_label,
    try_cast(start_date_local AS TIMESTAMP) AS start_local
  FROM activities
),
enriched AS (
  SELECT *,
    coalesce(try_cast(regexp_extract(week_label, 'S(\\d+)/(\\d+)', 1) AS INTEGER), 0) AS week_no,
    coalesce(try_cast(regexp_extract(week_label, 'S(\\d+)/(\\d+)', 2) AS INTEGER), 0) AS plan_weeks,
    coalesce(try_cast(regexp_extract(session_label, '(\\d+)/(\\d+)', 1) AS INTEGER), 0) AS session_no,
    coalesce(try_cast(regexp_extract(session_label, '(\\d+)/(\\d+)', 2) AS INTEGER), 0) AS sessions_per_week,
    CASE WHEN plan_label IN ('None', '') THEN NULL ELSE plan_label END AS plan_view,
    CASE WHEN type_label IN ('None', '') THEN NULL ELSE type_label END AS type_view,
    CASE WHEN start_local IS NOT NULL THEN try_cast(split_part(start_date_local, 'T', 1) AS DATE) END AS start_day,
    round_even(average_speed * 3.6 * 100, 0) / 100 AS speed_kmh
  FROM labelled
),
plan_first_use AS (
  SELECT athlete, plan_label, min(start_local) AS first_start FROM enriched GROUP BY ALL
),
plan_numbers AS (
  SELECT athlete, plan_label,
    CAST(row_number() OVER (PARTITION BY athlete ORDER BY first_start ASC NULLS LAST, plan_label) AS INTEGER) AS plan_id
  FROM plan_first_use
),
planned AS (
  SELECT e.*, p.plan_id FROM enriched e
  LEFT JOIN plan_numbers p ON e.athlete IS NOT DISTINCT FROM p.athlete AND e.plan_label = p.plan_label
)"""


def activities_with(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The activities with labels, week and session numbers, start and read-view plan and type."""
    df = acts.labelled_activities(spark, root, sorted(set(columns) | {"start_date_local"}))
    df = acts.with_start(df)
    return df.withColumns(
        {
            "plan_view": F.when(~F.col("plan_name").isin("None", ""), F.col("plan_name")),
            "type_view": F.when(~F.col("session_type").isin("None", ""), F.col("session_type")),
        }
    )


def planned_activities(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """:func:`activities_with` plus ``plan_id`` (one id per athlete and plan name)."""
    return assign_plan_ids(activities_with(spark, root, columns))
