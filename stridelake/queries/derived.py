"""Per-activity and per-lap derived columns: titles, units, start times, zones, plan ids, corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions import calendar
from ..operators import activities as acts
from ..operators import corrections, zones
from ..operators.plans import assign_plan_ids_shared as shared_plan_ids
from ..operators.plans import map_plan_aliases
from ..operators.title_fixes import title_fixes as corrected_titles
from ..sources.store import read_table
from .common import ACTIVITIES_CTE, activities_with, planned_activities


def split_title(spark: SparkSession, root: str) -> DataFrame:
    """The four stored title labels of each activity, sentinels kept."""
    df = acts.with_labels(acts.load_activities(spark, root, ["athlete", "name"]))
    return df.select("id", "athlete", "name", "week_label", "session_label", "plan_name", "session_type")


SPLIT_TITLE_SQL = ACTIVITIES_CTE + """
SELECT id, athlete, name, week_label, session_label, plan_label AS plan_name, type_label AS session_type
FROM labelled"""


def title_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Corrected titles for activities that miss the naming convention by dashes, spaces, letter case or Unicode form."""
    return corrected_titles(acts.load_activities(spark, root, ["athlete", "name"]))


def parse_week_session(spark: SparkSession, root: str) -> DataFrame:
    """Plan week, plan length, session number and sessions per week parsed from the labels."""
    df = acts.labelled_activities(spark, root, ["name"])
    return df.select("id", "week_no", "plan_weeks", "session_no", "sessions_per_week")


PARSE_WEEK_SESSION_SQL = ACTIVITIES_CTE + """
SELECT id, week_no, plan_weeks, session_no, sessions_per_week FROM enriched"""


def activity_units(spark: SparkSession, root: str) -> DataFrame:
    """Distance in km, rounded km/h, pace from the rounded speed, and moving time in minutes and hours."""
    df = acts.load_activities(spark, root, ["distance", "average_speed", "moving_time"])
    return df.withColumns(acts.unit_columns()).select(
        "id", "distance_km", "speed_kmh", "average_pace", "moving_time_minute", "moving_time_hour"
    )


ACTIVITY_UNITS_SQL = ACTIVITIES_CTE + """
SELECT id, distance / 1000 AS distance_km, speed_kmh,
  CASE WHEN speed_kmh <> 0 THEN 60.0 / speed_kmh END AS average_pace,
  moving_time / 60 AS moving_time_minute, moving_time / 60 / 60 AS moving_time_hour
FROM enriched"""


def parse_start(spark: SparkSession, root: str) -> DataFrame:
    """Wall-clock start, local date and calendar parts of each activity."""
    df = acts.with_start(acts.load_activities(spark, root, ["start_date_local"]))
    return df.select("id", "start_local", "date", *calendar.calendar_parts(F.col("date")))


PARSE_START_SQL = ACTIVITIES_CTE + """
SELECT id, start_local, start_day AS date, CAST(isodow(start_day) - 1 AS INTEGER) AS weekday,
  CAST(year(start_day) AS INTEGER) AS year, CAST(month(start_day) AS INTEGER) AS month,
  CAST(day(start_day) AS INTEGER) AS day_of_month
FROM enriched"""


def fill_workout_type(spark: SparkSession, root: str) -> DataFrame:
    """Workout type with missing values filled with 0."""
    df = acts.load_activities(spark, root, ["workout_type"])
    return corrections.fill_constant(df, {"workout_type": 0}).select("id", "workout_type")


FILL_WORKOUT_TYPE_SQL = ACTIVITIES_CTE + """
SELECT id, coalesce(workout_type, 0) AS workout_type FROM activities"""


def drop_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    """Activities whose title carries both a week and a session label."""
    df = acts.with_labels(acts.load_activities(spark, root, ["name"]))
    return corrections.drop_unlabelled(df).select("id", "week_label", "session_label")


DROP_UNLABELLED_SQL = ACTIVITIES_CTE + """
SELECT id, week_label, session_label FROM labelled
WHERE week_label NOT IN ('None', '') AND session_label NOT IN ('None', '')"""


def lap_zone_distance(spark: SparkSession, root: str) -> DataFrame:
    """Each lap's distance in the column of its pace zone."""
    laps = acts.load_laps(spark, root, ["activity", "pace_zone", "distance"])
    return zones.with_zone_distances(laps).select("id", "activity", "pace_zone", "distance", "z1", "z2", "z3", "z4", "z5")


LAPS_CTE = """
WITH laps AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT """ + """id, activity.id AS activity, athlete.id AS athlete, lap_index, split, start_index,
      end_index, moving_time, start_date_local, distance, average_speed, max_speed,
      total_elevation_gain, average_cadence, average_watts, average_heartrate, max_heartrate,
      pace_zone, fetched_at, landed_file, "position",
      row_number() OVER (PARTITION BY id ORDER BY fetched_at, landed_file, "position") AS rn
    FROM lap_feed WHERE id IS NOT NULL) t
  WHERE rn = 1
),
zoned AS (
  SELECT *,
    CASE WHEN pace_zone = 1 THEN distance ELSE 0.0 END AS z1,
    CASE WHEN pace_zone = 2 THEN distance ELSE 0.0 END AS z2,
    CASE WHEN pace_zone = 3 THEN distance ELSE 0.0 END AS z3,
    CASE WHEN pace_zone = 4 THEN distance ELSE 0.0 END AS z4,
    CASE WHEN pace_zone = 5 THEN distance ELSE 0.0 END AS z5
  FROM laps
),
zone_totals AS (
  SELECT activity,
    coalesce(sum(z1), 0.0) AS z1, coalesce(sum(z2), 0.0) AS z2, coalesce(sum(z3), 0.0) AS z3,
    coalesce(sum(z4), 0.0) AS z4, coalesce(sum(z5), 0.0) AS z5,
    coalesce(sum(distance), 0.0) AS lap_distance,
    arg_min(start_date_local, (fetched_at, landed_file, "position")) FILTER (WHERE start_date_local IS NOT NULL) AS first_start
  FROM zoned GROUP BY activity
)"""

LAP_ZONE_DISTANCE_SQL = LAPS_CTE + """
SELECT id, activity, pace_zone, distance, z1, z2, z3, z4, z5 FROM zoned"""


def zone_totals(spark: SparkSession, root: str) -> DataFrame:
    """Zone distances and lap distance summed per activity, in metres."""
    laps = acts.load_laps(spark, root, ["activity", "pace_zone", "distance"])
    return zones.zone_totals(laps).select("activity", "z1", "z2", "z3", "z4", "z5", "lap_distance")


ZONE_TOTALS_SQL = LAPS_CTE + """
SELECT activity, z1, z2, z3, z4, z5, lap_distance FROM zone_totals"""


def zone_totals_first_start(spark: SparkSession, root: str) -> DataFrame:
    """Zone totals plus the start text of each activity's first lap that has one."""
    laps = acts.load_laps(spark, root, ["activity", "pace_zone", "distance", "start_date_local"])
    return zones.zone_totals(laps, first_start=True).select(
        "activity", "z1", "z2", "z3", "z4", "z5", "lap_distance", "first_start"
    )


ZONE_TOTALS_FIRST_START_SQL = LAPS_CTE + """
SELECT activity, z1, z2, z3, z4, z5, lap_distance, first_start FROM zone_totals"""


def activity_zone_shares(spark: SparkSession, root: str) -> DataFrame:
    """Zone distances and shares of lap distance on every activity; null without laps."""
    activities = acts.load_activities(spark, root, ["id"])
    laps = acts.load_laps(spark, root, ["activity", "pace_zone", "distance"])
    return zones.attach_zone_shares(activities, laps).select("id", *zones.ZONE_SHARE_COLUMNS)


ZONE_SHARES_SQL = """
  SELECT activity,
    z1, CASE WHEN lap_distance <> 0 THEN z1 / lap_distance * 100 END AS z1_pct,
    z2, CASE WHEN lap_distance <> 0 THEN z2 / lap_distance * 100 END AS z2_pct,
    z3, CASE WHEN lap_distance <> 0 THEN z3 / lap_distance * 100 END AS z3_pct,
    z4, CASE WHEN lap_distance <> 0 THEN z4 / lap_distance * 100 END AS z4_pct,
    z5, CASE WHEN lap_distance <> 0 THEN z5 / lap_distance * 100 END AS z5_pct
  FROM zone_totals"""

ACTIVITY_ZONE_SHARES_SQL = LAPS_CTE + """,
shares AS (""" + ZONE_SHARES_SQL + """),
activities AS (
  SELECT DISTINCT id FROM activity_feed WHERE id IS NOT NULL
)
SELECT a.id, s.z1, s.z1_pct, s.z2, s.z2_pct, s.z3, s.z3_pct, s.z4, s.z4_pct, s.z5, s.z5_pct
FROM activities a LEFT JOIN shares s ON a.id = s.activity"""


def assign_plan_ids(spark: SparkSession, root: str) -> DataFrame:
    """One plan id per athlete and plan name, numbered by first use."""
    return planned_activities(spark, root, ["athlete", "name"]).select("id", "athlete", "plan_name", "plan_id")


ASSIGN_PLAN_IDS_SQL = ACTIVITIES_CTE + """
SELECT id, athlete, plan_label AS plan_name, plan_id FROM planned"""


def assign_plan_ids_shared(spark: SparkSession, root: str) -> DataFrame:
    """Plan ids by the batch-by-batch lookup rule, batches being the sync times."""
    df = acts.with_labels(acts.load_activities(spark, root, ["athlete", "name"]))
    return shared_plan_ids(df).select("id", "athlete", "plan_name", "plan_id")



ASSIGN_PLAN_IDS_SHARED_SQL = ACTIVITIES_CTE + """,
named AS (
  SELECT id, athlete, plan_label, fetched_at AS batch, plan_label NOT IN ('None', '') AS real_name FROM labelled
),
first_batch AS (
  SELECT athlete, plan_label, min(batch) AS first_batch FROM named WHERE real_name GROUP BY ALL
),
tagged AS (
  SELECT n.*, CASE WHEN n.real_name THEN f.first_batch ELSE n.batch END AS id_batch
  FROM named n LEFT JOIN first_batch f
    ON n.athlete IS NOT DISTINCT FROM f.athlete AND n.plan_label = f.plan_label
),
ranks AS (
  SELECT athlete, id_batch, CAST(row_number() OVER (PARTITION BY athlete ORDER BY id_batch) AS INTEGER) AS plan_id
  FROM (SELECT DISTINCT athlete, id_batch FROM tagged)
)
SELECT t.id, t.athlete, t.plan_label AS plan_name, r.plan_id
FROM tagged t JOIN ranks r ON t.athlete IS NOT DISTINCT FROM r.athlete AND t.id_batch = r.id_batch"""


def map_plan_aliases_query(spark: SparkSession, root: str) -> DataFrame:
    """Curated plan id of each activity's plan name through the alias table."""
    df = acts.with_labels(acts.load_activities(spark, root, ["name"]))
    mapped = map_plan_aliases(df, read_table(spark, root, "plan_aliases"))
    return mapped.select("id", F.when(~F.col("plan_name").isin("None", ""), F.col("plan_name")).alias("plan_name"), "alias_id")


MAP_PLAN_ALIASES_SQL = ACTIVITIES_CTE + """
SELECT e.id, e.plan_view AS plan_name, a.plan_id AS alias_id
FROM enriched e LEFT JOIN plan_aliases a ON e.plan_view = a.plan_name"""


def apply_deletions(spark: SparkSession, root: str) -> DataFrame:
    """Activities without a manual deletion."""
    df = acts.load_activities(spark, root)
    kept = corrections.apply_deletions(df, read_table(spark, root, "activity_fixes"))
    return kept.select(*schemas.names(schemas.ACTIVITY))


APPLY_DELETIONS_SQL = ACTIVITIES_CTE + """
SELECT * EXCLUDE (fetched_at, landed_file, "position") FROM activities
WHERE id NOT IN (SELECT activity_id FROM activity_fixes WHERE action = 'delete')"""


def apply_patches(spark: SparkSession, root: str) -> DataFrame:
    """Activities with the latest manual correction of each field applied."""
    df = acts.load_activities(spark, root, list(corrections.PATCHABLE))
    patched = corrections.apply_patches(df, read_table(spark, root, "activity_fixes"))
    return patched.select("id", "name", "distance", "type", "workout_type", "moving_time")


APPLY_PATCHES_SQL = ACTIVITIES_CTE + """,
latest AS (
  SELECT activity_id, field, arg_max(value, (noted_at, fix_id)) AS value
  FROM activity_fixes WHERE action = 'set' AND field IN ('name', 'distance', 'type', 'workout_type', 'moving_time')
  GROUP BY ALL
),
wide AS (
  SELECT activity_id,
    bool_or(field = 'name') AS has_name, max(value) FILTER (WHERE field = 'name') AS v_name,
    bool_or(field = 'distance') AS has_distance, max(value) FILTER (WHERE field = 'distance') AS v_distance,
    bool_or(field = 'type') AS has_type, max(value) FILTER (WHERE field = 'type') AS v_type,
    bool_or(field = 'workout_type') AS has_workout_type, max(value) FILTER (WHERE field = 'workout_type') AS v_workout_type,
    bool_or(field = 'moving_time') AS has_moving_time, max(value) FILTER (WHERE field = 'moving_time') AS v_moving_time
  FROM latest GROUP BY activity_id
)
SELECT a.id,
  CASE WHEN w.has_name THEN w.v_name ELSE a.name END AS name,
  CASE WHEN w.has_distance THEN try_cast(trim(w.v_distance) AS DOUBLE) ELSE a.distance END AS distance,
  CASE WHEN w.has_type THEN w.v_type ELSE a.type END AS type,
  CASE WHEN w.has_workout_type THEN try_cast(trim(w.v_workout_type) AS INTEGER) ELSE a.workout_type END AS workout_type,
  CASE WHEN w.has_moving_time THEN try_cast(trim(w.v_moving_time) AS BIGINT) ELSE a.moving_time END AS moving_time
FROM activities a LEFT JOIN wide w ON a.id = w.activity_id"""
