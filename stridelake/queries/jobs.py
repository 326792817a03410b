"""The transform, sync, backfill and CSV exchange jobs as queries.

Jobs that write take a fresh output store in the shared checkpoint folder
and return what they wrote, read back from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import scratch_path
from ..operators import activities as acts
from ..operators.corrections import apply_deletions, apply_patches
from ..operators.dedup import first_by_arrival
from ..operators.weekly import weekly_volume
from ..plans import sync
from ..plans.transform import STORED_COLUMNS, TRANSFORMED_COLUMNS, transform_activities as transform_activities_job
from ..plans.transform import transform_laps as transform_laps_job
from ..sources import csv_exchange as csv
from ..sources.feeds import read_activity_records, read_lap_records
from ..sources.snapshots import publish
from ..sources.store import read_table, table_path
from .common import ACTIVITIES_CTE
from .derived import APPLY_PATCHES_SQL, LAPS_CTE, ZONE_SHARES_SQL


def transform_laps(spark: SparkSession, root: str) -> DataFrame:
    """The lap transform: first copy per lap id, the 18 lap fields and zone distances."""
    return transform_laps_job(read_lap_records(spark, root))


TRANSFORM_LAPS_SQL = LAPS_CTE + """
SELECT * EXCLUDE (fetched_at, landed_file, "position") FROM zoned"""


def transform_activities(spark: SparkSession, root: str) -> DataFrame:
    """The activity transform over all activities and laps of the feeds."""
    activities = first_by_arrival(read_activity_records(spark, root))
    laps = transform_laps_job(read_lap_records(spark, root))
    return transform_activities_job(activities, laps)


_LAP_SHARES = LAPS_CTE.replace("WITH laps AS", "laps AS")

TRANSFORMED_SQL = ACTIVITIES_CTE + "," + _LAP_SHARES + """,
shares AS (""" + ZONE_SHARES_SQL + """),
transformed AS (
  SELECT p.id, p.athlete, p.name, p.type, p.start_date_local, p.distance / 1000 AS distance, p.moving_time,
    p.total_elevation_gain, p.sport_type, p.workout_type, p.timezone, p.utc_offset, p.achievement_count,
    p.kudos_count, p.comment_count, p.speed_kmh AS average_speed, p.max_speed, p.average_cadence,
    p.average_watts, p.max_watts, p.weighted_average_watts, p.kilojoules, p.device_watts, p.has_heartrate,
    p.average_heartrate, p.max_heartrate, p.elev_high, p.elev_low, p.upload_id_str, p.external_id,
    p.pr_count, p.total_photo_count, p.suffer_score,
    p.week_label, p.session_label, p.plan_label AS plan_name, p.type_label AS session_type,
    CASE WHEN p.speed_kmh <> 0 THEN 60.0 / p.speed_kmh END AS average_pace,
    p.moving_time / 60 AS moving_time_minute, p.moving_time / 60 / 60 AS moving_time_hour,
    p.week_no, p.plan_weeks, p.session_no, p.sessions_per_week, p.plan_id,
    s.z1, s.z1_pct, s.z2, s.z2_pct, s.z3, s.z3_pct, s.z4, s.z4_pct, s.z5, s.z5_pct,
    p.fetched_at, p.landed_file, p."position"
  FROM planned p LEFT JOIN shares s ON p.id = s.activity
)"""

TRANSFORM_ACTIVITIES_SQL = TRANSFORMED_SQL + """
SELECT * EXCLUDE (fetched_at, landed_file, "position") FROM transformed"""


def incremental_sync(spark: SparkSession, root: str) -> DataFrame:
    """The sync of the feeds under ``root`` into a new store, with ``seen_ids`` as the ledger.

    Returns the stored activity table of the published snapshot (empty when
    nothing was new, since then nothing is written).
    """
    store = scratch_path(spark, "store")
    snap = sync.incremental_sync(spark, root, store, ledger_path=table_path(root, "seen_ids"))
    if snap is None:
        return spark.createDataFrame([], sync.STORED_ACTIVITY_TABLE).select(*STORED_COLUMNS)
    return sync.read_stored_activities(spark, snap)


STORED_WEEKLY_SQL = """
SELECT * EXCLUDE (fetched_at, landed_file, "position"),
  CASE WHEN distance IS NOT NULL THEN sum(distance) OVER (
    PARTITION BY athlete, plan_id, week_no ORDER BY session_no, fetched_at, landed_file, "position"
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumul_weekly_volume,
  coalesce(sum(distance) OVER (PARTITION BY athlete, plan_id, week_no), 0.0) AS total_weekly_volume"""

INCREMENTAL_SYNC_SQL = (
    TRANSFORMED_SQL.replace("FROM activity_feed WHERE id IS NOT NULL) t", "FROM activity_feed WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM seen_ids)) t")
    + STORED_WEEKLY_SQL
    + " FROM transformed"
)


def backfill(spark: SparkSession, root: str) -> DataFrame:
    """All history recomputed from the raw feeds, published as a new snapshot and read back."""
    store = scratch_path(spark, "store")
    snap = sync.backfill(spark, root, store)
    return sync.read_stored_activities(spark, snap)


BACKFILL_SQL = TRANSFORMED_SQL + STORED_WEEKLY_SQL + " FROM transformed"


def csv_exchange(spark: SparkSession, root: str) -> DataFrame:
    """The backfilled activity table written as header CSV to a new path and read back typed."""
    stored = backfill(spark, root)
    out = scratch_path(spark, "csv")
    csv.write_csv(stored, out)
    return csv.read_csv(spark, out, stored.schema)


def corrected_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored history with all manual corrections, its plan weeks and volumes derived anew.

    Written as a new snapshot; the landed feed stays as it is. Plan names and
    plan ids match one to one, so weeks are told apart by the name.
    """
    fixes = read_table(spark, root, "activity_fixes")
    activities = acts.load_activities(spark, root, ["athlete", "name", "type", "workout_type", "distance", "moving_time"])
    corrected = acts.with_week_session(acts.with_labels(apply_patches(apply_deletions(activities, fixes), fixes)))
    metres = F.nanvl("distance", F.lit(None).cast("double"))
    history = weekly_volume(corrected.withColumn("distance_km", metres / 1000), plan="plan_name").select(
        "id", "athlete", "name", "type", "workout_type", F.col("distance_km").alias("distance"), "moving_time",
        "plan_name", "session_type", "week_no", "session_no", "cumul_weekly_volume", "total_weekly_volume",
    )
    snapshot = publish(spark, scratch_path(spark, "corrected-history"), {"activities": history})
    return spark.read.schema(history.schema).parquet(f"{snapshot}/activities")


CORRECTED_HISTORY_SQL = f"""
WITH stored AS ({ACTIVITIES_CTE}
  SELECT id, athlete, fetched_at, landed_file, "position" FROM activities
  WHERE id NOT IN (SELECT activity_id FROM activity_fixes WHERE action = 'delete')),
corrected AS ({APPLY_PATCHES_SQL}),
history AS (
  SELECT s.*, c.name, c.type, c.workout_type, c.moving_time, CASE WHEN NOT isnan(c.distance) THEN c.distance / 1000 END AS distance,
    coalesce(string_split(c.name, ' - ')[3], 'None') AS plan_name, coalesce(string_split(c.name, ' - ')[4], 'None') AS session_type,
    coalesce(try_cast(regexp_extract(string_split(c.name, ' - ')[1], 'S(\\d+)/(\\d+)', 1) AS INTEGER), 0) AS week_no,
    coalesce(try_cast(regexp_extract(string_split(c.name, ' - ')[2], '(\\d+)/(\\d+)', 1) AS INTEGER), 0) AS session_no
  FROM stored s JOIN corrected c USING (id)
)
SELECT id, athlete, name, type, workout_type, distance, moving_time, plan_name, session_type, week_no, session_no,
  CASE WHEN distance IS NOT NULL THEN sum(distance) OVER (PARTITION BY athlete, plan_name, week_no
    ORDER BY session_no, fetched_at, landed_file, "position" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumul_weekly_volume,
  coalesce(sum(distance) OVER (PARTITION BY athlete, plan_name, week_no), 0.0) AS total_weekly_volume
FROM history"""
