"""Sessions across both accounts, and the best times inside runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activities as acts
from ..operators import sessions, stretches
from ..operators.dedup import first_by_arrival
from ..operators.merge import laps_of
from ..schemas import ARRIVAL_COLUMNS
from ..sources.store import read_table

#: Distances of personal bests in metres: 1, 5 and 10 km, half marathon and marathon.
TARGETS = [1000.0, 5000.0, 10000.0, 21097.5, 42195.0]


def merged_sessions(spark: SparkSession, root: str) -> DataFrame:
    """One table of the sessions in the activity feed and the watch listing, each session once."""
    feed = read_table(spark, root, "activity_feed").select(
        "id", F.col("athlete.id").alias("athlete"), F.col("start_date").try_cast("timestamp_ntz").alias("start_utc"),
        F.col("type").alias("sport"), "distance", F.col("moving_time").cast("double"), "average_heartrate", *ARRIVAL_COLUMNS,
    )
    watch = read_table(spark, root, "device_activities").dropDuplicates(["activityId"]).select(
        "activityId", "ownerId", F.col("startTimeGMT").try_cast("timestamp_ntz").alias("start_utc"),
        F.col("activityType.typeKey").alias("sport"), "distance", F.col("movingDuration").alias("moving_time"),
        F.col("averageHR").alias("average_heartrate"),
    )
    return sessions.merge_sessions(first_by_arrival(feed).drop(*ARRIVAL_COLUMNS), watch)


MERGED_SESSIONS_SQL = """
WITH feed AS (
  SELECT id, athlete.id AS athlete, try_cast(start_date AS TIMESTAMP) AS start_utc, type AS sport, distance,
    CAST(moving_time AS DOUBLE) AS moving_time, average_heartrate
  FROM activity_feed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, landed_file, "position") = 1
),
watch AS (
  SELECT DISTINCT ON (activityId) activityId, ownerId, try_cast(startTimeGMT AS TIMESTAMP) AS start_utc, activityType.typeKey AS sport,
    distance, movingDuration AS moving_time, averageHR AS average_heartrate
  FROM device_activities
),
pairs AS (
  SELECT id, activityId, athlete, ownerId, abs(epoch_us(f.start_utc) - epoch_us(w.start_utc)) AS gap
  FROM feed f JOIN watch w ON w.start_utc BETWEEN f.start_utc - INTERVAL 5 SECOND AND f.start_utc + INTERVAL 5 SECOND
    AND abs(f.distance - w.distance) <= 0.01 * greatest(f.distance, w.distance)
),
owners AS (
  SELECT ownerId, athlete AS owner FROM pairs WHERE athlete IS NOT NULL GROUP BY ownerId, athlete
  QUALIFY row_number() OVER (PARTITION BY ownerId ORDER BY count(*) DESC, athlete) = 1
),
matched AS (
  SELECT id, activityId FROM pairs JOIN owners USING (ownerId) WHERE athlete = owner
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY gap, activityId) = 1
    AND row_number() OVER (PARTITION BY activityId ORDER BY gap, id) = 1
)
SELECT CASE WHEN f.id IS NULL THEN 'watch' WHEN w.activityId IS NULL THEN 'feed' ELSE 'both' END AS source, f.id, w.activityId,
  CASE WHEN f.id IS NULL THEN o.owner ELSE f.athlete END AS athlete, coalesce(f.start_utc, w.start_utc) AS start_utc,
  coalesce(f.sport, w.sport) AS sport, coalesce(f.distance, w.distance) AS distance,
  coalesce(f.moving_time, w.moving_time) AS moving_time, coalesce(f.average_heartrate, w.average_heartrate) AS average_heartrate
FROM feed f LEFT JOIN matched USING (id) FULL JOIN watch w ON w.activityId = matched.activityId LEFT JOIN owners o ON o.ownerId = w.ownerId"""


def personal_bests(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's best times over the standard distances, found in the laps of all runs."""
    activities = acts.load_activities(spark, root, ["athlete", "type", "start_date_local"])
    runs = acts.with_start(activities.where((F.col("type") == "Run") & F.col("athlete").isNotNull()))
    laps = acts.load_laps(spark, root, ["activity", "lap_index", "distance", "moving_time"])
    return stretches.personal_bests(runs, laps_of(laps, runs), TARGETS)


PERSONAL_BESTS_SQL = """
WITH runs AS (
  SELECT id AS activity, athlete.id AS athlete, type,
    CASE WHEN try_cast(start_date_local AS TIMESTAMP) IS NOT NULL THEN try_cast(split_part(start_date_local, 'T', 1) AS DATE) END AS date
  FROM activity_feed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, landed_file, "position") = 1
),
laps AS (
  SELECT id, activity.id AS activity, lap_index, distance, moving_time FROM lap_feed WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, landed_file, "position") = 1
),
numbered AS (
  SELECT activity, athlete, date, distance, moving_time, coalesce(distance > 0 AND moving_time > 0, false) AS counts,
    row_number() OVER (PARTITION BY activity ORDER BY lap_index NULLS LAST, id) AS n
  FROM laps JOIN runs USING (activity) WHERE type = 'Run' AND athlete IS NOT NULL
),
stretches AS (
  SELECT a.activity, a.athlete, a.date, a.n, b.n AS last, sum(c.distance) AS metres, sum(c.moving_time) AS seconds
  FROM numbered a JOIN numbered b ON a.activity = b.activity AND b.n >= a.n
    JOIN numbered c ON c.activity = a.activity AND c.n BETWEEN a.n AND b.n
  GROUP BY ALL HAVING bool_and(c.counts)
),
shortest AS (
  SELECT activity, athlete, date, target_m, seconds * target_m / metres AS seconds
  FROM stretches, (SELECT unnest([1000.0, 5000.0, 10000.0, 21097.5, 42195.0])::DOUBLE AS target_m)
  WHERE metres >= target_m - 0.05
  QUALIFY row_number() OVER (PARTITION BY activity, n, target_m ORDER BY last) = 1
),
best AS (SELECT *, min(seconds) OVER (PARTITION BY athlete, target_m) AS best_time FROM shortest)
SELECT athlete, target_m, best_time, activity, date FROM best WHERE seconds <= best_time * (1 + 1e-9)
QUALIFY row_number() OVER (PARTITION BY athlete, target_m ORDER BY activity) = 1"""
