"""How training goes: sessions done, effort by pace zone, heart rate over time and fatigue within a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.zones import ZONE_COLUMNS
from ..operators import activities as acts
from ..operators import fitness
from ..operators.ordered import ordered_scan
from ..operators.zones import zone_totals
from .common import ACTIVITIES_CTE, activities_with
from .records import DEDUP_LAPS_SQL

PLAN = ["athlete", "plan_name"]
PLAN_WEEK = [*PLAN, "week_no"]


def _planned(spark: SparkSession, root: str) -> DataFrame:
    """Activities of a known athlete that belong to a plan."""
    df = activities_with(spark, root, ["athlete"]).withColumn("plan_name", F.col("plan_view"))
    return df.where(F.col("athlete").isNotNull() & F.col("plan_name").isNotNull())


def plan_week_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Share of each plan week's scheduled sessions that were done; weeks without any have a row too.

    Activities are first reduced to one row per session number, so a week with
    very many of them stays small in what follows.
    """
    planned = _planned(spark, root).where("week_no BETWEEN 1 AND plan_weeks AND sessions_per_week >= 1")
    sessions = planned.groupBy(*PLAN_WEEK, "session_no").agg(F.max("sessions_per_week").alias("per_week"))
    sessions = sessions.withColumn("scheduled", F.max("per_week").over(Window.partitionBy(*PLAN_WEEK)))
    trained = sessions.groupBy(*PLAN_WEEK).agg(
        F.max("scheduled").alias("week_scheduled"),
        F.count_if(F.col("session_no").between(F.lit(1), F.col("scheduled"))).alias("done"),
    )
    plans = trained.groupBy(*PLAN).agg(F.max("week_no").alias("latest"), F.max("week_scheduled").alias("plan_scheduled"))
    weeks = plans.select(*PLAN, "plan_scheduled", F.explode(F.sequence(F.lit(1), "latest")).alias("week_no"))
    scheduled, done = F.coalesce("week_scheduled", "plan_scheduled"), F.coalesce("done", F.lit(0))
    return weeks.join(trained, PLAN_WEEK, "left").select(
        *PLAN_WEEK, scheduled.alias("scheduled"), done.alias("done"), (done / scheduled).alias("compliance")
    )


PLAN_WEEK_COMPLIANCE_SQL = ACTIVITIES_CTE + """,
planned_sessions AS (
  SELECT athlete, plan_view AS plan_name, week_no, session_no, sessions_per_week FROM enriched
  WHERE athlete IS NOT NULL AND plan_view IS NOT NULL AND week_no BETWEEN 1 AND plan_weeks AND sessions_per_week >= 1
),
plans AS (
  SELECT athlete, plan_name, max(week_no) AS latest, max(sessions_per_week) AS per_week FROM planned_sessions GROUP BY ALL
),
weeks AS (
  SELECT athlete, plan_name, per_week, CAST(unnest(generate_series(1, latest)) AS INTEGER) AS week_no FROM plans
),
scheduled AS (
  SELECT w.athlete, w.plan_name, w.week_no, coalesce(max(s.sessions_per_week), any_value(w.per_week)) AS scheduled
  FROM weeks w LEFT JOIN planned_sessions s USING (athlete, plan_name, week_no) GROUP BY ALL
)
SELECT c.athlete, c.plan_name, c.week_no, c.scheduled,
  count(DISTINCT s.session_no) AS done, count(DISTINCT s.session_no) / c.scheduled AS compliance
FROM scheduled c LEFT JOIN planned_sessions s
  ON s.athlete = c.athlete AND s.plan_name = c.plan_name AND s.week_no = c.week_no AND s.session_no BETWEEN 1 AND c.scheduled
GROUP BY c.athlete, c.plan_name, c.week_no, c.scheduled"""


def zone_weekly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres in each pace zone per plan week, and how many activities have no laps to tell."""
    totals = zone_totals(acts.load_laps(spark, root, ["activity", "pace_zone", "distance"]))
    planned = _planned(spark, root).select("id", *PLAN_WEEK)
    joined = planned.join(totals, F.col("id") == F.col("activity"), "left")
    km = {**{z: f"{z}_km" for z in ZONE_COLUMNS}, "lap_distance": "lap_km"}
    return joined.groupBy(*PLAN_WEEK).agg(
        *[(F.coalesce(F.sum(metres), F.lit(0.0)) / 1000).alias(name) for metres, name in km.items()],
        F.count_if(F.col("activity").isNull()).alias("without_laps"),
    )


ZONE_WEEKLY_VOLUME_SQL = ACTIVITIES_CTE + f""",
laps AS ({DEDUP_LAPS_SQL}),
lapped AS (SELECT DISTINCT activity FROM laps),
volume AS (
  SELECT e.athlete, e.plan_view AS plan_name, e.week_no,
    {", ".join(f"coalesce(sum(l.distance) FILTER (WHERE l.pace_zone = {z}), 0.0) / 1000 AS z{z}_km" for z in range(1, 6))},
    coalesce(sum(l.distance), 0.0) / 1000 AS lap_km
  FROM enriched e LEFT JOIN laps l ON l.activity = e.id
  WHERE e.athlete IS NOT NULL AND e.plan_view IS NOT NULL GROUP BY ALL
),
missing AS (
  SELECT athlete, plan_view AS plan_name, week_no, count(*) FILTER (WHERE id NOT IN (SELECT activity FROM lapped WHERE activity IS NOT NULL)) AS without_laps
  FROM enriched GROUP BY ALL
)
SELECT v.*, m.without_laps FROM volume v JOIN missing m USING (athlete, plan_name, week_no)"""


def heartrate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly mean heart rate per athlete and session type, beside the pace of the same sessions."""
    df = activities_with(spark, root, ["athlete", "average_heartrate", "average_speed"])
    measured = df.where(
        F.col("athlete").isNotNull() & F.col("average_heartrate").isNotNull() & F.col("start_local").isNotNull() & F.col("type_view").isNotNull()
    )
    pace = acts.unit_columns()["average_pace"]
    return measured.groupBy(
        "athlete", F.col("type_view").alias("session_type"), F.date_trunc("week", "date").cast("date").alias("week_start")
    ).agg(F.count("*").alias("sessions"), F.avg("average_heartrate").alias("mean_heartrate"), F.avg(pace).alias("mean_pace"))


HEARTRATE_TREND_SQL = ACTIVITIES_CTE + """
SELECT athlete, type_view AS session_type, CAST(date_trunc('week', start_day) AS DATE) AS week_start, count(*) AS sessions,
  avg(average_heartrate) AS mean_heartrate, avg(CASE WHEN speed_kmh <> 0 THEN 60.0 / speed_kmh END) AS mean_pace
FROM enriched
WHERE athlete IS NOT NULL AND average_heartrate IS NOT NULL AND start_local IS NOT NULL AND type_view IS NOT NULL
GROUP BY ALL"""


def lap_pace_drift(spark: SparkSession, root: str) -> DataFrame:
    """Pace and heart rate of the last half of an activity's laps against the first half.

    The middle lap of an odd number is in neither half. A pace change above 1 means slower.
    """
    laps = acts.load_laps(spark, root, ["activity", "lap_index", "distance", "moving_time", "average_heartrate"])
    laps = laps.where("activity IS NOT NULL AND distance > 0 AND moving_time > 0").withColumn("lap", F.lit(1.0))
    order = [F.col("lap_index").asc_nulls_last(), F.col("id").asc()]
    ranked = ordered_scan(laps, ["activity"], order, rank="place", value="lap", total="laps").where("laps >= 2")
    half = F.floor(F.col("laps") / 2)
    halves = {"first": F.col("place") <= half, "last": F.col("place") > F.col("laps") - half}
    beating = F.col("average_heartrate") > 0
    sums = [F.max("laps").cast("long").alias("laps")]
    for name, inside in halves.items():
        minutes, km = F.sum(F.when(inside, F.col("moving_time"))) / 60, F.sum(F.when(inside, F.col("distance"))) / 1000
        beats = F.sum(F.when(inside & beating, F.col("average_heartrate") * F.col("moving_time")))
        sums += [(minutes / km).alias(f"{name}_pace"), (beats / F.sum(F.when(inside & beating, F.col("moving_time")))).alias(f"{name}_heartrate")]
    drift = ranked.groupBy("activity").agg(*sums)
    activities = acts.load_activities(spark, root, ["athlete"]).select("id", "athlete")
    return activities.join(drift, F.col("id") == F.col("activity")).select(
        "id", "athlete", "laps", "first_pace", "last_pace",
        (F.col("last_pace") / F.col("first_pace")).alias("pace_change"),
        (F.col("last_heartrate") / F.col("first_heartrate")).alias("heartrate_change"),
    )


LAP_PACE_DRIFT_SQL = ACTIVITIES_CTE + f""",
laps AS ({DEDUP_LAPS_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY activity ORDER BY lap_index NULLS LAST, id) AS place, count(*) OVER (PARTITION BY activity) AS n
  FROM laps WHERE distance > 0 AND moving_time > 0
),
halves AS (
  SELECT *, CASE WHEN place <= n // 2 THEN 1 WHEN place > n - n // 2 THEN 2 END AS half FROM ranked WHERE n >= 2
),
sums AS (
  SELECT activity, half, any_value(n) AS n, sum(moving_time) / 60 / (sum(distance) / 1000) AS pace,
    sum(average_heartrate * moving_time) FILTER (WHERE average_heartrate > 0) / sum(moving_time) FILTER (WHERE average_heartrate > 0) AS heartrate
  FROM halves WHERE half IS NOT NULL GROUP BY activity, half
)
SELECT a.id, a.athlete, f.n AS laps, f.pace AS first_pace, l.pace AS last_pace, l.pace / f.pace AS pace_change,
  l.heartrate / f.heartrate AS heartrate_change
FROM activities a JOIN sums f ON f.activity = a.id AND f.half = 1 JOIN sums l ON l.activity = a.id AND l.half = 2"""


def weekly_load_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Distance and intensity per athlete and calendar week, with an alert where the distance jumps.

    A week is on alert if it has over 1.5 times the mean distance of the four
    weeks before. Weeks without training have a row and count as 0.
    """
    df = activities_with(spark, root, ["athlete", "distance", "suffer_score"])
    trained = (
        df.where(F.col("athlete").isNotNull() & F.col("start_local").isNotNull())
        .groupBy("athlete", F.date_trunc("week", "date").cast("date").alias("week_start"))
        .agg(F.count("*").alias("n"), F.sum("distance").alias("metres"), F.sum("suffer_score").alias("effort"))
    )
    spans = trained.groupBy("athlete").agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    weeks = spans.select("athlete", F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    loads = weeks.join(trained, ["athlete", "week_start"], "left").select(
        "athlete", "week_start",
        F.coalesce("n", F.lit(0)).alias("activities"),
        (F.coalesce("metres", F.lit(0.0)) / 1000).alias("distance_km"),
        F.coalesce("effort", F.lit(0.0)).alias("intensity"),
    )
    before = Window.partitionBy("athlete").orderBy("week_start").rowsBetween(-4, -1)
    baseline = F.when(F.count("*").over(before) == 4, F.avg("distance_km").over(before))
    alert = F.coalesce(F.col("distance_km") > 1.5 * F.col("baseline_km"), F.lit(False))
    return loads.withColumn("baseline_km", baseline).withColumn("alert", alert)


WEEKLY_LOAD_ALERTS_SQL = ACTIVITIES_CTE + """,
trained AS (
  SELECT athlete, CAST(date_trunc('week', start_day) AS DATE) AS week_start, distance, suffer_score
  FROM enriched WHERE athlete IS NOT NULL AND start_local IS NOT NULL
),
weeks AS (
  SELECT athlete, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS)) AS DATE) AS week_start
  FROM trained GROUP BY athlete
),
loads AS (
  SELECT w.athlete, w.week_start, count(t.athlete) AS activities, coalesce(sum(t.distance), 0.0) / 1000 AS distance_km,
    coalesce(sum(t.suffer_score), 0.0) AS intensity
  FROM weeks w LEFT JOIN trained t USING (athlete, week_start) GROUP BY ALL
),
compared AS (
  SELECT l.*, (SELECT CASE WHEN count(*) = 4 THEN avg(b.distance_km) END FROM loads b
    WHERE b.athlete = l.athlete AND b.week_start < l.week_start AND b.week_start >= l.week_start - INTERVAL 28 DAYS) AS baseline_km
  FROM loads l
)
SELECT *, coalesce(distance_km > 1.5 * baseline_km, false) AS alert FROM compared"""


def training_load(spark: SparkSession, root: str) -> DataFrame:
    """Fitness, fatigue and form of each athlete on every day, from the effort scores of all activities."""
    return fitness.training_load(acts.with_start(acts.load_activities(spark, root, ["athlete", "start_date_local", "suffer_score"])))


TRAINING_LOAD_SQL = ACTIVITIES_CTE + """,
daily AS (
  SELECT athlete, start_day AS date, coalesce(sum(suffer_score), 0.0) AS load FROM enriched
  WHERE athlete IS NOT NULL AND start_day IS NOT NULL GROUP BY ALL
),
days AS (
  SELECT athlete, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM daily GROUP BY athlete
),
earlier AS (
  SELECT d.athlete, d.date, l.load, d.date - l.date AS age FROM days d JOIN daily l ON l.athlete = d.athlete AND l.date <= d.date
)
SELECT athlete, date, coalesce(sum(load) FILTER (age = 0), 0.0) AS load,
  sum(load / 42 * pow(41 / 42, age)) AS fitness, sum(load / 7 * pow(6 / 7, age)) AS fatigue,
  coalesce(sum(load / 42 * pow(41 / 42, age - 1) - load / 7 * pow(6 / 7, age - 1)) FILTER (age > 0), 0.0) AS form
FROM earlier GROUP BY athlete, date"""
