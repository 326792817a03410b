"""Dashboard and analysis queries: weekly summary, KPIs, period selector, charts' data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import summaries
from ..operators.activities import unit_columns
from ..operators.summaries import DEFAULT_PERIOD, DEFAULT_PLANS
from .common import ACTIVITIES_CTE, activities_with
from .weekly import WEEKLY_SQL, weekly_activities

_SUMMARY_INPUT = ["athlete", "name", "distance", "total_elevation_gain", "moving_time", "average_speed", "suffer_score"]


def analysis_view(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Activities as the analyses see them: read-view plan and type, km, km/h and start fields."""
    df = activities_with(spark, root, columns)
    units = unit_columns()
    extra = {}
    if "distance" in columns:
        extra["distance_km"] = units["distance_km"]
    if "average_speed" in columns:
        extra["speed_kmh"] = units["speed_kmh"]
    return df.withColumns(extra).drop("plan_name", "session_type").withColumnsRenamed(
        {"plan_view": "plan_name", "type_view": "session_type"}
    )


def weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly summary per athlete, plan name and plan week."""
    return summaries.weekly_summary(analysis_view(spark, root, _SUMMARY_INPUT))


SUMMARY_COLUMNS_SQL = """
  min(start_day) AS date,
  coalesce(sum(distance / 1000), 0.0) AS total_weekly_volume,
  coalesce(sum(total_elevation_gain), 0.0) AS total_weekly_elevation,
  CAST(coalesce(sum(moving_time), 0) AS BIGINT) AS total_weekly_time,
  avg(speed_kmh) AS average_weekly_speed,
  count(id) AS total_weekly_activities,
  coalesce(sum(suffer_score), 0.0) AS intensity"""

WEEKLY_SUMMARY_SQL = ACTIVITIES_CTE + f"""
SELECT athlete, plan_view AS plan_name, week_no, {SUMMARY_COLUMNS_SQL}
FROM enriched WHERE plan_view IS NOT NULL
GROUP BY athlete, plan_view, week_no"""

SELECTION_SQL = """(plan_view IN ('Prépa Marathon', 'Objectif 10K') OR plan_view IS NULL)
  AND start_day BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'"""


def selected_activities(
    spark: SparkSession, root: str, plans: Sequence[str | None], lo: dt.date, hi: dt.date, with_weekly: bool = False
) -> DataFrame:
    """Activities of the chosen plans within ``[lo, hi]``, optionally with their stored weekly total."""
    if with_weekly:
        weekly = weekly_activities(spark, root).select("id", "total_weekly_volume")
        base = analysis_view(spark, root, _SUMMARY_INPUT).join(weekly, "id", "left")
    else:
        base = analysis_view(spark, root, _SUMMARY_INPUT)
    return summaries.select_plans_period(base, plans, lo, hi)


def plan_period_filter(spark: SparkSession, root: str) -> DataFrame:
    """Activities of the default plans within the default period."""
    sel = selected_activities(spark, root, DEFAULT_PLANS, *DEFAULT_PERIOD)
    return sel.select("id", "athlete", "plan_name", "date", "distance_km")


PLAN_PERIOD_FILTER_SQL = ACTIVITIES_CTE + f"""
SELECT id, athlete, plan_view AS plan_name, start_day AS date, distance / 1000 AS distance_km
FROM enriched WHERE {SELECTION_SQL}"""


def kpi_weekly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Mean stored weekly total over the selected activities, per athlete."""
    sel = selected_activities(spark, root, DEFAULT_PLANS, *DEFAULT_PERIOD, with_weekly=True)
    return summaries.kpi_weekly_volume(sel)


KPI_SQL = WEEKLY_SQL + f""",
selected AS (
  SELECT w.* FROM weekly w
  WHERE (w.plan_view IN ('Prépa Marathon', 'Objectif 10K') OR w.plan_view IS NULL)
    AND w.start_day BETWEEN DATE '2021-01-01' AND DATE '2022-12-31'
),
kpis AS (
  SELECT athlete,
    round_even(avg(total_weekly_volume) * 100, 0) / 100 AS kpi_weekly_volume,
    round_even(coalesce(sum(distance / 1000), 0.0) * 100, 0) / 100 AS kpi_total_distance
  FROM selected GROUP BY athlete
)"""

KPI_WEEKLY_VOLUME_SQL = KPI_SQL + """
SELECT athlete, kpi_weekly_volume FROM kpis"""


def kpi_total_distance(spark: SparkSession, root: str) -> DataFrame:
    """Total km of the selected activities, per athlete."""
    sel = selected_activities(spark, root, DEFAULT_PLANS, *DEFAULT_PERIOD)
    return summaries.kpi_total_distance(sel)


KPI_TOTAL_DISTANCE_SQL = KPI_SQL + """
SELECT athlete, kpi_total_distance FROM kpis"""


def dashboard(
    spark: SparkSession, root: str, plans: Sequence[str | None], lo: dt.date, hi: dt.date
) -> DataFrame:
    """The dashboard: weekly summary rows of the selection, each with the athlete's two KPIs.

    ``date_bounds`` gives the period the selector offers.
    """
    sel = selected_activities(spark, root, plans, lo, hi, with_weekly=True)
    return summaries.weekly_summary_with_kpis(sel)


def dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard for the default plans and period."""
    return dashboard(spark, root, DEFAULT_PLANS, *DEFAULT_PERIOD)


DASHBOARD_SUMMARY_SQL = KPI_SQL + f"""
SELECT s.athlete, s.plan_view AS plan_name, s.week_no, {SUMMARY_COLUMNS_SQL.replace('start_day', 's.start_day')},
  any_value(k.kpi_weekly_volume) AS kpi_weekly_volume, any_value(k.kpi_total_distance) AS kpi_total_distance
FROM selected s LEFT JOIN kpis k ON s.athlete IS NOT DISTINCT FROM k.athlete
GROUP BY s.athlete, s.plan_view, s.week_no"""


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last date and latest start per athlete, for the period selector."""
    return summaries.date_bounds(activities_with(spark, root, ["athlete"]))


DATE_BOUNDS_SQL = ACTIVITIES_CTE + """
SELECT athlete, min(start_day) AS first_date, max(start_day) AS last_date, max(start_local) AS latest_start
FROM enriched WHERE start_local IS NOT NULL GROUP BY athlete"""


def distinct_plans(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's plan names, the missing plan as null."""
    return summaries.distinct_plans(analysis_view(spark, root, ["athlete", "name"]))


DISTINCT_PLANS_SQL = ACTIVITIES_CTE + """
SELECT DISTINCT athlete, plan_view AS plan_name FROM enriched"""


def distinct_session_types(spark: SparkSession, root: str) -> DataFrame:
    """The distinct lower-cased session types in use."""
    return summaries.distinct_session_types(analysis_view(spark, root, ["name"]))


DISTINCT_SESSION_TYPES_SQL = ACTIVITIES_CTE + """
SELECT DISTINCT lower(type_view) AS session_type FROM enriched WHERE type_view IS NOT NULL"""


def distance_by_session_type(spark: SparkSession, root: str) -> DataFrame:
    """Total km per athlete and exact session type."""
    return summaries.distance_by_session_type(analysis_view(spark, root, ["athlete", "name", "distance"]))


DISTANCE_BY_SESSION_TYPE_SQL = ACTIVITIES_CTE + """
SELECT athlete, type_view AS session_type, coalesce(sum(distance), 0.0) / 1000 AS distance_km
FROM enriched WHERE type_view IS NOT NULL GROUP BY athlete, type_view"""


def session_type_share(spark: SparkSession, root: str) -> DataFrame:
    """Number of sessions and their share per athlete and session type."""
    return summaries.session_type_share(analysis_view(spark, root, ["athlete", "name"]))


SESSION_TYPE_SHARE_SQL = ACTIVITIES_CTE + """
SELECT athlete, type_view AS session_type, count(*) AS sessions,
  count(*) / sum(count(*)) OVER (PARTITION BY athlete) AS share
FROM enriched WHERE type_view IS NOT NULL GROUP BY athlete, type_view"""


def weekday_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per weekday (Monday 0) per athlete."""
    return summaries.weekday_histogram(activities_with(spark, root, ["athlete"]))


WEEKDAY_HISTOGRAM_SQL = ACTIVITIES_CTE + """
SELECT athlete, CAST(isodow(start_day) - 1 AS INTEGER) AS weekday, count(*) AS sessions
FROM enriched WHERE start_local IS NOT NULL GROUP BY ALL"""


def heartrate_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of average heart rate per athlete and session type."""
    df = analysis_view(spark, root, ["athlete", "name", "average_heartrate"])
    df = df.where(F.col("session_type").isNotNull() & F.col("average_heartrate").isNotNull())
    return summaries.box_stats(df, ["athlete", "session_type"], "average_heartrate")


HEARTRATE_BOX_STATS_SQL = ACTIVITIES_CTE + """,
hr AS (
  SELECT athlete, type_view AS session_type, average_heartrate AS x FROM enriched
  WHERE type_view IS NOT NULL AND average_heartrate IS NOT NULL
),
q AS (
  SELECT athlete, session_type, count(*) AS n,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM hr GROUP BY ALL
)
SELECT q.athlete, q.session_type, q.n, q.q1, q.median, q.q3,
  min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
  max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
  count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN hr ON q.athlete IS NOT DISTINCT FROM hr.athlete AND q.session_type = hr.session_type
GROUP BY q.athlete, q.session_type, q.n, q.q1, q.median, q.q3"""


def heartrate_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate heart-rate quartiles per athlete and session type, from mergeable sketches."""
    df = analysis_view(spark, root, ["athlete", "name", "average_heartrate"])
    df = df.where(F.col("session_type").isNotNull() & F.col("average_heartrate").isNotNull())
    return summaries.approx_quartiles(df, ["athlete", "session_type"], "average_heartrate")


def distance_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean km per athlete, year and start time."""
    return summaries.distance_trend(activities_with(spark, root, ["athlete", "distance"]))


DISTANCE_TREND_SQL = ACTIVITIES_CTE + """
SELECT athlete, CAST(year(start_day) AS INTEGER) AS year, start_local,
  avg(distance / 1000) AS mean_distance_km, count(*) AS activities
FROM enriched WHERE start_local IS NOT NULL GROUP BY ALL"""


def duration_distance_points(spark: SparkSession, root: str) -> DataFrame:
    """Distance against moving time by session type, complete points only."""
    df = analysis_view(spark, root, ["athlete", "name", "distance", "moving_time"])
    return df.where(
        F.col("distance").isNotNull() & F.col("moving_time").isNotNull() & F.col("session_type").isNotNull()
    ).select("id", "athlete", "distance_km", (F.col("moving_time") / 60).alias("moving_time_minute"), "session_type")


DURATION_DISTANCE_POINTS_SQL = ACTIVITIES_CTE + """
SELECT id, athlete, distance / 1000 AS distance_km, moving_time / 60 AS moving_time_minute, type_view AS session_type
FROM enriched WHERE distance IS NOT NULL AND moving_time IS NOT NULL AND type_view IS NOT NULL"""


def speed_series(spark: SparkSession, root: str) -> DataFrame:
    """Average speed over time per athlete, in date order."""
    df = analysis_view(spark, root, ["athlete", "average_speed"])
    return summaries.speed_series(df).select("id", "athlete", "date", "speed_kmh", "series_rank")


SPEED_SERIES_SQL = ACTIVITIES_CTE + """
SELECT id, athlete, start_day AS date, speed_kmh,
  row_number() OVER (PARTITION BY athlete ORDER BY start_local, id) AS series_rank
FROM enriched WHERE start_local IS NOT NULL"""


def latest_first(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's activities ranked newest start first."""
    df = activities_with(spark, root, ["athlete"])
    return summaries.latest_first(df).select("id", "athlete", "start_local", "recency_rank")


LATEST_FIRST_SQL = ACTIVITIES_CTE + """
SELECT id, athlete, start_local,
  row_number() OVER (PARTITION BY athlete ORDER BY start_local DESC NULLS LAST, id) AS recency_rank
FROM enriched"""


def latest_listings(spark: SparkSession, root: str) -> DataFrame:
    """The last six activities to arrive for each athlete."""
    from ..operators.activities import load_activities

    df = load_activities(spark, root, ["athlete"])
    return summaries.latest_listings(df, 6).select("id", "athlete", "fetched_at", "arrival_rank")


LATEST_LISTINGS_SQL = ACTIVITIES_CTE + """
SELECT id, athlete, fetched_at, arrival_rank FROM (
  SELECT id, athlete, fetched_at,
    CAST(row_number() OVER (PARTITION BY athlete ORDER BY fetched_at DESC, landed_file DESC, "position" DESC) AS INTEGER) AS arrival_rank
  FROM activities) WHERE arrival_rank <= 6"""
