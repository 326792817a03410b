"""Weekly volume within plan weeks and the training order of sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activities as acts
from ..operators.plans import map_plan_aliases
from ..operators.weekly import training_order as training_order_op
from ..operators.weekly import weekly_volume
from ..sources.store import read_table
from .common import ACTIVITIES_CTE, planned_activities

_WEEK_INPUT = ["athlete", "name", "distance"]


def weekly_activities(spark: SparkSession, root: str) -> DataFrame:
    """Activities with plan ids, week and session numbers, km and both weekly columns."""
    df = planned_activities(spark, root, _WEEK_INPUT).withColumn("distance_km", F.col("distance") / 1000)
    return weekly_volume(df)


def cumulative_weekly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Running km within each plan week, in session order."""
    return weekly_activities(spark, root).select(
        "id", "athlete", "plan_id", "week_no", "session_no", "distance_km", "cumul_weekly_volume"
    )


WEEKLY_SQL = ACTIVITIES_CTE + """,
weekly AS (
  SELECT *, distance / 1000 AS distance_km,
    CASE WHEN distance IS NOT NULL THEN sum(distance / 1000) OVER (
      PARTITION BY athlete, plan_id, week_no ORDER BY session_no, fetched_at, landed_file, "position"
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumul_weekly_volume,
    coalesce(sum(distance / 1000) OVER (PARTITION BY athlete, plan_id, week_no), 0.0) AS total_weekly_volume
  FROM planned
)"""

CUMULATIVE_WEEKLY_VOLUME_SQL = WEEKLY_SQL + """
SELECT id, athlete, plan_id, week_no, session_no, distance_km, cumul_weekly_volume FROM weekly"""


def weekly_total(spark: SparkSession, root: str) -> DataFrame:
    """The plan week's total km on each of its activities."""
    return weekly_activities(spark, root).select("id", "athlete", "plan_id", "week_no", "total_weekly_volume")


WEEKLY_TOTAL_SQL = WEEKLY_SQL + """
SELECT id, athlete, plan_id, week_no, total_weekly_volume FROM weekly"""


def update_weekly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Running and total weekly km over the whole history, in one pass."""
    return weekly_activities(spark, root).select(
        "id", "plan_id", "week_no", "session_no", "cumul_weekly_volume", "total_weekly_volume"
    )


UPDATE_WEEKLY_VOLUME_SQL = WEEKLY_SQL + """
SELECT id, plan_id, week_no, session_no, cumul_weekly_volume, total_weekly_volume FROM weekly"""


def alias_weekly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Running and total weekly km keyed by the curated plan ids of the alias table."""
    df = acts.labelled_activities(spark, root, _WEEK_INPUT)
    df = map_plan_aliases(df, read_table(spark, root, "plan_aliases")).withColumn("distance_km", F.col("distance") / 1000)
    return weekly_volume(df, plan="alias_id").select(
        "id", "athlete", "alias_id", "week_no", "session_no", "cumul_weekly_volume", "total_weekly_volume"
    )


ALIAS_WEEKLY_VOLUME_SQL = ACTIVITIES_CTE + """,
aliased AS (
  SELECT e.*, a.plan_id AS alias_id FROM enriched e LEFT JOIN plan_aliases a ON e.plan_view = a.plan_name
)
SELECT id, athlete, alias_id, week_no, session_no,
  CASE WHEN alias_id IS NOT NULL AND distance IS NOT NULL THEN sum(distance / 1000) OVER (
    PARTITION BY athlete, alias_id, week_no ORDER BY session_no, fetched_at, landed_file, "position"
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cumul_weekly_volume,
  CASE WHEN alias_id IS NOT NULL THEN
    coalesce(sum(distance / 1000) OVER (PARTITION BY athlete, alias_id, week_no), 0.0) END AS total_weekly_volume
FROM aliased"""


def training_order(spark: SparkSession, root: str) -> DataFrame:
    """Rank of each activity within its athlete: plan and week descending, session ascending."""
    df = planned_activities(spark, root, ["athlete", "name"])
    return training_order_op(df).select("id", "athlete", "plan_id", "week_no", "session_no", "training_rank")


TRAINING_ORDER_SQL = ACTIVITIES_CTE + """
SELECT id, athlete, plan_id, week_no, session_no,
  row_number() OVER (PARTITION BY athlete ORDER BY plan_id DESC, week_no DESC, session_no ASC,
                     fetched_at, landed_file, "position") AS training_rank
FROM planned"""
