"""Weekly volume within training plans.

A plan week is ``(athlete, plan_id, week_no)``. Within it, sessions are taken
in session order and, for tied session numbers, in arrival order, so tied
sessions accumulate one at a time. The running total and the week's total
are computed together by one skew-safe ordered scan; a row whose distance is
null shows a null running total without resetting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ARRIVAL_COLUMNS
from .ordered import ordered_scan


def session_order():
    return [F.col("session_no").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in ARRIVAL_COLUMNS]]


def weekly_volume(df: DataFrame, plan: str = "plan_id") -> DataFrame:
    """Add cumul_weekly_volume and total_weekly_volume (km) per ``(athlete, plan, week_no)``.

    Needs ``distance_km``, ``session_no``, ``week_no``, the ``plan`` key and the
    arrival columns. Rows with a null ``plan`` key belong to no week and get
    nulls in both columns.
    """
    scanned = ordered_scan(
        df, ["athlete", plan, "week_no"], session_order(), value="distance_km", running="_cumul", total="_week_total"
    )
    in_week = F.col(plan).isNotNull()
    return scanned.withColumns(
        {
            "cumul_weekly_volume": F.when(in_week & F.col("distance_km").isNotNull(), F.col("_cumul")),
            "total_weekly_volume": F.when(in_week, F.coalesce(F.col("_week_total"), F.lit(0.0))),
        }
    ).drop("_cumul", "_week_total")


def training_order(df: DataFrame) -> DataFrame:
    """Add training_rank: plan descending, week descending, session ascending, then arrival."""
    order = [
        F.col("plan_id").desc_nulls_last(),
        F.col("week_no").desc_nulls_last(),
        F.col("session_no").asc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ARRIVAL_COLUMNS],
    ]
    return ordered_scan(df, ["athlete"], order, rank="training_rank")
