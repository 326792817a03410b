"""Dashboard and analysis aggregates over activities.

All inputs are the activities with their read-view labels (``'None'`` and
``''`` as null). Group keys that are null after the read view are filtered
out where a summary is keyed on them; sums skip nulls and are 0 over only
nulls; means of only nulls are null. Every aggregate is a plain group-by,
combined on the map side before its shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint_dir
from ..functions.units import round2
from ..schemas import ARRIVAL_COLUMNS
from .ordered import ordered_scan


def _sum0(c, zero=0.0):
    return F.coalesce(F.sum(c), F.lit(zero))


# Dashboard selection used by the bundled dashboard queries.
DEFAULT_PLANS: tuple[str | None, ...] = ("Prépa Marathon", "Objectif 10K", None)
DEFAULT_PERIOD = (dt.date(2021, 1, 1), dt.date(2022, 12, 31))


def select_plans_period(df: DataFrame, plans: Sequence[str | None], lo: dt.date, hi: dt.date) -> DataFrame:
    """Activities whose read-view plan is one of ``plans`` and whose date lies in ``[lo, hi]``.

    A ``None`` entry selects activities without a plan; an empty list selects nothing.
    """
    names = [p for p in plans if p is not None]
    chosen = F.col("plan_name").isin(names) if names else F.lit(False)
    if any(p is None for p in plans):
        chosen = chosen | F.col("plan_name").isNull()
    return df.where(chosen & F.col("date").between(F.lit(lo), F.lit(hi)))


def weekly_summary(df: DataFrame) -> DataFrame:
    """One row per (athlete, plan_name, week_no) with a plan.

    date = first date; km, climb, seconds and suffer score summed; mean of the
    rounded km/h; number of activities.
    """
    return (
        df.where(F.col("plan_name").isNotNull())
        .groupBy("athlete", "plan_name", "week_no")
        .agg(
            F.min("date").alias("date"),
            _sum0(F.col("distance_km")).alias("total_weekly_volume"),
            _sum0(F.col("total_elevation_gain")).alias("total_weekly_elevation"),
            _sum0(F.col("moving_time"), 0).cast("bigint").alias("total_weekly_time"),
            F.avg("speed_kmh").alias("average_weekly_speed"),
            F.count("id").alias("total_weekly_activities"),
            _sum0(F.col("suffer_score")).alias("intensity"),
        )
    )


def weekly_summary_with_kpis(selected: DataFrame) -> DataFrame:
    """``weekly_summary`` rows, each with its athlete's two KPIs, from one pass over ``selected``.

    The selection is grouped once by (athlete, plan_name, week_no), the
    missing plan included, carrying the partial sums the KPIs need. The KPIs
    are then finished by a window over athlete on that aggregate, which has
    at most one row per plan week, so a hot athlete stays small. Weeks without
    a plan have rows of their own if the selection holds them.
    """
    weeks = selected.groupBy("athlete", "plan_name", "week_no").agg(
        F.min("date").alias("date"),
        _sum0(F.col("distance_km")).alias("total_weekly_volume"),
        _sum0(F.col("total_elevation_gain")).alias("total_weekly_elevation"),
        _sum0(F.col("moving_time"), 0).cast("bigint").alias("total_weekly_time"),
        F.avg("speed_kmh").alias("average_weekly_speed"),
        F.count("id").alias("total_weekly_activities"),
        _sum0(F.col("suffer_score")).alias("intensity"),
        F.sum("total_weekly_volume").alias("_stored_sum"),
        F.count("total_weekly_volume").alias("_stored_n"),
        F.sum("distance_km").alias("_km"),
    )
    athlete = Window.partitionBy("athlete")
    stored_n = F.sum("_stored_n").over(athlete)
    return (
        weeks.withColumn(
            "kpi_weekly_volume",
            round2(F.when(stored_n > 0, F.sum("_stored_sum").over(athlete) / stored_n)),
        )
        .withColumn("kpi_total_distance", round2(F.coalesce(F.sum("_km").over(athlete), F.lit(0.0))))
        .drop("_stored_sum", "_stored_n", "_km")
    )


def kpi_weekly_volume(selected: DataFrame) -> DataFrame:
    """Mean of the stored weekly total over the selected activities, per athlete (2 decimals)."""
    return selected.groupBy("athlete").agg(round2(F.avg("total_weekly_volume")).alias("kpi_weekly_volume"))


def kpi_total_distance(selected: DataFrame) -> DataFrame:
    """Total km of the selected activities, per athlete (2 decimals)."""
    return selected.groupBy("athlete").agg(round2(_sum0(F.col("distance_km"))).alias("kpi_total_distance"))


def date_bounds(df: DataFrame) -> DataFrame:
    """First and last date and latest start per athlete, over parseable starts."""
    return (
        df.where(F.col("start_local").isNotNull())
        .groupBy("athlete")
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.max("start_local").alias("latest_start"))
    )


def distinct_plans(df: DataFrame) -> DataFrame:
    return df.select("athlete", "plan_name").distinct()


def distinct_session_types(df: DataFrame) -> DataFrame:
    return df.select(F.lower("session_type").alias("session_type")).where(F.col("session_type").isNotNull()).distinct()


def distance_by_session_type(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("session_type").isNotNull())
        .groupBy("athlete", "session_type")
        .agg((_sum0(F.col("distance")) / 1000).alias("distance_km"))
    )


def session_type_share(df: DataFrame) -> DataFrame:
    """Sessions per (athlete, session_type) and their share of the athlete's typed sessions."""
    counts = df.where(F.col("session_type").isNotNull()).groupBy("athlete", "session_type").agg(F.count(F.lit(1)).alias("sessions"))
    totals = counts.groupBy(F.col("athlete").alias("_athlete")).agg(F.sum("sessions").alias("_all"))
    return (
        counts.join(totals, F.col("athlete").eqNullSafe(F.col("_athlete")), "left")
        .select("athlete", "session_type", "sessions", (F.col("sessions") / F.col("_all")).alias("share"))
    )


def weekday_histogram(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("start_local").isNotNull())
        .groupBy("athlete", F.weekday("date").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def distance_trend(df: DataFrame) -> DataFrame:
    """Mean km per (athlete, year, start_local): the distance-over-time chart's data."""
    return (
        df.where(F.col("start_local").isNotNull())
        .groupBy("athlete", F.year("date").alias("year"), "start_local")
        .agg(F.avg(F.col("distance") / 1000).alias("mean_distance_km"), F.count(F.lit(1)).alias("activities"))
    )


def latest_first(df: DataFrame) -> DataFrame:
    """recency_rank per athlete: newest start first (nulls last), ties by id."""
    return ordered_scan(
        df, ["athlete"], [F.col("start_local").desc_nulls_last(), F.col("id").asc()], rank="recency_rank"
    )


def speed_series(df: DataFrame) -> DataFrame:
    """series_rank per athlete over parseable starts: oldest first, ties by id."""
    return ordered_scan(
        df.where(F.col("start_local").isNotNull()), ["athlete"], [F.col("start_local").asc(), F.col("id").asc()],
        rank="series_rank",
    )


def latest_listings(df: DataFrame, n: int = 6) -> DataFrame:
    """The ``n`` activities of each athlete whose first records arrived last.

    The ``row_number() <= n`` filter lets Spark keep only the top ``n`` of each
    athlete in every map partition before the shuffle, so a busy athlete
    sends at most ``n`` rows per partition.
    """
    w = Window.partitionBy("athlete").orderBy(*[F.col(c).desc() for c in ARRIVAL_COLUMNS])
    return df.withColumn("arrival_rank", F.row_number().over(w)).where(F.col("arrival_rank") <= n)


def _covering(value, lo_rank, cum, cnt):
    """The value whose 0-based ranks ``[cum - cnt, cum - 1]`` contain ``lo_rank``."""
    return F.max(F.when((cum - cnt <= lo_rank) & (lo_rank <= cum - 1), value))


def exact_quantiles(df: DataFrame, group: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics, per group.

    Position ``p * (n - 1)`` (0-based) between the two order statistics around
    it. Values are counted per ``(group, value)`` first, then ranked by a
    skew-safe running count, so no task needs all values of a large group.
    Returns the group columns, ``n`` and one column per entry of ``probs``.
    """
    return quantiles_of_counts(value_counts(df, group, value), group, value, probs)


def value_counts(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Rows per ``(group, value)``: the map-side-combined input of exact quantiles and box stats."""
    return df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))


def quantiles_of_counts(counts: DataFrame, group: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """``exact_quantiles`` over a ``value_counts`` table."""
    ranked = ordered_scan(counts, group, [F.col(value).asc()], value="_c", running="_cum", total="_count_total")
    pos = {name: F.lit(p) * (F.col("_count_total") - 1) for name, p in probs.items()}
    aggs = [F.max("_count_total").alias("n")]
    for name, position in pos.items():
        lo, hi = F.floor(position), F.ceil(position)
        aggs.append(_covering(F.col(value), lo, F.col("_cum"), F.col("_c")).alias(f"_{name}_lo"))
        aggs.append(_covering(F.col(value), hi, F.col("_cum"), F.col("_c")).alias(f"_{name}_hi"))
        aggs.append(F.max(position - lo).alias(f"_{name}_f"))
    picked = ranked.groupBy(*group).agg(*aggs)
    out = [*group, F.col("n").cast("bigint").alias("n")]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return picked.select(*out)


def box_stats(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Box-plot statistics: n, quartiles, whiskers within 1.5 IQR and the outlier count."""
    # The counts table feeds the quantiles (twice, through the ordered scan) and
    # the whiskers; it has one row per distinct value of a group, far fewer
    # than the rows, so it is materialised once rather than derived three times.
    checkpoint_dir(df.sparkSession)
    counts = value_counts(df, group, value).checkpoint(eager=True)
    quart = quantiles_of_counts(counts, group, value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = quart.select(
        *[F.col(g).alias(f"_k_{g}") for g in group],
        (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_low_fence"),
        (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_high_fence"),
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_k_{g}")) for g in group]
    x = F.col(value)
    whiskers = (
        counts.join(fences, cond, "inner")
        .groupBy(*group)
        .agg(
            F.min(F.when(x >= F.col("_low_fence"), x)).alias("whisker_low"),
            F.max(F.when(x <= F.col("_high_fence"), x)).alias("whisker_high"),
            F.sum(F.when((x < F.col("_low_fence")) | (x > F.col("_high_fence")), F.col("_c")).otherwise(0)).alias("outliers"),
        )
        .select(*[F.col(g).alias(f"_w_{g}") for g in group], "whisker_low", "whisker_high", "outliers")
    )
    wcond = [F.col(g).eqNullSafe(F.col(f"_w_{g}")) for g in group]
    return quart.join(whiskers, wcond, "left").select(
        *group, "n", "q1", "median", "q3", "whisker_low", "whisker_high", F.col("outliers").cast("bigint").alias("outliers")
    )


def approx_quartiles(df: DataFrame, group: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles from mergeable sketches: rank error at most ``n / accuracy``."""
    q = F.percentile_approx(value, [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(*group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )
