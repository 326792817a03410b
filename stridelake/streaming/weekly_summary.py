"""A weekly summary kept current while activities stream in.

The activity feed is read as a file stream and processed with
``foreachBatch``. The job keeps, as state, the first record of every
activity seen so far (only the fields the summary needs) and the summary
itself, and publishes both as a snapshot per micro-batch, tagged with the
batch id so that a replayed batch is skipped. Each batch recomputes only the
weeks it touches: those of new activities and, when a batch brings an earlier
record of a stored activity, the weeks of its old and new versions. There is
no watermark, so a late upload updates its week whenever it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import calendar, titles, units
from ..operators.dedup import first_by_arrival
from ..operators.summaries import weekly_summary
from ..sources import snapshots
from ..sources.feeds import activity_records
from ..sources.ledger import read_or_empty

ARRIVAL = schemas.ARRIVAL_COLUMNS
KEY = ["athlete", "plan_name", "week_no"]
STATE = schemas.schema(
    [
        ("id", schemas.LONG),
        ("athlete", schemas.LONG),
        ("plan_name", schemas.STR),
        ("week_no", schemas.INT),
        ("date", schemas.DATE),
        ("distance_km", schemas.DBL),
        ("total_elevation_gain", schemas.DBL),
        ("moving_time", schemas.LONG),
        ("speed_kmh", schemas.DBL),
        ("suffer_score", schemas.DBL),
        ("fetched_at", schemas.TS),
        ("landed_file", schemas.STR),
        ("position", schemas.INT),
    ]
)
SUMMARY = schemas.schema(
    [
        ("athlete", schemas.LONG),
        ("plan_name", schemas.STR),
        ("week_no", schemas.INT),
        ("date", schemas.DATE),
        ("total_weekly_volume", schemas.DBL),
        ("total_weekly_elevation", schemas.DBL),
        ("total_weekly_time", schemas.LONG),
        ("average_weekly_speed", schemas.DBL),
        ("total_weekly_activities", schemas.LONG),
        ("intensity", schemas.DBL),
    ]
)
INPUT = ["athlete", "name", "start_date_local", "distance", "total_elevation_gain", "moving_time", "average_speed", "suffer_score"]


def summary_rows(activities: DataFrame) -> DataFrame:
    """The fields of each activity that the weekly summary needs."""
    labels = titles.title_labels(F.col("name"))
    week_no = titles.week_numbers(labels[0])[0]
    return activities.select(
        "id",
        "athlete",
        titles.read_view(labels[2]).alias("plan_name"),
        week_no,
        calendar.start_date(F.col("start_date_local")).alias("date"),
        units.distance_km(F.col("distance")).alias("distance_km"),
        "total_elevation_gain",
        "moving_time",
        units.speed_kmh(F.col("average_speed")).alias("speed_kmh"),
        "suffer_score",
        *ARRIVAL,
    )


def merge_batch(spark: SparkSession, store: str, feed_rows: DataFrame, epoch: int, stream: str = "stream") -> str | None:
    """Fold one micro-batch of landed activity rows into the state and the summary; publish them."""
    snap_id = f"batch-{stream}-{epoch:012d}"
    if snapshots.is_published(spark, store, snap_id):
        return None
    snap = snapshots.latest(spark, store)
    state = read_or_empty(spark, f"{snap}/state" if snap else f"{store}/snapshots/_none/state", STATE)
    summary = read_or_empty(spark, f"{snap}/summary" if snap else f"{store}/snapshots/_none/summary", SUMMARY)

    first = summary_rows(first_by_arrival(activity_records(feed_rows, INPUT)))
    stored_keys = state.select("id", F.struct(*ARRIVAL).alias("_stored_key"))
    candidate = first.join(stored_keys, "id", "left")
    fresh = candidate.where(F.col("_stored_key").isNull() | (F.struct(*ARRIVAL) < F.col("_stored_key"))).drop("_stored_key")
    if fresh.isEmpty():
        return None
    replaced = state.join(fresh.select("id"), "id", "left_semi")
    new_state = state.join(fresh.select("id"), "id", "left_anti").unionByName(fresh.select(*state.columns))

    touched = fresh.select(*KEY).unionByName(replaced.select(*KEY)).distinct()
    keys = touched.select(*[F.col(c).alias(f"_k_{c}") for c in KEY])
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in KEY]
    recomputed = weekly_summary(new_state.join(keys, cond, "left_semi").withColumn("id", F.col("id")))
    new_summary = summary.join(keys, cond, "left_anti").unionByName(recomputed.select(*summary.columns))
    return snapshots.publish(spark, store, {"state": new_state, "summary": new_summary}, snap_id)


def run_streaming_weekly_summary(
    spark: SparkSession,
    activity_source: tuple[str, str | None],
    store: str,
    checkpoint: str,
    max_files: int | None = None,
) -> None:
    """Consume every landed activity file so far (``availableNow``); resumable from ``checkpoint``.

    ``activity_source`` is the landing folder and an optional file-name glob.
    """
    from .sync import file_stream

    stream = file_stream(spark, activity_source[0], schemas.ACTIVITY_FEED, activity_source[1], max_files)
    query = (
        stream.writeStream.foreachBatch(lambda batch, epoch: merge_batch(spark, store, batch, epoch, snapshots.stream_name(checkpoint)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_summary(spark: SparkSession, store: str) -> DataFrame:
    """The weekly summary of the newest snapshot (empty before the first batch)."""
    snap = snapshots.latest(spark, store)
    if snap is None:
        return spark.createDataFrame([], SUMMARY)
    return spark.read.schema(SUMMARY).parquet(f"{snap}/summary")


__all__ = ["merge_batch", "run_streaming_weekly_summary", "current_summary", "T"]
