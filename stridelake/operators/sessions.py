"""Matching the sessions that two accounts recorded, each under its own ids.

The activity feed and the watch listing hold mostly the same sessions. Two records agree when they
start within seconds of each other and cover nearly the same distance. Which watch belongs to
which athlete is not known beforehand: each owner goes to the athlete with whom most of the records agree.

Agreeing pairs are found by an equi-join on cells of time and distance as wide as the
tolerances, so records meet only those of their own and the neighbouring cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import checkpoint_dir

#: Largest gap between two starts of one session, in microseconds, and between its distances, relative to the larger.
START_GAP = 5_000_000
DISTANCE_GAP = 0.01


def start_micros(start: Column) -> Column:
    """Microseconds of a timestamp without time zone since 1970, whatever the session's time zone."""
    seconds = F.datediff(start.cast("date"), F.lit("1970-01-01").cast("date")).cast("long") * 86400 + F.hour(start) * 3600 + F.minute(start) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECONDS"), start) * 1_000_000).cast("long")


def _cells(distance: Column, start: Column) -> tuple[Column, Column]:
    """The cell of a record: its distance on a logarithmic scale (0 m stands alone) and its start."""
    width = -math.log(1 - DISTANCE_GAP) * (1 + 1e-9)
    band = F.when(distance == 0, F.lit(-(1 << 40))).when(distance > 0, F.floor(F.log(distance) / width))
    return band, F.floor(start / START_GAP)


def agreeing_pairs(activities: DataFrame, watch: DataFrame) -> DataFrame:
    """``id``, ``activityId``, ``athlete``, ``ownerId`` and the ``gap`` between the starts of all records that agree.

    ``activities`` holds ``id``, ``athlete``, ``start_utc`` and ``distance``; ``watch`` holds
    ``activityId``, ``ownerId``, ``start_utc`` and ``distance``. Records without a start or distance agree with nothing.
    """

    def placed(df: DataFrame, *keys: str) -> DataFrame:
        df = df.select(*keys, start_micros(F.col("start_utc")).alias("start"), F.nanvl("distance", F.lit(None).cast("double")).alias("distance"))
        band, slot = _cells(F.col("distance"), F.col("start"))
        return df.withColumns({"band": band, "slot": slot}).where("band IS NOT NULL AND slot IS NOT NULL")

    around = F.array(F.lit(-1), F.lit(0), F.lit(1))
    mine = placed(activities, "id", "athlete").withColumn("band", F.explode(F.transform(around, lambda k: F.col("band") + k)))
    mine = mine.withColumn("slot", F.explode(F.transform(around, lambda k: F.col("slot") + k)))
    theirs = placed(watch, "activityId", "ownerId").withColumnsRenamed({"start": "their_start", "distance": "their_distance"})
    gap, apart = F.abs(F.col("start") - F.col("their_start")), F.abs(F.col("distance") - F.col("their_distance"))
    near = (gap <= START_GAP) & (apart <= DISTANCE_GAP * F.greatest("distance", "their_distance"))
    return mine.join(theirs, ["band", "slot"]).where(near).select("id", "activityId", "athlete", "ownerId", gap.alias("gap"))


def watch_owners(pairs: DataFrame) -> DataFrame:
    """``ownerId`` and ``_athlete``, the athlete with most agreeing pairs; the smaller id where several have as many."""
    votes = pairs.where("athlete IS NOT NULL AND ownerId IS NOT NULL").groupBy("ownerId", "athlete").count()
    return votes.groupBy("ownerId").agg(F.min(F.struct(-F.col("count"), F.col("athlete")))["athlete"].alias("_athlete"))


def same_sessions(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    """``id`` and ``activityId`` of the records that are one session.

    Of the pairs whose watch belongs to the athlete, those count in which each record is the
    other's nearest in start, the smaller id where several are as near.
    """
    own = pairs.join(owners, "ownerId").where(F.col("athlete") == F.col("_athlete"))
    nearest = own.withColumns(
        {
            "_watch": F.min(F.struct("gap", "activityId")).over(Window.partitionBy("id"))["activityId"],
            "_feed": F.min(F.struct("gap", "id")).over(Window.partitionBy("activityId"))["id"],
        }
    )
    return nearest.where((F.col("_watch") == F.col("activityId")) & (F.col("_feed") == F.col("id"))).select("id", "activityId")


def merge_sessions(activities: DataFrame, watch: DataFrame) -> DataFrame:
    """One row for each session of either account.

    Both tables hold ``start_utc``, ``sport``, ``distance``, ``moving_time`` and ``average_heartrate``
    besides the columns of :func:`agreeing_pairs`, and each id once. Where both
    recorded a session, the activity's values count and the watch fills what is null.
    """
    checkpoint_dir(activities.sparkSession)
    pairs = agreeing_pairs(activities, watch).checkpoint(eager=True)
    owners = watch_owners(pairs).checkpoint(eager=True)
    matched = same_sessions(pairs, owners)
    fields = ["start_utc", "sport", "distance", "moving_time", "average_heartrate"]
    watch = watch.join(owners, "ownerId", "left").join(matched, "activityId", "left")
    watch = watch.select("id", "activityId", "_athlete", *[F.col(f).alias(f"_{f}") for f in fields])
    both = activities.withColumn("_listed", F.lit(True)).join(watch, "id", "full")
    source = F.when(F.col("_listed").isNull(), "watch").when(F.col("activityId").isNull(), "feed").otherwise("both")
    return both.select(
        source.alias("source"), "id", "activityId", F.when(F.col("_listed"), F.col("athlete")).otherwise(F.col("_athlete")).alias("athlete"),
        *[F.coalesce(f, f"_{f}").alias(f) for f in fields],
    )
