"""The incremental sync and the backfill.

The sync takes the activities of the landed feeds that the ledger has not
seen, with their laps, transforms them, merges them insert-only into the
stored tables (stored rows always win) and publishes activities, laps and the
new ledger as one snapshot. An empty batch writes nothing, so rerunning a sync
on its own output changes nothing.

Stored activities lie in buckets of whole plan weeks. A late session changes its
whole week, so a sync writes the buckets of the weeks it touches anew and leaves the
others as they are; laps and ledger ids are only added.

The backfill recomputes every derived column of all history from the raw
layer, picking up laps that landed after their activity was synced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..config import checkpoint_dir
from ..operators.dedup import first_by_arrival
from ..operators.weekly import weekly_volume
from ..sources import snapshots
from ..sources.feeds import read_activity_records, read_lap_records
from ..sources.ledger import load_ledger
from .transform import STORED_COLUMNS, STORED_LAP_COLUMNS, transform_activities, transform_laps

# The stored activity table keeps the arrival columns of each activity's first
# record, which order tied sessions in weekly volume.
STORED_ACTIVITY_TABLE = T.StructType(schemas.STORED_ACTIVITY.fields + schemas.ARRIVAL.fields)


#: Buckets of the stored activities.
BUCKETS = 32


def with_weekly_volume(activities: DataFrame) -> DataFrame:
    """Recompute cumul_weekly_volume and total_weekly_volume over stored activities (distance in km)."""
    base = activities.drop("cumul_weekly_volume", "total_weekly_volume").withColumn("distance_km", F.col("distance"))
    return weekly_volume(base).drop("distance_km")


def in_week_buckets(activities: DataFrame) -> DataFrame:
    """``activities`` with the bucket that holds their plan week."""
    return activities.withColumn(snapshots.BUCKET, F.pmod(F.hash("athlete", "plan_id", "week_no"), F.lit(BUCKETS)))


def laps_of(laps: DataFrame, activities: DataFrame) -> DataFrame:
    """Laps belonging to the given activities."""
    return laps.join(activities.select(F.col("id").alias("activity")), "activity", "left_semi")


def stored_tables(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame, str | None]:
    """Stored activities and laps of the newest published snapshot (empty when there is none)."""
    snap = snapshots.latest(spark, store)
    return (
        snapshots.read(spark, snap, "activities", STORED_ACTIVITY_TABLE),
        snapshots.read(spark, snap, "laps", schemas.STORED_LAP),
        snap,
    )


def stored_ledger(spark: SparkSession, snap: str | None, first: str | None) -> DataFrame:
    """The ledger of a snapshot; before there is one, the ledger at path ``first``, if any."""
    if snap is None and first is not None:
        return load_ledger(spark, first)
    return snapshots.read(spark, snap, "ledger", schemas.LEDGER)


def publish_changes(
    spark: SparkSession, store: str, snap: str | None, changed: DataFrame, laps: DataFrame, ledger: DataFrame, tag: str | None = None
) -> str:
    """Publish a snapshot with ``changed`` activities in place of stored ones of the same id, and ``laps`` and ``ledger`` ids added.

    Only buckets with a changed plan week are written, where weekly volume is computed anew.
    """
    checkpoint_dir(spark)
    changed = changed.checkpoint(eager=True)
    folders = snapshots.parts(spark, snap)
    stored = snapshots.read_parts(spark, folders.get("activities", []), STORED_ACTIVITY_TABLE)
    before = stored.join(changed.select("id"), "id", "left_semi")
    touched = in_week_buckets(changed).select(snapshots.BUCKET).union(in_week_buckets(before).select(snapshots.BUCKET)).distinct()
    buckets = {row[0] for row in touched.collect()}
    rewritten, untouched = snapshots.in_buckets(folders.get("activities", []), buckets)
    weekly = ["cumul_weekly_volume", "total_weekly_volume"]
    rest = snapshots.read_parts(spark, rewritten, STORED_ACTIVITY_TABLE).join(changed.select("id"), "id", "left_anti").drop(*weekly)
    activities = with_weekly_volume(rest.unionByName(changed.drop(*weekly).select(*rest.columns)))
    tables = {
        "activities": in_week_buckets(activities.select(*STORED_COLUMNS, *schemas.ARRIVAL_COLUMNS)),
        "laps": laps.select(*STORED_LAP_COLUMNS),
        "ledger": ledger.select("id"),
    }
    kept = {"activities": untouched, "laps": folders.get("laps", []), "ledger": folders.get("ledger", [])}
    return snapshots.publish(spark, store, tables, tag, kept)


def incremental_sync(spark: SparkSession, feeds_root: str, store: str, ledger_path: str | None = None) -> str | None:
    """Sync the landed feeds under ``feeds_root`` into ``store``; return the published snapshot path.

    The ledger is that of the store's newest snapshot; the first sync starts from the one at
    ``ledger_path`` when given (a missing path is an empty ledger). Returns None when
    there is nothing new, in which case nothing is written.
    """
    stored_acts, stored_laps, snap = stored_tables(spark, store)
    ledger = stored_ledger(spark, snap, ledger_path)

    # The new batch feeds the emptiness check and all three written tables;
    # a reliable checkpoint computes it once and survives executor loss.
    checkpoint_dir(spark)
    unseen = read_activity_records(spark, feeds_root).join(ledger, "id", "left_anti")
    fresh = first_by_arrival(unseen).checkpoint(eager=True)
    if fresh.isEmpty():
        return None
    fresh_laps = transform_laps(laps_of(read_lap_records(spark, feeds_root), fresh))
    known_plans = stored_acts.select("athlete", "plan_name", "plan_id")
    transformed = transform_activities(fresh, fresh_laps, known_plans=known_plans, keep_arrival=True)

    new_rows = transformed.join(stored_acts.select("id"), "id", "left_anti")
    new_laps = fresh_laps.join(stored_laps.select("id"), "id", "left_anti")
    seen = fresh.select("id") if snap else ledger.unionByName(fresh.select("id"))
    return publish_changes(spark, store, snap, new_rows, new_laps, seen)


def backfill(spark: SparkSession, feeds_root: str, store: str) -> str:
    """Recompute all stored activities and laps from the raw feeds and publish them as a new snapshot.

    The ledger keeps every id it had, also of activities no longer listed.
    """
    snap = snapshots.latest(spark, store)
    activities = first_by_arrival(read_activity_records(spark, feeds_root))
    laps = transform_laps(read_lap_records(spark, feeds_root))
    transformed = transform_activities(activities, laps, keep_arrival=True)
    stored = with_weekly_volume(transformed).select(*STORED_COLUMNS, *schemas.ARRIVAL_COLUMNS)
    ledger = activities.select("id")
    if snap:
        ledger = stored_ledger(spark, snap, None).unionByName(ledger).distinct()
    return snapshots.publish(spark, store, {"activities": in_week_buckets(stored), "laps": laps, "ledger": ledger})


def read_stored_activities(spark: SparkSession, snapshot: str) -> DataFrame:
    """The stored activity table of a snapshot, in its 57 stored columns."""
    return snapshots.read(spark, snapshot, "activities", STORED_ACTIVITY_TABLE).select(*STORED_COLUMNS)
