"""Streaming sync: landed feed files ingested as they arrive.

Both feeds are read as file streams and unioned into one stream, processed
with ``foreachBatch``. Each micro-batch merges its records into the store
and publishes a complete snapshot (activities, laps, ledger) tagged with the
batch id. There is no watermark: an old activity that lands late is
accepted, and so are laps landing after their activity.

Exactly-once: the stream's checkpoint records which files each batch read;
a batch replayed after a failure finds its own snapshot already published
and is skipped. Each activity is taken once: by its first record in arrival
order, even when a later batch brings an earlier record of an id that is
already stored (that record then replaces the stored one).

Per batch, only what the batch touches is computed and written anew: the zones of
activities that received laps, and the buckets of stored plan weeks with new,
replaced or refreshed activities. Every ``CLEAN_EVERY`` batches the stream merges small
data folders and expires the snapshots of its earlier batches, so storage stays in proportion to
the data however long it runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators.dedup import first_by_arrival
from ..operators.plans import continue_plan_ids
from ..operators.zones import ZONE_SHARE_COLUMNS, attach_zone_shares
from ..plans.sync import STORED_ACTIVITY_TABLE, publish_changes, read_stored_activities, stored_ledger, stored_tables
from ..plans.transform import STORED_COLUMNS, STORED_LAP_COLUMNS, transform_activities, transform_laps
from ..sources import snapshots
from ..sources.feeds import activity_records, lap_records

ARRIVAL = schemas.ARRIVAL_COLUMNS
#: Batches between two cleanings, snapshots that a cleaning keeps, and the time running readers have.
CLEAN_EVERY = 10
KEEP = 3
GRACE_SECONDS = 3600.0


def _source_rows(stream: DataFrame, kind: str, schema: T.StructType) -> DataFrame:
    return stream.where(F.col("_feed") == kind).select(*[F.col(f.name) for f in schema.fields])


def _arrival_key(prefix: str = ""):
    return F.struct(*[F.col(f"{prefix}{c}") for c in ARRIVAL])


def merge_batch(spark: SparkSession, store: str, acts_raw: DataFrame, laps_raw: DataFrame, initial_ledger: str, epoch: int, stream: str = "stream") -> str | None:
    """Merge one micro-batch of landed activity and lap rows into ``store`` and publish a snapshot.

    ``stream`` tells this stream's batch numbers from those of other streams into the store.
    """
    snap_id = f"batch-{stream}-{epoch:012d}"
    if snapshots.is_published(spark, store, snap_id):
        return None
    stored, stored_laps, snap = stored_tables(spark, store)
    ledger = stored_ledger(spark, snap, initial_ledger)

    first = first_by_arrival(activity_records(acts_raw))
    unseen = first.join(ledger, "id", "left_anti")
    stored_keys = stored.select("id", _arrival_key().alias("_stored_key"))
    earlier = first.join(stored_keys, "id").where(_arrival_key() < F.col("_stored_key")).drop("_stored_key")
    fresh = unseen.unionByName(earlier)

    batch_laps = transform_laps(lap_records(laps_raw))
    new_laps = batch_laps.join(stored_laps.select("id"), "id", "left_anti")
    if fresh.isEmpty() and new_laps.isEmpty():
        return None
    laps = stored_laps.unionByName(new_laps).select(*STORED_LAP_COLUMNS)

    def laps_for(ids: DataFrame) -> DataFrame:
        return laps.join(ids.select(F.col("id").alias("activity")).distinct(), "activity", "left_semi")

    kept = stored.join(fresh.select("id"), "id", "left_anti")
    known = kept.select("athlete", "plan_name", "plan_id")
    transformed = transform_activities(fresh, laps_for(fresh), known_plans=known, keep_arrival=True)
    touched = new_laps.select(F.col("activity").alias("id")).distinct()
    refreshed = attach_zone_shares(kept.join(touched, "id", "left_semi").drop(*ZONE_SHARE_COLUMNS), laps_for(touched))
    changed = transformed.unionByName(refreshed.select(*transformed.columns))
    seen = unseen.select("id") if snap else ledger.unionByName(unseen.select("id"))
    return publish_changes(spark, store, snap, changed, new_laps, seen, snap_id)


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder`` (those matching ``glob``) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def feed_stream(
    spark: SparkSession, activity_source: tuple[str, str | None], lap_source: tuple[str, str | None], max_files: int | None = None
) -> DataFrame:
    """Both landed feeds as one stream, tagged by ``_feed``; each source is ``(folder, glob)``."""
    acts = file_stream(spark, activity_source[0], schemas.ACTIVITY_FEED, activity_source[1], max_files)
    laps = file_stream(spark, lap_source[0], schemas.LAP_FEED, lap_source[1], max_files)
    return acts.withColumn("_feed", F.lit("activity")).unionByName(
        laps.withColumn("_feed", F.lit("lap")), allowMissingColumns=True
    )


def run_streaming_sync(
    spark: SparkSession,
    activity_source: tuple[str, str | None],
    lap_source: tuple[str, str | None],
    store: str,
    checkpoint: str,
    initial_ledger: str,
    max_files: int | None = None,
    grace_seconds: float = GRACE_SECONDS,
) -> None:
    """Consume everything landed so far (``availableNow``) into ``store``; resumable from ``checkpoint``.

    Each source is a landing folder and an optional file-name glob. Data that no kept
    snapshot needs is deleted after ``grace_seconds``.
    """
    stream = feed_stream(spark, activity_source, lap_source, max_files)
    name = snapshots.stream_name(checkpoint)

    def each(batch: DataFrame, epoch: int) -> None:
        merge_batch(
            spark, store, _source_rows(batch, "activity", schemas.ACTIVITY_FEED), _source_rows(batch, "lap", schemas.LAP_FEED),
            initial_ledger, epoch, name,
        )
        if epoch % CLEAN_EVERY == CLEAN_EVERY - 1:
            snapshots.clean(spark, store, KEEP, grace_seconds)

    query = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stored_activities(spark: SparkSession, store: str) -> DataFrame:
    """The stored activity table of the newest snapshot, in its 57 columns (empty before the first batch)."""
    snap = snapshots.latest(spark, store)
    if snap is None:
        return spark.createDataFrame([], STORED_ACTIVITY_TABLE).select(*STORED_COLUMNS)
    return read_stored_activities(spark, snap)


__all__ = ["merge_batch", "run_streaming_sync", "stored_activities", "continue_plan_ids"]
