"""Landed records, first-wins deduplication, the ledger and feed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..config import scratch_path
from ..operators import merge, quality
from ..operators.dedup import first_by_arrival
from ..sources.feeds import read_activity_records, read_lap_records
from ..sources.ledger import load_ledger
from ..sources.snapshots import publish
from ..sources.store import read_table, table_path
from .common import ACTIVITIES_CTE, ACTIVITY_FIELDS_SQL, LAP_FIELDS_SQL

ARRIVAL = schemas.ARRIVAL_COLUMNS


def activity_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed, flattened activity records of the landed pages; error records dropped."""
    return read_activity_records(spark, root)


ACTIVITY_RECORDS_SQL = f"""
SELECT {ACTIVITY_FIELDS_SQL}, fetched_at, landed_file, "position"
FROM activity_feed WHERE id IS NOT NULL"""


def lap_records(spark: SparkSession, root: str) -> DataFrame:
    """Typed, flattened lap records of the landed lap payloads; error records dropped."""
    return read_lap_records(spark, root)


LAP_RECORDS_SQL = f"""
SELECT {LAP_FIELDS_SQL}, fetched_at, landed_file, "position"
FROM lap_feed WHERE id IS NOT NULL"""


def dedup_activities(spark: SparkSession, root: str) -> DataFrame:
    """One row per activity id: its first record in arrival order."""
    return first_by_arrival(read_activity_records(spark, root))


DEDUP_ACTIVITIES_SQL = ACTIVITIES_CTE + """
SELECT * FROM activities"""


def dedup_laps(spark: SparkSession, root: str) -> DataFrame:
    """One row per lap id: its first record in arrival order."""
    return first_by_arrival(read_lap_records(spark, root))


DEDUP_LAPS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT {LAP_FIELDS_SQL}, fetched_at, landed_file, "position",
    row_number() OVER (PARTITION BY id ORDER BY fetched_at, landed_file, "position") AS rn
  FROM lap_feed WHERE id IS NOT NULL) WHERE rn = 1"""


def ledger_load(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of synced activity ids; a missing ledger is empty."""
    return load_ledger(spark, table_path(root, "seen_ids"))


LEDGER_LOAD_SQL = "SELECT DISTINCT id FROM seen_ids"


def new_activities(spark: SparkSession, root: str) -> DataFrame:
    """Activities of the landed feed that the ledger has not seen, first record winning."""
    ledger = load_ledger(spark, table_path(root, "seen_ids"))
    return merge.new_activities(read_activity_records(spark, root), ledger)


NEW_ACTIVITIES_SQL = ACTIVITIES_CTE + """
SELECT * FROM activities WHERE id NOT IN (SELECT id FROM seen_ids)"""


def laps_of_new_activities(spark: SparkSession, root: str) -> DataFrame:
    """Laps of newly seen activities only, one row per lap id."""
    ledger = load_ledger(spark, table_path(root, "seen_ids"))
    fresh_ids = merge.new_activity_ids(read_activity_records(spark, root, ["id"]), ledger)
    laps = first_by_arrival(read_lap_records(spark, root))
    return merge.laps_of(laps, fresh_ids)


LAPS_OF_NEW_ACTIVITIES_SQL = DEDUP_LAPS_SQL.replace("WHERE rn = 1", """WHERE rn = 1
  AND activity IN (SELECT id FROM activity_feed WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM seen_ids))""")


def rebuild_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rebuilt from the stored ledger plus every activity id of the feed, written as a new table."""
    ledger = load_ledger(spark, table_path(root, "seen_ids"))
    rebuilt = merge.rebuild_ledger(ledger, read_activity_records(spark, root, ["id"]))
    out = scratch_path(spark, "ledger")
    rebuilt.write.mode("errorifexists").parquet(out)
    return spark.read.schema(schemas.LEDGER).parquet(out)


REBUILD_LEDGER_SQL = """
SELECT id FROM seen_ids UNION SELECT id FROM activity_feed WHERE id IS NOT NULL"""


def insert_only_merge(spark: SparkSession, root: str) -> DataFrame:
    """Batch fetched from 2022-01-01 merged insert-only into the activities stored before it.

    The merged table is written as a new snapshot; an empty batch writes nothing.
    """
    records = read_activity_records(spark, root)
    cut = F.lit("2022-01-01 00:00:00Z").cast("timestamp")
    stored = first_by_arrival(records.where(F.col("fetched_at") < cut))
    batch = records.where(F.col("fetched_at") >= cut)
    if batch.isEmpty():
        return stored
    merged = merge.insert_only_merge(stored, batch)
    snapshot = publish(spark, scratch_path(spark, "merged-activities"), {"activities": merged})
    return spark.read.schema(merged.schema).parquet(f"{snapshot}/activities")


INSERT_ONLY_MERGE_SQL = DEDUP_ACTIVITIES_SQL


def key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row counts against distinct ids of the two feeds and the ledger."""
    return quality.key_audit(
        {
            "activity_feed": read_table(spark, root, "activity_feed"),
            "lap_feed": read_table(spark, root, "lap_feed"),
            "seen_ids": read_table(spark, root, "seen_ids"),
        }
    )


KEY_AUDIT_SQL = """
SELECT table_name, row_count, id_count, distinct_ids, id_count > distinct_ids AS has_repeats FROM (
  SELECT 'activity_feed' AS table_name, count(*) AS row_count, count(id) AS id_count, count(DISTINCT id) AS distinct_ids FROM activity_feed
  UNION ALL SELECT 'lap_feed', count(*), count(id), count(DISTINCT id) FROM lap_feed
  UNION ALL SELECT 'seen_ids', count(*), count(id), count(DISTINCT id) FROM seen_ids)"""


def feed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected feed rows with a reason: error records and laps of unlisted activities.

    The rejected rows are written to a quarantine table beside the accepted
    ones; the result is read back from it.
    """
    rejected = quality.feed_quarantine(read_table(spark, root, "activity_feed"), read_table(spark, root, "lap_feed"))
    out = scratch_path(spark, "quarantine")
    rejected.write.mode("errorifexists").parquet(out)
    return spark.read.schema(quality.QUARANTINE).parquet(out)


FEED_QUARANTINE_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'activity' AS source, landed_file, "position", fetched_at, 'error_record' AS reason, message
  FROM activity_feed WHERE id IS NULL
  UNION ALL
  SELECT 'lap', landed_file, "position", fetched_at, 'error_record', message FROM lap_feed WHERE id IS NULL
  UNION ALL
  SELECT 'lap', landed_file, "position", fetched_at, 'orphan_lap', NULL FROM lap_feed l
  WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM activity_feed a WHERE a.id = l.activity.id))"""
