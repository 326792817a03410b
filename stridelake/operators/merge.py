"""Membership against the ledger and insert-only merges.

Ledger checks are anti and semi joins on the id; Spark's adaptive execution
picks a broadcast when the ledger side turns out small at run time and a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dedup import first_by_arrival


def new_activities(activity_records: DataFrame, ledger: DataFrame) -> DataFrame:
    """First record of every id the ledger has not seen; old activities that arrive late count too."""
    return first_by_arrival(activity_records).join(ledger.select("id"), "id", "left_anti")


def new_activity_ids(activity_records: DataFrame, ledger: DataFrame) -> DataFrame:
    """Distinct listed ids the ledger has not seen."""
    return activity_records.select("id").where(F.col("id").isNotNull()).distinct().join(ledger.select("id"), "id", "left_anti")


def laps_of(laps: DataFrame, activity_ids: DataFrame) -> DataFrame:
    """Laps whose activity is one of ``activity_ids``."""
    return laps.join(activity_ids.select(F.col("id").alias("activity")), "activity", "left_semi").select(*laps.columns)


def insert_only_merge(stored: DataFrame, batch_records: DataFrame) -> DataFrame:
    """Stored rows plus the first batch record of each id absent from them; stored rows always win."""
    fresh = first_by_arrival(batch_records).join(stored.select("id"), "id", "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def rebuild_ledger(ledger: DataFrame, activity_records: DataFrame) -> DataFrame:
    """Every id of the ledger or of the listed records, once."""
    listed = activity_records.select("id").where(F.col("id").isNotNull())
    return ledger.select("id").unionByName(listed).distinct()
