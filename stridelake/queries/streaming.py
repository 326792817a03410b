"""Streaming queries: the feeds under a store root consumed as file streams to completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import scratch_path
from ..sources.store import table_path
from ..streaming import sync, weekly_summary


def _landed(root: str, name: str) -> str:
    """A pattern for the table's own path: only by one can a stream read a single file as well as a folder."""
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def streaming_sync(spark: SparkSession, root: str) -> DataFrame:
    """Stream both feeds into a new store, starting from the ``seen_ids`` ledger; the final activity table."""
    store = scratch_path(spark, "stream-store")
    sync.run_streaming_sync(
        spark,
        (_landed(root, "activity_feed"), None),
        (_landed(root, "lap_feed"), None),
        store,
        checkpoint=scratch_path(spark, "stream-checkpoint"),
        initial_ledger=table_path(root, "seen_ids"),
    )
    return sync.stored_activities(spark, store)


def streaming_weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stream the activity feed into a weekly summary kept current per micro-batch; the final summary."""
    store = scratch_path(spark, "stream-summary")
    weekly_summary.run_streaming_weekly_summary(
        spark, (_landed(root, "activity_feed"), None), store, checkpoint=scratch_path(spark, "stream-summary-checkpoint")
    )
    return weekly_summary.current_summary(spark, store)
