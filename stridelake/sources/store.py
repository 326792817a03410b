"""Named tables of a store folder.

A store folder holds one Parquet table per name (``<root>/<name>.parquet``).
Every read goes through a declared schema, so Catalyst prunes the columns a
query does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "activity_feed": schemas.ACTIVITY_FEED,
    "lap_feed": schemas.LAP_FEED,
    "seen_ids": schemas.LEDGER,
    "device_activities": schemas.DEVICE_ACTIVITIES,
    "device_splits": schemas.DEVICE_SPLITS,
    "activity_fixes": schemas.ACTIVITY_FIXES,
    "plan_aliases": schemas.PLAN_ALIASES,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of the store at ``root`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
