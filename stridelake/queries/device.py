"""Watch listing and export queries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import scratch_path
from ..sources import device
from ..sources.store import read_table

SPORT = "running"
PERIOD = (dt.date(2020, 1, 1), dt.date(2024, 12, 31))


def sport_period_filter(spark: SparkSession, root: str) -> DataFrame:
    """Running sessions of the watch listing started from 2020-01-01 to 2024-12-31."""
    return device.sport_period(read_table(spark, root, "device_activities"), SPORT, *PERIOD)


SPORT_PERIOD_FILTER_SQL = """
SELECT activityId, any_value(ownerId) AS ownerId, any_value(startTimeLocal) AS startTimeLocal,
  any_value(distance) AS distance
FROM device_activities
WHERE activityType.typeKey = 'running'
  AND try_cast(split_part(startTimeLocal, ' ', 1) AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
GROUP BY activityId"""


def exported_ids(splits: DataFrame) -> DataFrame:
    """Activity ids that already have a CSV export, from the export file names."""
    csv_files = splits.where(F.col("file_name").endswith(".csv")).select(
        device.exported_activity_id(F.col("file_name")).alias("activity_id")
    )
    return csv_files.where(F.col("activity_id").isNotNull()).distinct()


def device_export(spark: SparkSession, root: str) -> DataFrame:
    """Export each new running session of the period once, into a fresh export folder; read back."""
    out = scratch_path(spark, "device-export")
    candidates = sport_period_filter(spark, root)
    device.export_new(candidates, exported_ids(read_table(spark, root, "device_splits")), out)
    return device.read_exports(spark, out).select("activityId", "file_name", F.col("day").cast("date").alias("day"))


DEVICE_EXPORT_SQL = """
SELECT activityId,
  CAST(activityId AS VARCHAR) || '_' || replace(replace(startTimeLocal, ' ', 'T'), ':', '-') || '.csv' AS file_name,
  try_cast(split_part(startTimeLocal, ' ', 1) AS DATE) AS day
FROM (
  SELECT activityId, any_value(startTimeLocal) AS startTimeLocal FROM device_activities
  WHERE activityType.typeKey = 'running'
    AND try_cast(split_part(startTimeLocal, ' ', 1) AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'
  GROUP BY activityId)
WHERE activityId NOT IN (
  SELECT try_cast(regexp_extract(file_name, '^(\\d+)_', 1) AS BIGINT) FROM device_splits
  WHERE suffix(file_name, '.csv') AND regexp_extract(file_name, '^(\\d+)_', 1) <> '')"""
