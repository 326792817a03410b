"""Checks of landed feeds: rejected rows and key repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUARANTINE = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("landed_file", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)


def feed_quarantine(activity_feed: DataFrame, lap_feed: DataFrame) -> DataFrame:
    """Error records of both feeds and laps whose activity was never listed, once per landed row."""

    def rejected(df, source, reason, message):
        return df.select(
            F.lit(source).alias("source"), "landed_file", "position", "fetched_at", F.lit(reason).alias("reason"),
            message.cast("string").alias("message"),
        )

    errors_a = rejected(activity_feed.where(F.col("id").isNull()), "activity", "error_record", F.col("message"))
    errors_l = rejected(lap_feed.where(F.col("id").isNull()), "lap", "error_record", F.col("message"))
    listed = activity_feed.where(F.col("id").isNotNull()).select(F.col("id").alias("_listed")).distinct()
    orphans = lap_feed.where(F.col("id").isNotNull()).join(listed, F.col("activity.id") == F.col("_listed"), "left_anti")
    orphan_rows = rejected(orphans, "lap", "orphan_lap", F.lit(None))
    return errors_a.unionByName(errors_l).unionByName(orphan_rows).dropDuplicates(["source", "landed_file", "position"])


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, non-null ids and distinct ids of each table's ``id``; repeats when they differ."""
    parts = []
    for name, df in tables.items():
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"), F.count("id").alias("id_count"), F.count_distinct("id").alias("distinct_ids")
            ).select(F.lit(name).alias("table_name"), "*")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("has_repeats", F.col("id_count") > F.col("distinct_ids"))
