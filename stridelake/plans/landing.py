"""The landing job: raw JSON documents of the activity service become the feed tables.

A sync downloads pages of activities and a lap list for each activity, and stores the
answers as they come. This job reads each document once, with declared schemas, and
appends its records to ``activity_feed`` and ``lap_feed``, which all other jobs read. An
error object or a damaged document becomes an error record, so nothing that arrived is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..sources.feeds import landed_records
from ..sources.ledger import read_or_empty
from ..sources.store import table_path

#: Feed tables by the kind of document they hold.
FEEDS = {"activity": ("activity_feed", schemas.ACTIVITY_FEED), "lap": ("lap_feed", schemas.LAP_FEED)}


def landed_schema(schema: T.StructType) -> T.StructType:
    """A feed table as the landing job writes it: with the ``status`` of each row."""
    return T.StructType([*schema.fields, T.StructField("status", T.StringType())])


def land_feeds(spark: SparkSession, documents: DataFrame, root: str) -> None:
    """Append the records of ``documents`` to the feed tables below ``root``.

    ``documents`` holds ``feed`` (``activity`` or ``lap``), ``landed_file``, ``fetched_at`` and
    ``body``. Files that a table already holds are passed over, so a run that
    broke off can be repeated. Of documents that repeat a ``landed_file``, one is read.
    """
    for kind, (name, schema) in FEEDS.items():
        path = table_path(root, name)
        known = read_or_empty(spark, path, landed_schema(schema)).select("landed_file").distinct()
        new = documents.where(F.col("feed") == kind).dropDuplicates(["landed_file"]).join(known, "landed_file", "left_anti")
        landed_records(new, schema).write.mode("append").parquet(path)


def read_landed(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The feed table of ``kind`` below ``root``, with the ``status`` of each row."""
    name, schema = FEEDS[kind]
    return spark.read.schema(landed_schema(schema)).parquet(table_path(root, name))


def landing_report(spark: SparkSession, root: str) -> DataFrame:
    """What landed in both feeds: every object read and every damaged document, with the main fields."""
    fields = ["name", "start_date_local", "distance", "moving_time", "average_speed", "average_heartrate"]

    def rows(kind: str) -> DataFrame:
        landed = read_landed(spark, root, kind)
        activity = F.col("activity.id") if kind == "lap" else F.lit(None).cast("long")
        return landed.select(
            F.lit(kind).alias("feed"), "landed_file", "position", "status", "message", "id",
            activity.alias("activity"), F.col("athlete.id").alias("athlete"), *fields,
        )

    return rows("activity").unionByName(rows("lap"))
