"""Landed activity and lap feeds as typed, flattened records.

A sync lands each listing page (up to 200 activity records, newest first)
and each activity's lap array as a file. A failed request lands an error
object instead, which reads as a record with a null id and a ``message``.
Records keep their arrival columns (``fetched_at``, ``landed_file``,
``position``), which define the order in which listings were seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from .store import read_table

ACTIVITY_COLUMNS = schemas.names(schemas.ACTIVITY)
LAP_COLUMNS = schemas.names(schemas.LAP)
ARRIVAL = schemas.ARRIVAL_COLUMNS


def _activity_field(name: str) -> Column:
    if name == "athlete":
        return F.col("athlete.id").alias("athlete")
    return F.col(name)


def _lap_field(name: str) -> Column:
    if name in ("activity", "athlete"):
        return F.col(f"{name}.id").alias(name)
    return F.col(name)


def activity_records(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Flatten landed activity records, dropping error records.

    ``athlete`` becomes the athlete id; the map, coordinates and every field
    outside the stored set are dropped. ``columns`` restricts the stored
    fields kept (``id`` and the arrival columns are always kept), so a query
    reads only what it needs from the scan.
    """
    wanted = ACTIVITY_COLUMNS if columns is None else ["id"] + [c for c in ACTIVITY_COLUMNS if c in columns and c != "id"]
    return feed.where(F.col("id").isNotNull()).select(*[_activity_field(c) for c in wanted], *ARRIVAL)


def lap_records(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Flatten landed lap records, dropping error records.

    ``activity`` and ``athlete`` become their ids; laps of activities that were
    never listed are kept, and ``pace_zone`` is carried as it is.
    """
    wanted = LAP_COLUMNS if columns is None else ["id"] + [c for c in LAP_COLUMNS if c in columns and c != "id"]
    return feed.where(F.col("id").isNotNull()).select(*[_lap_field(c) for c in wanted], *ARRIVAL)


def read_activity_records(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return activity_records(read_table(spark, root, "activity_feed"), columns)


def read_lap_records(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return lap_records(read_table(spark, root, "lap_feed"), columns)


def read_landed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every file below ``path`` as one document: ``landed_file``, ``fetched_at`` (when it landed) and ``body``."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("landed_file"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def landed_records(documents: DataFrame, record_schema: T.StructType) -> DataFrame:
    """The records in landed JSON documents, in the layout of a landed feed table, with their ``status``.

    A document (``landed_file``, ``fetched_at``, ``body``) holds a page, which is a list of
    records, or a bare object. Every object becomes one row with its 0-based
    ``position``: a ``record`` if it has an id, else an ``error``, which keeps its
    ``message``. A document that is cut off, empty or no JSON becomes one
    ``truncated`` row at position 0. An empty page has no rows.
    """
    record_schema = T.StructType([f for f in record_schema.fields if f.name not in ARRIVAL])
    # A bare object is read as a list of one: a cut-off list is null, a cut-off object would look like an empty record.
    body = F.regexp_replace("body", r"^\s+", "")
    page = F.when(body.startswith("["), body).when(body != "", F.concat(F.lit("["), body, F.lit("]")))
    parsed = documents.select("landed_file", "fetched_at", F.from_json(page, T.ArrayType(record_schema)).alias("_page"))
    rows = parsed.where(F.col("_page").isNull() | (F.size("_page") > 0)).select(
        "landed_file", "fetched_at", F.posexplode_outer("_page").alias("_at", "_r")
    )
    status = F.when(F.col("_at").isNull(), "truncated").when(F.col("_r.id").isNull(), "error").otherwise("record")
    return rows.select(
        F.col("_r.id").alias("id"),
        "landed_file",
        F.coalesce("_at", F.lit(0)).cast("int").alias("position"),
        "fetched_at",
        *[F.col(f"_r.{f.name}").alias(f.name) for f in record_schema.fields if f.name != "id"],
        status.alias("status"),
    )
