"""Watch exports: the activity listing and the per-activity split files.

A watch account exports one CSV file per activity, named
``<activityId>_<YYYY-MM-DD>T<HH-MM-SS>.csv`` after its local start time. The
header layout changed over time (older files carry ``avg_stride_length``,
newer ones ``avg_run_cadence``), so files are aligned by header *name*: a
column a file lacks is null. Spark's CSV reader aligns a multi-file read by
position, so each file is read whole instead and its lines are parsed
against its own header, all inside the tasks. Other files in the folder are
ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from .ledger import read_or_empty

SPLIT_COLUMNS = schemas.DEVICE_SPLIT_COLUMNS
#: Rows that :func:`export_new` writes.
EXPORTS = T.StructType(
    [
        T.StructField("activityId", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("ownerId", T.LongType()),
        T.StructField("startTimeLocal", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("day", T.DateType()),
    ]
)


def _fields(line: Column, width: int) -> Column:
    """The first ``width`` fields of a CSV line."""
    raw = ", ".join(f"c{i} string" for i in range(width))
    parsed = F.from_csv(line, raw, {"quote": '"', "escape": '"'})
    return F.array(*[parsed[f"c{i}"] for i in range(width)])


def read_device_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every ``*.csv`` export in ``folder``: ``file_name``, 0-based ``row_no`` and the split columns."""
    files = (
        spark.read.text(folder, wholetext=True, pathGlobFilter="*.csv")
        .select(F.url_decode(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)).alias("file_name"), "value")
    )
    lines = files.select(
        "file_name", F.posexplode(F.split(F.regexp_replace("value", "\r", ""), "\n")).alias("line_no", "line")
    )
    first = lines.where(F.col("line_no") == 0)
    # No header has more fields than the widest one has commas, and one.
    width = first.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    headers = first.select(F.col("file_name").alias("_hf"), _fields(F.col("line"), width).alias("_header"))
    data = lines.where((F.col("line_no") > 0) & (F.length("line") > 0))
    rows = data.join(headers, F.col("file_name") == F.col("_hf")).select(
        "file_name",
        (F.col("line_no") - 1).cast("int").alias("row_no"),
        F.map_from_arrays(
            F.filter(F.col("_header"), lambda h: h.isNotNull()),
            F.slice(_fields(F.col("line"), width), 1, F.size(F.filter(F.col("_header"), lambda h: h.isNotNull()))),
        ).alias("_by_name"),
    )
    typed = [F.try_element_at(F.col("_by_name"), F.lit(f.name)).try_cast(f.dataType).alias(f.name) for f in SPLIT_COLUMNS.fields]
    return rows.select("file_name", "row_no", *typed)


def consolidate(rows: DataFrame) -> DataFrame:
    """Tag export rows with the activity id and the start time written in their file name."""
    stamp = F.regexp_extract("file_name", r"^[^_]*_(\d{4}-\d{2}-\d{2})T(\d{2})-(\d{2})-(\d{2})\.csv$", 0)
    start = F.when(
        stamp != "",
        F.concat_ws(
            "",
            F.regexp_extract("file_name", r"^[^_]*_(\d{4}-\d{2}-\d{2})T", 1),
            F.lit(" "),
            F.regexp_extract("file_name", r"T(\d{2})-(\d{2})-(\d{2})\.csv$", 1),
            F.lit(":"),
            F.regexp_extract("file_name", r"T(\d{2})-(\d{2})-(\d{2})\.csv$", 2),
            F.lit(":"),
            F.regexp_extract("file_name", r"T(\d{2})-(\d{2})-(\d{2})\.csv$", 3),
        ).try_cast("timestamp_ntz"),
    )
    return rows.select(
        "file_name",
        "row_no",
        exported_activity_id(F.col("file_name")).alias("activity_id"),
        start.alias("file_start"),
        *[f.name for f in SPLIT_COLUMNS.fields],
    )


def exported_activity_id(file_name: Column) -> Column:
    """The digits before the first ``_`` of an export file name, as an id."""
    return F.regexp_extract(file_name, r"^(\d+)_", 1).try_cast("bigint")


def sport_period(listing: DataFrame, sport: str, lo: dt.date, hi: dt.date) -> DataFrame:
    """Distinct activities of ``sport`` whose local start date lies in ``[lo, hi]``.

    Repeated listings of an id are identical copies, so any one is kept.
    """
    day = F.substring_index("startTimeLocal", " ", 1).try_cast("date")
    return (
        listing.where((F.col("activityType.typeKey") == sport) & day.between(F.lit(lo), F.lit(hi)))
        .select("activityId", "ownerId", "startTimeLocal", "distance")
        .dropDuplicates(["activityId"])
    )


def export_file_name(activity_id: Column, start_local: Column) -> Column:
    """``<activityId>_<YYYY-MM-DD>T<HH-MM-SS>.csv`` from the listing's local start text."""
    stamp = F.translate(F.regexp_replace(start_local, " ", "T"), ":", "-")
    return F.concat(activity_id.cast("string"), F.lit("_"), stamp, F.lit(".csv"))


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """The export rows at ``path``; none if nothing was exported there yet."""
    return read_or_empty(spark, path, EXPORTS)


def export_new(candidates: DataFrame, exported_ids: DataFrame, out_path: str) -> DataFrame:
    """Write one export row per candidate not exported yet, partitioned by day; existing exports stay untouched.

    Sessions count as exported if ``exported_ids`` has them or ``out_path`` already holds them.

    Returns what was appended: ``(activityId, file_name, day)``.
    """
    present = read_exports(candidates.sparkSession, out_path).select("activityId")
    known = exported_ids.select(F.col("activity_id").alias("activityId")).unionByName(present)
    fresh = candidates.join(known, "activityId", "left_anti")
    out = fresh.select(
        "activityId",
        export_file_name(F.col("activityId"), F.col("startTimeLocal")).alias("file_name"),
        F.substring_index("startTimeLocal", " ", 1).try_cast("date").alias("day"),
        "ownerId",
        "startTimeLocal",
        "distance",
    )
    out.write.mode("append").partitionBy("day").parquet(out_path)
    return out
