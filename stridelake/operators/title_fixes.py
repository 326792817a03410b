"""Titles that miss the naming convention only by dashes, spaces, letter case or Unicode form."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.titles import SEPARATOR

#: Hyphen-minus, en dash and em dash.
DASH = "[-–—]"
#: ``(?U)`` counts no-break spaces as white space.
SPACED_DASH = rf"(?U)(?<=\s){DASH}(?=\s)"
BEGINS_SPACED = rf"(?U)^[^-–—]*(?<=\s){DASH}\s"
OUTER_SPACE = r"(?U)^\s+|\s+$"


@F.arrow_udf(StringType())
def _composed(texts: pa.Array) -> pa.Array:
    return pa.array([text and unicodedata.normalize("NFC", text) for text in texts.to_pylist()], pa.string())


def _segments(name: Column) -> Column:
    """The trimmed segments of a title; if its first dash stands between spaces, only such dashes part it."""
    parts = F.when(name.rlike(BEGINS_SPACED), F.split(name, SPACED_DASH, -1)).otherwise(F.split(name, DASH, -1))
    return F.transform(parts, lambda part: F.regexp_replace(part, OUTER_SPACE, ""))


def title_fixes(activities: DataFrame) -> DataFrame:
    """``id``, ``athlete``, ``name`` and ``new_name`` of activities whose title should be corrected.

    Only titles that begin with a week and a session label count. Free titles,
    null and titles already in form have no row, and a corrected title needs no
    other correction.
    """
    titled = activities.select("id", "athlete", "name", _segments(F.col("name")).alias("parts"))
    planned = titled.where(F.get("parts", F.lit(0)).rlike(r"\A[Ss][0-9]+/[0-9]+\z") & F.get("parts", F.lit(1)).rlike(r"\A[0-9]+/[0-9]+\z"))
    joined = F.array_join(F.concat(F.array(F.upper(F.get("parts", F.lit(0)))), F.slice("parts", 2, F.size("parts"))), SEPARATOR)
    return planned.select("id", "athlete", "name", _composed(joined).alias("new_name")).where("new_name != name")
