"""Manual corrections and repairs of activities.

Corrections are rows of a fixes table: ``set`` replaces one field with a new
value given as text, ``delete`` removes the activity. A field corrected more
than once takes its latest correction (latest ``noted_at``, then larger
``fix_id``). Fixes naming unknown ids change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.titles import is_labelled

# Fields a correction may set, with the type its text value is cast to
# (None: taken as it is).
PATCHABLE: dict[str, str | None] = {
    "name": None,
    "distance": "double",
    "type": None,
    "workout_type": "int",
    "moving_time": "bigint",
}


def apply_deletions(activities: DataFrame, fixes: DataFrame) -> DataFrame:
    """Activities whose id no ``delete`` fix names."""
    deleted = fixes.where(F.col("action") == "delete").select(F.col("activity_id").alias("id"))
    return activities.join(deleted, "id", "left_anti")


def latest_patches(fixes: DataFrame) -> DataFrame:
    """One row per corrected activity: for each patchable field, whether it is set and its value."""
    latest = (
        fixes.where((F.col("action") == "set") & F.col("field").isin(list(PATCHABLE)))
        .groupBy("activity_id", "field")
        .agg(F.max_by("value", F.struct("noted_at", "fix_id")).alias("value"))
    )
    aggs = []
    for field in PATCHABLE:
        aggs.append(F.max(F.col("field") == field).alias(f"_has_{field}"))
        aggs.append(F.max(F.when(F.col("field") == field, F.col("value"))).alias(f"_v_{field}"))
    return latest.groupBy("activity_id").agg(*aggs)


def apply_patches(activities: DataFrame, fixes: DataFrame) -> DataFrame:
    """Replace patched fields by their latest correction; numbers are trimmed and cast, null when they do not cast."""
    patches = latest_patches(fixes)
    joined = activities.join(patches, activities["id"] == patches["activity_id"], "left")
    replaced = {}
    for field, cast in PATCHABLE.items():
        if field not in activities.columns:
            continue
        value = F.col(f"_v_{field}")
        if cast is not None:
            value = F.trim(value).try_cast(cast)
        replaced[field] = F.when(F.col(f"_has_{field}"), value).otherwise(F.col(field))
    return joined.withColumns(replaced).select(*activities.columns)


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    """Replace nulls in the given columns by constants."""
    return df.fillna(values)


def drop_unlabelled(df: DataFrame) -> DataFrame:
    """Keep rows whose stored week and session labels both hold real text."""
    return df.where(is_labelled(F.col("week_label")) & is_labelled(F.col("session_label")))
