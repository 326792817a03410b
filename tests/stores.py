"""Small stores built by the tests, in the layout of the landed feed tables."""

from __future__ import annotations

import datetime as dt
import os

from stridelake import schemas

BASE = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def _row(schema, values: dict) -> tuple:
    return tuple(values.get(f.name) for f in schema.fields)


def activity_feed_rows(records: list[dict]) -> list[tuple]:
    """Feed rows in the given arrival order; ``athlete`` is an id (default 1)."""
    rows = []
    for i, r in enumerate(records):
        v = dict(r)
        v.setdefault("landed_file", f"feed/page-{i:04d}.json")
        v.setdefault("position", 0)
        v.setdefault("fetched_at", BASE + dt.timedelta(hours=i))
        athlete = v.pop("athlete", 1)
        v["athlete"] = {"id": athlete, "resource_state": 1}
        rows.append(_row(schemas.ACTIVITY_FEED, v))
    return rows


def lap_feed_rows(records: list[dict]) -> list[tuple]:
    rows = []
    for i, r in enumerate(records):
        v = dict(r)
        v.setdefault("landed_file", f"feed/laps-{i:04d}.json")
        v.setdefault("position", 0)
        v.setdefault("fetched_at", BASE + dt.timedelta(hours=i))
        activity = v.pop("activity", None)
        v["activity"] = {"id": activity, "visibility": "everyone", "resource_state": 1}
        v["athlete"] = {"id": v.pop("athlete", 1), "resource_state": 1}
        rows.append(_row(schemas.LAP_FEED, v))
    return rows


def write_store(spark, root: str, activities: list[dict], laps: list[dict], seen_ids=(), aliases=(), fixes=()) -> str:
    os.makedirs(root, exist_ok=True)
    spark.createDataFrame(activity_feed_rows(activities), schemas.ACTIVITY_FEED).coalesce(1).write.parquet(
        f"{root}/activity_feed.parquet"
    )
    spark.createDataFrame(lap_feed_rows(laps), schemas.LAP_FEED).coalesce(1).write.parquet(f"{root}/lap_feed.parquet")
    spark.createDataFrame([(i,) for i in seen_ids], schemas.LEDGER).write.parquet(f"{root}/seen_ids.parquet")
    spark.createDataFrame(list(aliases), schemas.PLAN_ALIASES).write.parquet(f"{root}/plan_aliases.parquet")
    spark.createDataFrame(list(fixes), schemas.ACTIVITY_FIXES).write.parquet(f"{root}/activity_fixes.parquet")
    return root
