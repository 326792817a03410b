"""The sync jobs: idempotent reruns, late sessions, and streams that stop and restart."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from stridelake import schemas
from stridelake.plans import sync
from stridelake.queries import dashboard, jobs
from stridelake.sources import snapshots
from stridelake.streaming import sync as streaming_sync
from stridelake.streaming import weekly_summary as streaming_summary

from .oracle import assert_same_rows, data_dir, duckdb_result
from .stores import write_store

DAY = dt.datetime(2024, 1, 10, tzinfo=dt.timezone.utc)


def week_rows(spark, ids, landed):
    # Made-up sessions of one plan week.
    titles = {1: "S1/8 - 1/3 - Plan - A", 2: "S1/8 - 2/3 - Plan - B", 3: "S1/8 - 2/3 - Plan - C"}
    return [dict(id=i, name=titles[i], start_date_local=f"2024-01-0{i}T07:00:00Z", distance=1000.0 * i, fetched_at=landed,
                 landed_file=f"feed/{landed:%Y%m%d}/page.json", position=n) for n, i in enumerate(ids)]


def test_rerun_changes_nothing_and_late_sessions_update_their_week(spark, scratch):
    store = os.path.join(scratch, "store")
    first = write_store(spark, os.path.join(scratch, "feed1"), week_rows(spark, [1, 2], DAY), [])
    snap1 = sync.incremental_sync(spark, first, store)
    assert snap1 is not None
    assert sync.incremental_sync(spark, first, store) is None
    assert snapshots.latest(spark, store) == snap1

    later = DAY + dt.timedelta(days=3)
    second = write_store(spark, os.path.join(scratch, "feed2"), week_rows(spark, [1, 2], DAY) + week_rows(spark, [3], later), [])
    snap2 = sync.incremental_sync(spark, second, store)
    stored = sync.read_stored_activities(spark, snap2)
    assert stored.columns.count("total_weekly_volume") == 1
    got = {r.id: (r.cumul_weekly_volume, r.total_weekly_volume) for r in stored.collect()}
    assert got == {1: (1.0, 6.0), 2: (3.0, 6.0), 3: (6.0, 6.0)}
    ledger = snapshots.read(spark, snap2, "ledger", schemas.LEDGER)
    assert sorted(r.id for r in ledger.collect()) == [1, 2, 3]


def split_feed(spark, root, name, folder, parts):
    """Land a feed table as several files, oldest sync first."""
    df = spark.read.parquet(f"{root}/{name}.parquet")
    cuts = sorted({r.fetched_at for r in df.select("fetched_at").distinct().collect()})
    step = max(1, len(cuts) // parts)
    bounds = cuts[::step][1:] + [None]
    lo = None
    paths = []
    for i, hi in enumerate(bounds):
        part = df
        if lo is not None:
            part = part.where(F.col("fetched_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("fetched_at") < F.lit(hi))
        path = os.path.join(folder, f"{i:03d}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
        lo = hi
    return paths


def land(paths, target, glob_name):
    os.makedirs(target, exist_ok=True)
    for p in paths:
        for f in sorted(os.listdir(p)):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(p, f), os.path.join(target, f"{os.path.basename(p)}-{glob_name}.parquet"))


def test_streaming_sync_with_restart_equals_batch_sync(spark, scratch):
    root = data_dir("sf0.001")
    acts = split_feed(spark, root, "activity_feed", os.path.join(scratch, "a"), 6)
    laps = split_feed(spark, root, "lap_feed", os.path.join(scratch, "l"), 6)
    landing_a, landing_l = os.path.join(scratch, "landing-a"), os.path.join(scratch, "landing-l")
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    ledger = f"{root}/seen_ids.parquet"
    half = len(acts) // 2
    land(acts[:half], landing_a, "a")
    land(laps[: len(laps) // 2], landing_l, "l")
    streaming_sync.run_streaming_sync(spark, (landing_a, None), (landing_l, None), store, ckpt, ledger, max_files=1)
    land(acts[half:], landing_a, "a")
    land(laps[len(laps) // 2 :], landing_l, "l")
    streaming_sync.run_streaming_sync(spark, (landing_a, None), (landing_l, None), store, ckpt, ledger, max_files=1)
    got = streaming_sync.stored_activities(spark, store)
    cols = [c for c in got.columns if c != "plan_id"]
    assert_same_rows(got.select(*cols), root, jobs.INCREMENTAL_SYNC_SQL, cols)
    want = duckdb_result(root, jobs.INCREMENTAL_SYNC_SQL)[["id", "athlete", "plan_id"]]
    pairs = {(r.athlete, r.plan_id, w) for r, w in zip(got.select("id", "athlete", "plan_id").orderBy("id").collect(),
                                                     want.sort_values("id").plan_id)}
    by_new = {}
    for athlete, new, old in pairs:
        by_new.setdefault((athlete, new), set()).add(old)
    assert all(len(v) == 1 for v in by_new.values())


def test_streaming_weekly_summary_with_restart_equals_batch(spark, scratch):
    root = data_dir("sf0.001")
    acts = split_feed(spark, root, "activity_feed", os.path.join(scratch, "a"), 5)
    landing = os.path.join(scratch, "landing")
    store, ckpt = os.path.join(scratch, "store"), os.path.join(scratch, "ckpt")
    land(acts[:2], landing, "a")
    streaming_summary.run_streaming_weekly_summary(spark, (landing, None), store, ckpt, max_files=1)
    land(acts[2:], landing, "a")
    streaming_summary.run_streaming_weekly_summary(spark, (landing, None), store, ckpt, max_files=1)
    assert_same_rows(streaming_summary.current_summary(spark, store), root, dashboard.WEEKLY_SUMMARY_SQL)


def test_backfill_twice_gives_the_same_table(spark):
    root = data_dir("sf0.001")
    a = jobs.backfill(spark, root)
    b = jobs.backfill(spark, root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert len(a.columns) == len(schemas.STORED_ACTIVITY.fields)
