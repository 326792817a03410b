"""What a snapshot shares with earlier ones, and what cleaning a store merges and deletes."""

import os

from stridelake.plans import sync
from stridelake.sources import snapshots

from .stores import write_store


def files(store):
    return {os.path.join(folder, f) for folder, _, names in os.walk(store) for f in names if f.endswith(".parquet")}


def test_a_small_sync_writes_only_the_weeks_it_touches(spark, scratch):
    def feed(name, ids):
        # Made-up sessions, one in each plan week; the last one falls in the first week again.
        runs = [dict(id=i, name=f"S{i % 60}/60 - 1/3 - Plan - easy", distance=1000.0, start_date_local="2024-01-01T07:00:00Z") for i in ids]
        return write_store(spark, os.path.join(scratch, name), runs, [dict(id=i, activity=i, distance=500.0, pace_zone=1) for i in ids])

    store = os.path.join(scratch, "store")
    first = snapshots.parts(spark, sync.incremental_sync(spark, feed("a", range(60)), store))
    before = files(store)
    snap = sync.incremental_sync(spark, feed("b", [*range(60), 60]), store)
    second = snapshots.parts(spark, snap)
    assert len(first["activities"]) > 20 and len(set(second["activities"]) - set(first["activities"])) == 1
    assert set(first["laps"]) < set(second["laps"]) and before < files(store)
    volumes = {r.id: r.total_weekly_volume for r in sync.read_stored_activities(spark, snap).collect()}
    assert volumes == {i: 2.0 if i in (0, 60) else 1.0 for i in range(61)}


def test_cleaning_keeps_storage_in_proportion_and_snapshots_readable(spark, scratch):
    last, reader = None, None
    for k in range(12):
        rows = spark.range(k * 10, k * 10 + 10).coalesce(1)
        last = snapshots.publish(spark, scratch, {"t": rows}, kept=snapshots.parts(spark, last))
        if k == 7:
            reader = snapshots.read(spark, last, "t", "id long")
        snapshots.clean(spark, scratch, keep=3, grace_seconds=3600)
    assert reader.count() == 80  # planned before four cleanings
    assert snapshots.clean(spark, scratch, keep=3) == []
    left = snapshots.published(spark, scratch)
    assert [snapshots.read(spark, s, "t", "id long").distinct().count() for s in left] == [100, 110, 120]
    assert len(files(scratch)) == 3
    assert snapshots.clean(spark, scratch, keep=3) == [] and len(files(scratch)) == 3


def test_snapshots_of_other_runs_are_named_but_stay(spark, scratch, monkeypatch):
    old = snapshots.publish(spark, scratch, {"t": spark.range(3)})
    monkeypatch.setattr(snapshots, "_written", set())
    new = snapshots.publish(spark, scratch, {"t": spark.range(2)}, kept=snapshots.parts(spark, old))
    assert snapshots.clean(spark, scratch, keep=1) == [old]
    assert [snapshots.read(spark, s, "t", "id long").count() for s in (old, new)] == [3, 5]
