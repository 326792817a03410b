"""Snapshots and exports that survive crashes, repeats and other writers."""

import datetime as dt

import pytest

from stridelake.operators.features import standardize
from stridelake.queries.streaming import streaming_weekly_summary
from stridelake.sources import device, snapshots
from stridelake.streaming import weekly_summary

from .stores import write_store

RUN = {"id": 1, "name": "S1/8 - 1/3 - Base - easy", "type": "Run", "distance": 5000.0, "start_date_local": "2024-05-01T07:00:00Z", "average_speed": 3.0, "moving_time": 1700}


def test_a_crashed_attempt_does_not_block_the_next(spark, scratch, monkeypatch):
    def crash(*_):
        raise RuntimeError("lost before the marker")

    with monkeypatch.context() as broken:
        broken.setattr(snapshots, "_fs", crash)
        with pytest.raises(RuntimeError):
            snapshots.publish(spark, scratch, {"t": spark.range(3)}, "batch-1")
    assert not snapshots.is_published(spark, scratch, "batch-1") and snapshots.latest(spark, scratch) is None
    path = snapshots.publish(spark, scratch, {"t": spark.range(3)}, "batch-1")
    assert snapshots.is_published(spark, scratch, "batch-1") and snapshots.latest(spark, scratch) == path
    later = snapshots.publish(spark, scratch, {"t": spark.range(4)})
    assert snapshots.latest(spark, scratch) == later


def test_a_new_checkpoint_adds_to_an_existing_store(spark, scratch):
    for k in (1, 2):
        write_store(spark, f"{scratch}/in{k}", [RUN | {"id": k}], [])
        source = (f"{scratch}/in{k}/activity_feed.parquet", None)
        weekly_summary.run_streaming_weekly_summary(spark, source, f"{scratch}/store", f"{scratch}/checkpoint{k}")
    snap = snapshots.latest(spark, f"{scratch}/store")
    assert {r["id"] for r in spark.read.parquet(f"{snap}/state").collect()} == {1, 2}


def test_tables_of_part_files_are_streamed(spark, scratch):
    write_store(spark, f"{scratch}/in", [RUN], [])
    assert streaming_weekly_summary(spark, f"{scratch}/in").count() == 1


def test_constant_features_with_gaps_have_no_score(spark):
    rows = spark.createDataFrame([(i, 1, 0.1) for i in range(3)] + [(3, 1, 0.1 + 2e-17)], "id long, athlete long, distance double")
    assert {r["distance"] for r in standardize(rows, ["distance"]).collect()} == {0.0}


def test_exports_are_written_once(spark, scratch):
    listing = "activityId long, ownerId long, startTimeLocal string, distance double"
    candidates = spark.createDataFrame([(7, 1, "2024-05-01 07:00:00", 5.0)], listing)
    none = spark.createDataFrame([], "activity_id long")
    device.export_new(candidates.where("false"), none, f"{scratch}/out")
    assert device.read_exports(spark, f"{scratch}/out").count() == 0
    for _ in range(2):
        device.export_new(candidates, none, f"{scratch}/out")
    assert [(r["activityId"], r["day"]) for r in device.read_exports(spark, f"{scratch}/out").collect()] == [(7, dt.date(2024, 5, 1))]


def test_wide_headers_keep_all_columns(spark, scratch):
    # A made-up export whose distance stands in column 40.
    header = ",".join([f"extra{i}" for i in range(39)] + ["distance"])
    with open(f"{scratch}/5_2024-05-01T07-00-00.csv", "w") as file:
        file.write(f"{header}\n{',' * 39}4.5\n")
    assert [r["distance"] for r in device.read_device_exports(spark, scratch).collect()] == [4.5]
