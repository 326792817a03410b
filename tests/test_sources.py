"""Readers and writers: CSV exchange, landed JSON pages, the ledger and snapshots."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stridelake import schemas
from stridelake.plans.landing import land_feeds, landing_report
from stridelake.plans.sync import incremental_sync, read_stored_activities
from stridelake.sources import csv_exchange, snapshots
from stridelake.sources.feeds import activity_records, landed_records, read_landed_documents
from stridelake.sources.ledger import load_ledger

# Titles made up for the test, with quotes, commas, line breaks, accents,
# a decomposed accent and surrounding spaces.
TITLES = ['He said "go", then ran', "line one\nline two", "Côtes", "Côtes", "  spaced  ", "", None, "a,b,,c"]


def test_csv_round_trip_is_exact(spark, scratch):
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("n", T.IntegerType()),
         T.StructField("x", T.DoubleType()), T.StructField("b", T.BooleanType())]
    )
    rows = [(i, t, i * 3 if i % 2 else None, 0.1 + i / 7 if i % 3 else None, i % 2 == 0) for i, t in enumerate(TITLES)]
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(scratch, "exchange")
    csv_exchange.write_csv(df, path)
    back = {r.id: r for r in csv_exchange.read_csv(spark, path, schema).collect()}
    for r in rows:
        got = back[r[0]]
        assert got.name == (r[1] if r[1] != "" else None)
        assert (got.n, got.x, got.b) == (r[2], r[3], r[4])
    with pytest.raises(Exception):
        csv_exchange.write_csv(df, path)


def test_landed_pages_with_an_error_object(spark, scratch):
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    # A made-up page of two records and a made-up rate-limit error object.
    page = [
        {"id": 11, "name": "S1/4 - 1/2 - P - T", "athlete": {"id": 5, "resource_state": 1}, "distance": 1000.5,
         "map": {"id": "m", "summary_polyline": "abc", "resource_state": 2}, "start_latlng": [1.0, 2.0]},
        {"id": 12, "name": "Run", "athlete": {"id": 5}, "moving_time": 60},
    ]
    with open(os.path.join(folder, "page-001.json"), "w") as f:
        json.dump(page, f)
    with open(os.path.join(folder, "page-002.json"), "w") as f:
        json.dump({"message": "Rate Limit Exceeded", "errors": []}, f)
    feed = landed_records(read_landed_documents(spark, folder), schemas.ACTIVITY_FEED)
    rows = sorted(feed.select("id", "position", "message", "landed_file").collect(), key=lambda r: (r.landed_file, r.position))
    assert [(r.id, r.position, r.message) for r in rows] == [(11, 0, None), (12, 1, None), (None, 0, "Rate Limit Exceeded")]
    recs = {r.id: r for r in activity_records(feed).collect()}
    assert set(recs) == {11, 12}
    assert recs[11].athlete == 5 and recs[11].distance == 1000.5 and recs[12].moving_time == 60


def test_missing_ledger_is_empty_but_a_bad_one_fails(spark, scratch):
    empty = load_ledger(spark, os.path.join(scratch, "nowhere"))
    assert empty.count() == 0 and empty.schema == schemas.LEDGER
    bad = os.path.join(scratch, "bad-ledger")
    spark.createDataFrame([("x",)], "id string").write.parquet(bad)
    with pytest.raises(Exception):
        load_ledger(spark, bad).collect()


def test_unfinished_snapshot_is_ignored(spark, scratch):
    store = os.path.join(scratch, "store")
    first = snapshots.publish(spark, store, {"t": spark.range(3)}, "a-000001")
    spark.range(5).write.parquet(snapshots.snapshot_path(store, "a-000002") + "/t")
    assert snapshots.latest(spark, store) == first
    assert snapshots.is_published(spark, store, "a-000001") and not snapshots.is_published(spark, store, "a-000002")
    assert spark.read.parquet(first + "/t").agg(F.count("*")).first()[0] == 3


def test_landing_keeps_damaged_documents_and_can_be_repeated(spark, scratch):
    lap = {"id": 7, "activity": {"id": 11}, "athlete": {"id": 5}, "distance": 400.0, "pace_zone": 2}
    # Made-up documents: whole, empty, damaged in several ways, and with a field of the wrong type.
    bodies = {
        "a1": ("activity", ' \n[{"id": 11, "name": "é\\"\\n", "distance": 1e3, "athlete": {"id": 5}}, {"message": "none"}]'),
        "a2": ("activity", '[{"id": 20, "name": "cut o'),
        "a3": ("activity", '{"message": "cut o'),
        "a4": ("activity", "[]"),
        "a5": ("activity", ""),
        "a6": ("activity", None),
        "a7": ("activity", '{"id": 12}'),
        "a8": ("activity", '[{"id": 13, "distance": "far"}, {"id": 14, "distance": 2.5}]'),
        "a9": ("activity", "<html>Bad gateway</html>"),
        "l1": ("lap", json.dumps([lap])),
    }
    rows = [(feed, name, dt.datetime(2024, 1, 1), body) for name, (feed, body) in bodies.items()]
    documents = spark.createDataFrame(rows, "feed string, landed_file string, fetched_at timestamp, body string")
    land_feeds(spark, documents.where("landed_file < 'a5'"), scratch)
    for _ in range(2):
        land_feeds(spark, documents.unionByName(documents.limit(3)), scratch)
    report = {(r.landed_file, r.position): r for r in landing_report(spark, scratch).collect()}
    assert {k: (r.status, r.id, r.distance, r.message) for k, r in report.items()} == {
        ("a1", 0): ("record", 11, 1000.0, None), ("a1", 1): ("error", None, None, "none"),
        ("a2", 0): ("truncated", None, None, None), ("a3", 0): ("truncated", None, None, None),
        ("a5", 0): ("truncated", None, None, None), ("a6", 0): ("truncated", None, None, None),
        ("a7", 0): ("record", 12, None, None), ("a8", 0): ("record", 13, None, None), ("a8", 1): ("record", 14, 2.5, None),
        ("a9", 0): ("truncated", None, None, None), ("l1", 0): ("record", 7, 400.0, None),
    }
    assert report["a1", 0].name == 'é"\n' and report["l1", 0].activity == 11
    assert landing_report(spark, scratch).count() == len(report)
    # The landed tables are feed tables: the sync reads them as they are.
    snapshot = incremental_sync(spark, scratch, os.path.join(scratch, "store"))
    assert {r.id for r in read_stored_activities(spark, snapshot).collect()} == {11, 12, 13, 14}
