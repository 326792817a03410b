"""Hand-worked expectations for one athlete's first sync (the titles and laps are made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stridelake.operators import activities as acts
from stridelake.operators.plans import assign_plan_ids_shared
from stridelake.operators.weekly import weekly_volume
from stridelake.queries import dashboard, derived, jobs, weekly

from .stores import write_store

ACTIVITIES = [
    dict(id=101, name="S1/12 - 1/3 - Plan A - Footing", start_date_local="2024-01-01T07:00:00Z", distance=10000.0, moving_time=3600, average_speed=2.778),
    dict(id=102, name="S1/12 - 2/3 - Plan A - Seuil", start_date_local="2024-01-03T07:00:00Z", distance=8000.0, moving_time=2400, average_speed=3.333),
    dict(id=103, name="S1/12 - 2/3 - Plan A - Côtes - bis", start_date_local="2024-01-04T07:00:00Z", distance=6000.0, moving_time=2400, average_speed=2.5),
    dict(id=104, name="S2/12 - 1/3 - Plan A", start_date_local="2024-01-08T23:30:00Z", distance=12000.0, moving_time=4320, average_speed=2.778),
    dict(id=105, name="Course le matin", start_date_local="2024-01-09T07:00:00Z", distance=0.0, moving_time=600, average_speed=0.0),
    dict(id=106, name="S1/8 - 1/2 - Plan B - Footing", start_date_local="2024-04-01T07:00:00Z", distance=5000.0, moving_time=1800, average_speed=2.778),
    dict(id=101, name="renamed", start_date_local="2024-01-01T07:00:00Z", distance=1.0, moving_time=1, average_speed=1.0),
]
LAPS = [
    dict(id=1, activity=101, distance=6000.0, pace_zone=1),
    dict(id=2, activity=101, distance=4000.0, pace_zone=2),
    dict(id=3, activity=102, distance=2000.0, pace_zone=2),
    dict(id=4, activity=102, distance=4000.0, pace_zone=4),
    dict(id=5, activity=102, distance=1000.0, pace_zone=None),
    dict(id=6, activity=102, distance=1000.0, pace_zone=6),
    dict(id=7, activity=105, distance=0.0, pace_zone=1),
    dict(id=8, activity=999, distance=1000.0, pace_zone=3),
    dict(id=1, activity=101, distance=999.0, pace_zone=5),
]


def one_sync(records, page):
    """All records landed by one sync, in one page, in the given order."""
    when = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    return [dict(r, fetched_at=when, landed_file=page, position=i) for i, r in enumerate(records)]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_store(
        spark, str(tmp_path_factory.mktemp("golden")), one_sync(ACTIVITIES, "feed/page-001.json"), one_sync(LAPS, "feed/laps.json")
    )


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_transformed_activities(spark, golden):
    rows = by_id(jobs.transform_activities(spark, golden))
    assert set(rows) == {101, 102, 103, 104, 105, 106}
    expect = {
        101: ("Plan A", "Footing", 1, 1, 10.0, 6.0),
        102: ("Plan A", "Seuil", 1, 2, 12.0, 5.0),
        103: ("Plan A", "Côtes", 1, 2, 9.0, 60 / 9.0),
        104: ("Plan A", "None", 2, 1, 10.0, 6.0),
        105: ("None", "None", 0, 0, 0.0, None),
        106: ("Plan B", "Footing", 1, 1, 10.0, 6.0),
    }
    for i, (plan, kind, week, session, kmh, pace) in expect.items():
        r = rows[i]
        assert (r.plan_name, r.session_type, r.week_no, r.session_no, r.average_speed) == (plan, kind, week, session, kmh)
        assert (r.average_pace is None) if pace is None else r.average_pace == pytest.approx(pace)
    assert rows[101].name == "S1/12 - 1/3 - Plan A - Footing"
    assert [rows[101][f"z{k}_pct"] for k in range(1, 6)] == pytest.approx([60, 40, 0, 0, 0])
    assert [rows[102][f"z{k}_pct"] for k in range(1, 6)] == pytest.approx([0, 25, 0, 50, 0])
    assert rows[103].z1 is None and rows[104].z1_pct is None
    assert rows[105].z1 == 0.0 and rows[105].z1_pct is None
    assert {i: rows[i].plan_id for i in rows} == {101: 1, 102: 1, 103: 1, 104: 1, 105: 2, 106: 3}


def test_weekly_volume_distinct_plans(spark, golden):
    rows = by_id(weekly.update_weekly_volume(spark, golden))
    got = {i: (r.cumul_weekly_volume, r.total_weekly_volume) for i, r in rows.items()}
    assert got == {101: (10, 24), 102: (18, 24), 103: (24, 24), 104: (12, 12), 105: (0, 0), 106: (5, 5)}


def test_weekly_volume_shared_plans(spark, golden):
    df = acts.with_week_session(acts.with_labels(acts.load_activities(spark, golden, ["athlete", "name", "distance"])))
    df = assign_plan_ids_shared(df).withColumn("distance_km", F.col("distance") / 1000)
    rows = by_id(weekly_volume(df))
    got = {i: (r.plan_id, r.cumul_weekly_volume, r.total_weekly_volume) for i, r in rows.items()}
    assert got == {101: (1, 10, 29), 102: (1, 23, 29), 103: (1, 29, 29), 104: (1, 12, 12), 105: (1, 0, 0), 106: (1, 15, 29)}


def test_dashboard_plan_a(spark, golden):
    rows = dashboard.dashboard(spark, golden, ["Plan A"], dt.date(2024, 1, 1), dt.date(2024, 12, 31)).orderBy("week_no").collect()
    assert [(r.week_no, r.date, r.total_weekly_volume, r.total_weekly_time, r.total_weekly_activities) for r in rows] == [
        (1, dt.date(2024, 1, 1), 24.0, 8400, 3),
        (2, dt.date(2024, 1, 8), 12.0, 4320, 1),
    ]
    assert rows[0].average_weekly_speed == pytest.approx(31 / 3)
    assert rows[1].average_weekly_speed == pytest.approx(10.0)
    assert {r.kpi_total_distance for r in rows} == {36.0}
    assert {r.kpi_weekly_volume for r in rows} == {21.0}


def test_dashboard_without_plans_is_empty(spark, golden):
    assert dashboard.dashboard(spark, golden, [], dt.date(2024, 1, 1), dt.date(2024, 12, 31)).count() == 0


def test_titles_keep_sentinels_and_empty_segments(spark, tmp_path):
    # Titles made up for the test: empty segment, missing segments, en dash, null.
    store = write_store(
        spark, str(tmp_path / "titles"),
        [dict(id=1, name="S1/4 -  - Plan - x"), dict(id=2, name="s3/12 - 5/4"), dict(id=3, name="S1/4 – 1/2 - P - T"), dict(id=4, name=None)],
        [],
    )
    rows = by_id(derived.split_title(spark, store))
    assert (rows[1].week_label, rows[1].session_label, rows[1].plan_name, rows[1].session_type) == ("S1/4", "", "Plan", "x")
    assert (rows[2].plan_name, rows[2].session_type) == ("None", "None")
    assert rows[3].week_label == "S1/4 – 1/2"
    assert (rows[4].week_label, rows[4].session_label, rows[4].plan_name, rows[4].session_type) == ("None",) * 4
    nums = by_id(derived.parse_week_session(spark, store))
    assert (nums[2].week_no, nums[2].plan_weeks, nums[2].session_no, nums[2].sessions_per_week) == (0, 0, 5, 4)
