"""Sessions of both accounts matched by hand-worked cases, and best times against all stretches of made-up laps."""

import datetime as dt
import random

from stridelake.operators.sessions import merge_sessions
from stridelake.operators.stretches import personal_bests

START = dt.datetime(2024, 3, 31, 0, 59, 58)


def test_sessions_match_one_to_one(spark):
    def at(seconds):
        return START + dt.timedelta(seconds=seconds)

    feed = [
        (1, 7, at(0), 1000.0), (2, 7, at(4), 1000.0),  # both near watch 11, 1 by 2 s and 2 by 2 s: the smaller id counts
        (3, 7, at(100), 1000.0), (4, 8, at(103), 1000.0),  # 4 is nearer to watch 13, but the watch is athlete 7's
        (5, 7, at(200), 1000.0), (6, 7, at(300), None), (7, None, at(400), 0.0), (8, 8, None, 5.0), (9, 8, at(500), 990.0), (10, 8, at(600), 989.0),
    ]
    watch = [
        (11, 70, at(2), 1000.0), (13, 70, at(104), 1000.0), (14, 70, at(206), 1000.0),  # 14 starts 6 s after 5
        (15, 70, at(300), None), (16, 90, at(400), 0.0),  # null distances and a null athlete count for nothing
        (17, 80, at(505), 1000.0), (18, 80, at(600), 1000.0), (19, 80, at(700), 1.0),  # 990 is 1 % below 1000, 989 is not
    ]
    fields = "start_utc timestamp_ntz, distance double, sport string, moving_time double, average_heartrate double"
    activities = spark.createDataFrame([(*r, "Run", None, 120.0) for r in feed], f"id long, athlete long, {fields}")
    listing = spark.createDataFrame([(*r, "running", 60.0, 130.0) for r in watch], f"activityId long, ownerId long, {fields}")
    got = merge_sessions(activities, listing).collect()
    assert {(r.source, r.id, r.activityId, r.athlete) for r in got} == {
        ("both", 1, 11, 7), ("feed", 2, None, 7), ("both", 3, 13, 7), ("feed", 4, None, 8), ("feed", 5, None, 7), ("watch", None, 14, 7),
        ("feed", 6, None, 7), ("watch", None, 15, 7), ("feed", 7, None, None), ("watch", None, 16, None), ("feed", 8, None, 8),
        ("both", 9, 17, 8), ("feed", 10, None, 8), ("watch", None, 18, 8), ("watch", None, 19, 8),
    }
    assert len(got) == 15
    both = next(r for r in got if r.id == 1)
    assert (both.sport, both.moving_time, both.average_heartrate) == ("Run", 60.0, 120.0)
    assert merge_sessions(activities.where("false"), listing).count() == len(watch)


def test_best_times_equal_all_stretches(spark):
    rng = random.Random(8)
    laps, runs = [], [(run, run % 3, dt.date(2024, 1, 1 + run)) for run in range(12)]
    for run, _, _ in runs:
        for k in range(rng.randrange(1, 25)):
            distance = rng.choice([1000.0, 999.97, 400.0, 1000.0, 250.5, rng.uniform(1, 3000)])
            lap = [distance, rng.randrange(60, 600)]
            if rng.random() < 0.06:
                lap[rng.randrange(2)] = rng.choice([None, 0])
            laps.append((len(laps), run, k if rng.random() < 0.9 else None, *lap))
    targets = [1000.0, 2500.0, 10000.0]
    best = {}
    for run, athlete, day in runs:
        own = sorted((lap for lap in laps if lap[1] == run), key=lambda lap: (lap[2] is None, lap[2] or 0, lap[0]))
        for target in targets:
            for first in range(len(own)):
                metres = seconds = 0
                for _, _, _, distance, time in own[first:]:
                    if not distance or not time:
                        break
                    metres, seconds = metres + distance, seconds + time
                    if metres >= target - 0.05:
                        found = (seconds * target / metres, run, day)
                        old = best.get((athlete, target))
                        if old is None or found[0] < old[0] * (1 - 1e-9):
                            best[athlete, target] = found
                        break
    got = personal_bests(
        spark.createDataFrame(runs, "id long, athlete long, date date"),
        spark.createDataFrame([(*lap[:3], None if lap[3] is None else float(lap[3]), lap[4]) for lap in laps],
                              "id long, activity long, lap_index int, distance double, moving_time long"),
        targets,
    ).collect()
    assert {(r.athlete, r.target_m): (round(r.best_time, 6), r.activity, r.date) for r in got} == {
        k: (round(v[0], 6), *v[1:]) for k, v in best.items()
    }
