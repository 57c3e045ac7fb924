"""Next pickups, shared trips and spells of activity, against reference SQL and plain versions over made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from tripkit import jobs
from tripkit.operators.matching import join_next, longest_overlapping, longest_overlaps
from tripkit.operators.spells import activity_spells
from tripkit.plans import core, dispatch

START = dt.datetime(2021, 1, 1)


@pytest.fixture(scope="module")
def con(sf0001):
    con = duck(sf0001)
    con.execute(f"CREATE TABLE fact AS {core.FACT_TRIPS_SQL}")
    return con


def test_reports_match_reference_sql(spark, sf0001, con):
    assert_same(jobs.next_pickup_after_dropoff(spark, sf0001), con, dispatch.NEXT_PICKUP_SQL)
    assert_same(jobs.poolable_trips(spark, sf0001), con, dispatch.POOLABLE_TRIPS_SQL)
    assert_same(jobs.base_activity_sessions(spark, sf0001), con, dispatch.BASE_ACTIVITY_SESSIONS_SQL)


def test_longest_overlaps_match_a_comparison_of_all_pairs():
    draw = random.Random(4)
    for _ in range(400):
        intervals = sorted((a := draw.randrange(25), a + draw.randrange(1, draw.choice((4, 20)))) for _ in range(draw.randrange(1, 30)))
        start, end = np.array(intervals).T
        shared, other = longest_overlaps(start, end)
        for i, (a, b) in enumerate(intervals):
            most = max((min(b, d) - max(a, c), -k) for k, (c, d) in enumerate(intervals) if k != i) if len(intervals) > 1 else (0, 0)
            assert (max(shared[i], 0), other[i] if shared[i] > 0 else 0) == (max(most[0], 0), -most[1] if most[0] > 0 else 0)


def test_partners_of_one_busy_key_over_several_days(spark):
    draw = random.Random(5)
    rows = [("hot" if draw.random() < 0.9 else draw.choice(("a", None)), START + dt.timedelta(seconds=draw.randrange(200_000)), draw.choice((60, 900, 90_000, 0, -50)), k) for k in range(600)]
    rows = [(key, at, at + dt.timedelta(seconds=draw.randrange(1, length) if length > 0 else length), k) for key, at, length, k in rows] + [("hot", START, None, -1)]
    frame = spark.createDataFrame(rows, "zone string, a timestamp_ntz, b timestamp_ntz, id int").repartition(5)
    want = {}
    for key, a, b, k in rows:
        partners = [((min(b, d) - max(a, c)).total_seconds(), c, i) for z, c, d, i in rows if key and z == key and i != k and b and d and b > a and d > c and max(a, c) < min(b, d)]
        if partners:
            shared, _, partner = min(partners, key=lambda p: (-p[0], p[1], p[2]))
            want[k] = (partner, shared)
    got = longest_overlapping(frame, ["zone"], "a", "b", ["id"]).collect()
    assert {r.id: (r.partner_id, r.shared_seconds) for r in got} == want and len(got) == len(want)
    assert longest_overlapping(frame.limit(0), ["zone"], "a", "b", ["id"]).count() == 0


def test_next_rows_across_hours_and_ties(spark):
    draw = random.Random(6)
    at = lambda: START + dt.timedelta(seconds=draw.randrange(40) * 1800) if draw.random() < 0.95 else None
    left = [(k, draw.choice(("hot", "hot", "b", None)), at()) for k in range(200)]
    right = [(draw.choice((1, 2, 3, None)), draw.choice(("hot", "c", None)), at()) for _ in range(40)]
    found = join_next(spark.createDataFrame(left, "id int, zone string, at timestamp_ntz"), spark.createDataFrame(right, "vendor int, zone string, at timestamp_ntz"), ["zone"], "at", ["vendor"])
    got = {r.id: r.next and (r.next.at, r.next.vendor) for r in found.collect()}
    for k, zone, moment in left:
        later = [(a, v is None, v) for v, z, a in right if zone and z == zone and a and moment and a >= moment]
        best = min(later, key=lambda x: (x[0], x[1], x[2] or 0), default=None)
        assert got[k] == (best and (best[0], best[2]))
    assert len(got) == len(left)


def test_spells_end_after_exactly_the_pause(spark):
    minute = lambda m: START + dt.timedelta(minutes=m)
    rows = [("a", 0, 10), ("a", 39, None), ("a", 69, 70), ("a", 99, 95), ("a", 130, 4000), ("a", 200, 210), ("a", 4029, 4030), ("b", 5, 5), ("b", 5, 5), (None, 1, 2)]
    frame = spark.createDataFrame([(k, minute(a), b and minute(b)) for k, a, b in rows], "base string, a timestamp_ntz, b timestamp_ntz")
    got = {(r.base, r.started_at, r.ended_at, r.rows) for r in activity_spells(frame, ["base"], "a", "b").collect()}
    assert got == {("a", minute(0), minute(39), 2), ("a", minute(69), minute(99), 2), ("a", minute(130), minute(4030), 3), ("b", minute(5), minute(5), 2), (None, minute(1), minute(2), 1)}
