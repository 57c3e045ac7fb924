"""Streams with state and timers, over small made-up monthly files that arrive one after the other."""

import datetime as dt
import random
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq

from tripkit.streaming.silent_zones import HELD_ROWS, _ends, current_silences, start_silent_zones
from tripkit.streaming.unique_trips import _steps, start_unique_trips, streamed_trips

SCHEMA = pa.schema([("VendorID", pa.string()), ("tpep_pickup_datetime", pa.timestamp("us")), ("tpep_dropoff_datetime", pa.timestamp("us")),
                    ("total_amount", pa.float64()), ("PULocationID", pa.int64()), ("source_file", pa.string())])


def at(month, day, hour=0, year=2021):
    return dt.datetime(year, month, day, hour)


def arrive(folder, month, rows):
    name = f"yellow_tripdata_2021-{month:02d}.csv.gz"
    columns = zip(*((vendor, pickup, pickup + dt.timedelta(minutes=ride), amount, zone, name) for vendor, pickup, ride, amount, zone in rows), strict=True)
    folder.mkdir(exist_ok=True)
    pq.write_table(pa.table([list(c) for c in columns], schema=SCHEMA), folder / f"{month:02d}.parquet")


def run(streams):
    for stream in streams:
        stream.awaitTermination()
    return streams


def test_trips_pass_once_and_old_state_is_forgotten(spark, tmp_path):
    source, target, progress = tmp_path / "in", str(tmp_path / "out"), str(tmp_path / "progress")
    far = at(1, 1, year=2060)
    months = {
        1: [("1", at(1, 31), 9, 5.0, 7), ("1", at(1, 31), 8, None, 7), ("1", at(1, 31), 8, 6.0, 7), ("2", at(1, 31), 5, 1.0, 7), ("1", far, 5, 1.0, 7), (None, at(1, 5), 5, 1.0, 7)],
        2: [("1", at(1, 31), 1, 1.0, 7), ("1", far, 1, 1.0, 7), ("1", at(1, 29), 5, 1.0, 7), ("1", at(1, 29), 5, 1.0, 7), ("1", at(2, 3), 5, 1.0, 7)],
        4: [("1", at(2, 3), 5, 2.0, 7), ("1", at(4, 3), 5, 2.0, 7)],
        6: [("1", at(6, 3), 5, 2.0, 7)],
    }
    for month, rows in months.items():
        arrive(source, month, rows)
        schema = spark.read.parquet(str(source)).schema
        unique, _ = run(start_unique_trips(spark, str(source), schema, target, progress))
    got = sorted((r.late, r.source_file[-9:-7], r.VendorID, r.tpep_pickup_datetime, r.total_amount) for r in streamed_trips(spark, target, schema).collect())
    assert got == [
        (False, "01", "1", at(1, 31), 6.0), (False, "01", "1", far, 1.0), (False, "01", "2", at(1, 31), 1.0), (False, "02", "1", at(2, 3), 1.0),
        (False, "04", "1", at(4, 3), 2.0), (False, "06", "1", at(6, 3), 2.0), (True, "02", "1", at(1, 29), 1.0), (True, "02", "1", at(1, 29), 1.0), (True, "04", "1", at(2, 3), 2.0),
    ]
    # only June and the trip in the far future can still be repeated in time
    kept = spark.read.format("statestore").option("stateVarName", "seen").load(f"{progress}/trips")
    assert sorted(second for row in kept.collect() for second in row.value.pickups) == [int((t - at(1, 1, year=1970)).total_seconds()) for t in (at(6, 3), far)]


def test_trips_of_a_stretch_reach_their_state_as_one_row():
    pickups = [0, 5, 5, 5, 5, 9] * 1000
    amounts = [1.0, None, float("nan"), 3.0, 2.0, float("nan")] * 1000
    day = [at(1, 1) + dt.timedelta(seconds=s) for s in pickups]
    trips = pa.table([["1"] * 6000, day, day, amounts, [7] * 6000, ["yellow_tripdata_2021-01.csv.gz"] * 6000], schema=SCHEMA)
    timed = trips.append_column("_second", pa.array(pickups)).append_column("_stretch", pa.array([0] * 6000)).append_column("_clock", pa.array([0] * 6000))
    steps = _steps(SCHEMA.names, "tpep_dropoff_datetime")
    (groups,) = steps.pack(iter(timed.to_batches(max_chunksize=1000)))
    assert groups.select(["VendorID", "_clock", "_stretch"]).to_pylist() == [{"VendorID": "1", "_clock": 0, "_stretch": 0}]
    (kept,) = steps.unpack(iter([groups.select(["_trips"])]))
    assert kept.schema.names == SCHEMA.names
    assert [str(amount) for amount in kept["total_amount"].to_pylist()] == ["1.0", "2.0", "nan"]


def test_silences_are_raised_by_time_and_mended_by_late_trips(spark, tmp_path):
    source, log, progress = tmp_path / "in", str(tmp_path / "log"), str(tmp_path / "progress")

    def after(month, *pickups):
        arrive(source, month, [("1", pickup, 5, 1.0, zone) for zone, pickup in pickups])
        run([start_silent_zones(spark, str(source), spark.read.parquet(str(source)).schema, log, progress)])
        return {(r.zone, r.silent_since, r.resumed_at) for r in current_silences(spark, log).collect()}

    hourly = [(3, at(1, 1) + dt.timedelta(hours=h)) for h in range(31 * 24)]
    known = after(1, (1, at(1, 2)), (1, at(1, 3)), (1, at(1, 3, 5)), (2, at(1, 30, 12)), (4, at(1, 31)), (1, at(3, 1)), *hourly)
    assert known == {(1, at(1, 2), at(1, 3)), (1, at(1, 3, 5), None), (2, at(1, 30, 12), None), (4, at(1, 31), None)}
    # zone 2 turns out to have had a late trip within a day, zone 4 goes on at once, zone 1 much later
    known = after(2, (2, at(1, 31, 1)), (4, at(1, 31, 20)), (4, at(2, 1, 5)), (1, at(2, 27, 1)), (3, at(2, 28, 23)), (1, at(1, 29)))
    assert known == {
        (1, at(1, 2), at(1, 3)), (1, at(1, 3, 5), at(2, 27, 1)), (2, at(1, 31, 1), None), (4, at(2, 1, 5), None), (3, at(1, 31, 23), at(2, 28, 23)), (1, at(2, 27, 1), None),
    }


def test_a_task_sends_the_ends_of_a_stretch_once_for_all_its_batches():
    def sent(zones, stretches):
        rows = pa.table({"zone": zones, "month_end": [9] * len(zones), "stretch": stretches, "second": range(len(zones))})
        return [row for batch in _ends(iter(rows.to_batches(max_chunksize=10_000))) for row in batch.to_pylist()]

    n = 2 * HELD_ROWS + 5
    found = sent([k % 2 for k in range(n)], [int(k >= 50) for k in range(n)])
    assert sorted(tuple(row.values()) for row in found) == [(0, 9, 0, 48), (0, 9, 50, n - 1), (1, 9, 1, 49), (1, 9, 51, n - 2)]
    assert len(sent(range(n), [0] * n)) == n
    assert sent([], []) == []


def test_silences_longer_than_a_day_across_months_match_all_pickups(spark, tmp_path):
    source, log, progress = tmp_path / "in", str(tmp_path / "log"), str(tmp_path / "progress")
    draw, pickups = random.Random(3), {}
    for month in (1, 2, 3):
        rows = [(zone, at(month, 1) + dt.timedelta(seconds=draw.randrange(-2 * 86_400, 28 * 86_400))) for zone in range(1, 6) for _ in range(12 * zone)]
        rows += rows[:9]
        for zone, pickup in rows:
            pickups.setdefault(zone, set()).add(pickup)
        arrive(source, month, [("1", pickup, 5, 1.0, zone) for zone, pickup in [*rows, (None, at(month, 9))]])
        run([start_silent_zones(spark, str(source), spark.read.parquet(str(source)).schema, log, progress, quiet_hours=37)])
    expected = {
        (zone, since, until) for zone, times in pickups.items() for since, until in pairwise([*sorted(times), None])
        if (until or at(4, 1)) - since >= dt.timedelta(hours=37)
    }
    assert len(expected) > 50
    assert {tuple(r) for r in current_silences(spark, log).collect()} == expected
