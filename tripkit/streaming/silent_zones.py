"""Raise an alarm when a zone has had no pickup for a day while trips stream in, and close it at the next pickup.

A timer raises the alarm as soon as event time has moved on far enough; it doesn't
wait for the zone's next trip. Trips that arrive late can split, move or take back a
silence, so every change is logged and the newest word on each silence counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from tripkit.functions.columns import file_month, seconds
from tripkit.streaming.state import LATENESS, LATENESS_SECONDS, arriving_files, month_end, own_state, started, with_clock

CHANGES = "zone bigint, silent_since timestamp_ntz, resumed_at timestamp_ntz, holds boolean, version bigint"
#: Pickups that a task gathers before it drops those that can't border a silence.
HELD_ROWS = 100_000


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last pickup of each zone and stretch in a task's trips, so that a busy zone sends few rows to its state."""
    keys = ["zone", "month_end", "stretch"]
    columns = [*keys, "first", "last"]

    def merged(held: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(held).group_by(keys).aggregate([("first", "min"), ("last", "max")]).rename_columns(columns)

    held: list[pa.Table] = []
    for batch in batches:
        held.append(pa.table([*(batch[key] for key in keys), batch["second"], batch["second"]], names=columns))
        if sum(map(len, held)) >= HELD_ROWS:
            held = [merged(held)]
            if len(held[0]) > HELD_ROWS // 2:
                yield from held.pop().drop_columns("stretch").combine_chunks().to_batches()
    if held:
        yield from merged(held).drop_columns("stretch").combine_chunks().to_batches()


def _silences(quiet_seconds: int) -> StatefulProcessor:
    """Keeps each zone's recent pickups and the silences reported among them, and emits what changes."""
    moment = lambda second: None if second is None else dt.datetime(1970, 1, 1) + dt.timedelta(seconds=second)

    # a class of this function is sent whole to the worker that prepares the stream, which can't import the library
    class Silences(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.zone = handle.getValueState("zone", "pickups array<bigint>, silent array<bigint>, resumed array<bigint>, version bigint")

        def changes(self, key: tuple, pickups: list[int], reported: dict, now: dict, version: int, settled: int) -> Iterator[Row]:
            taken_back = [(since, None, False) for since in reported if since not in now]
            changed = [(since, until, True) for since, until in now.items() if since not in reported or reported[since] != until]
            # later files bring nothing from before `settled`, so only the last pickup before it still matters
            kept = pickups[max(sum(second < settled for second in pickups) - 1, 0) :]
            silent = [since for since in now if since >= kept[0]]
            self.zone.update((kept, silent, [now[since] for since in silent], version + len(taken_back) + len(changed)))
            for number, (since, until, holds) in enumerate(taken_back + changed):
                yield Row(zone=key[0], silent_since=moment(since), resumed_at=moment(until), holds=holds, version=version + number)

        def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
            before, silent, resumed, version = self.zone.get() if self.zone.exists() else ([], [], [], 0)
            new, settled = set(before), 0
            for row in rows:
                new |= {row["first"], row["last"]}
                settled = max(settled, row["month_end"] - LATENESS_SECONDS)
            pickups = sorted(new)
            reported = dict(zip(silent, resumed))
            now = {a: b for a, b in zip(pickups, pickups[1:]) if b - a >= quiet_seconds}
            if pickups[-1] in reported:
                now[pickups[-1]] = None
            self.handle.registerTimer(1000 * (pickups[-1] + quiet_seconds) - 1)
            yield from self.changes(key, pickups, reported, now, version, settled)

        def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
            pickups, silent, resumed, version = self.zone.get()
            reported = dict(zip(silent, resumed))
            if timerValues.getCurrentWatermarkInMs() >= 1000 * (pickups[-1] + quiet_seconds):
                yield from self.changes(key, pickups, reported, reported | {pickups[-1]: None}, version, pickups[0])

        def close(self) -> None:
            pass

    return Silences()


def start_silent_zones(spark: SparkSession, source: str, schema: StructType, log: str, checkpoint: str, pickup: str = "tpep_pickup_datetime",
                       quiet_hours: int = 24, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over monthly Parquet files that arrive in `source` in the order of their names.

    A trip counts if it was picked up in the month of its file or at most `LATENESS`
    before. Event time moves to the end of a month when its file has arrived.
    Changes of silences are appended to the folder `log`.
    """
    month = file_month("source_file")
    in_time = (F.col(pickup) >= month - F.expr(f"interval {LATENESS}")) & (F.col(pickup) < month + F.expr("interval 1 month"))
    trips = arriving_files(spark, source, schema, files_per_batch).where(in_time & F.col("PULocationID").isNotNull())
    # pickups of one stretch are less than `quiet_hours` apart, so only its first and last can border a silence
    second, quiet_seconds = seconds(pickup), 3600 * quiet_hours
    pickups = trips.select(F.col("PULocationID").cast("bigint").alias("zone"), month_end("source_file").alias("month_end"), F.floor(second / quiet_seconds).alias("stretch"), second.alias("second"))
    ends = with_clock(pickups.mapInArrow(_ends, "zone bigint, month_end bigint, first bigint, last bigint"), F.col("month_end"))
    with own_state(spark):
        return started(ends.groupBy("zone").transformWithState(_silences(quiet_seconds), CHANGES, "Append", "EventTime"), log, checkpoint, available_now)


def current_silences(spark: SparkSession, log: str) -> DataFrame:
    """All silences as they are known now; those that go on have no resumed_at."""
    newest = spark.read.schema(CHANGES).parquet(log).groupBy("zone", "silent_since").agg(F.max_by(F.struct("resumed_at", "holds"), "version").alias("newest"))
    return newest.where("newest.holds").select("zone", "silent_since", "newest.resumed_at")


# Reference SQL (DuckDB) over all files at once.
SILENT_ZONES_SQL = r"""
WITH t AS (SELECT PULocationID AS zone, tpep_pickup_datetime AS pickup, strptime(regexp_extract(source_file, '_(\d{4}-\d{2})\.', 1) || '-01', '%Y-%m-%d') AS month FROM yellow_trips),
counted AS (SELECT zone, pickup, LEAD(pickup) OVER (PARTITION BY zone ORDER BY pickup) AS later FROM t WHERE pickup >= month - INTERVAL 2 DAY AND pickup < month + INTERVAL 1 MONTH)
SELECT zone, pickup AS silent_since, later AS resumed_at FROM counted
WHERE date_diff('second', pickup, coalesce(later, (SELECT MAX(month) + INTERVAL 1 MONTH FROM t))) >= 86400
"""
