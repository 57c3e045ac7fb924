"""Pass on each trip once while monthly files stream in, and set aside rows that arrive too late.

State holds the pickup seconds that have been passed on, in stretches of a few
hours per vendor. A timer forgets a stretch when no file can bring such a trip in
time any more, so state covers days and not years.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from tripkit.functions.columns import file_month, seconds
from tripkit.schemas import YELLOW
from tripkit.streaming.state import LATENESS, LATENESS_SECONDS, arriving_files, own_state, started, with_clock

#: Seconds of pickups that share one piece of state.
STRETCH = 6 * 3600
#: Trips that a task gathers before it packs them.
HELD_ROWS = 300_000


class _Steps(NamedTuple):
    """What happens to trips before, in and after the stateful operator."""

    pack: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
    first_of_each_pickup: StatefulProcessor
    unpack: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _steps(columns: list[str], dropoff: str) -> _Steps:
    """Trips of one vendor and stretch travel as one packed table, so that no step handles them row by row."""
    order = ["source_file", dropoff, *(name for name in columns if name not in ("source_file", dropoff))]
    group = ["VendorID", "_clock", "_stretch"]

    def starts(table: pa.Table, keys: list[str]) -> np.ndarray:
        """Whether each row of a sorted table has other keys than the row before."""
        new = np.zeros(len(table), dtype=bool)
        new[:1] = True
        for key in keys:
            new[1:] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
        return new

    def first_rows(table: pa.Table, keys: list[str]) -> pa.Table:
        # nulls last, and before them NaN
        table = table.combine_chunks().sort_by([(name, "ascending") for name in [*keys, *order]])
        return table.filter(pa.array(starts(table, keys)))

    def packed(table: pa.Table) -> bytes:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as stream:
            stream.write_table(table)
        return sink.getvalue().to_pybytes()

    def unpacked(data: bytes) -> pa.Table:
        return pa.ipc.open_stream(data).read_all()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def groups(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = first_rows(pa.Table.from_batches(held), ["VendorID", "_clock", "_second"])
            cuts = np.append(np.flatnonzero(starts(table, group)), len(table))
            heads = table.select(group).take(pa.array(cuts[:-1])).combine_chunks()
            tables = [packed(table.slice(a, b - a).select([*columns, "_second"])) for a, b in pairwise(cuts.tolist())]
            return heads.append_column("_trips", pa.array(tables, pa.binary())).to_batches()[0]

        held: list[pa.RecordBatch] = []
        for batch in batches:
            if len(batch):
                held.append(batch)
            if sum(map(len, held)) >= HELD_ROWS:
                yield groups(held)
                held = []
        if held:
            yield groups(held)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                yield from unpacked(data.as_py()).select(columns).to_batches()

    # a class of this function is sent whole to the worker that prepares the stream, which can't import the library
    class FirstOfEachPickup(StatefulProcessor):
        def init(self, handle: StatefulProcessorHandle) -> None:
            self.handle = handle
            self.seen = handle.getValueState("seen", "pickups array<bigint>")

        def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues) -> Iterator[Row]:
            known = self.seen.get()[0] if self.seen.exists() else []
            if not known:
                self.handle.registerTimer(1000 * ((key[1] + 1) * STRETCH + LATENESS_SECONDS))
            trips = first_rows(pa.concat_tables([unpacked(row["_trips"]) for row in rows]), ["_second"])
            trips = trips.filter(pa.array(~np.isin(trips["_second"].to_numpy(), np.array(known, dtype=np.int64))))
            if len(trips):
                self.seen.update((sorted([*known, *trips["_second"].to_pylist()]),))
                yield Row(_trips=packed(trips))

        def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[Row]:
            self.seen.clear()
            return iter(())

        def close(self) -> None:
            pass

    return _Steps(pack, FirstOfEachPickup(), unpack)


def start_unique_trips(spark: SparkSession, source: str, schema: StructType, target: str, checkpoint: str, pickup: str = "tpep_pickup_datetime",
                       dropoff: str = "tpep_dropoff_datetime", files_per_batch: int = 1, available_now: bool = True) -> list[StreamingQuery]:
    """Start two streams over monthly Parquet files that arrive in `source` in the order of their names.

    Trips go to the folder `target`/trips, each (VendorID, pickup time) once: from the
    first file that has it, with the earliest dropoff there, then the smallest other
    columns, nulls last. Rows picked up more than `LATENESS` before the month in their
    file's name go to `target`/late, repeats included. Rows without a vendor are
    dropped. Each stream keeps its progress under `checkpoint` and goes on there.
    """
    rows = arriving_files(spark, source, schema, files_per_batch).where("VendorID is not null")
    late = F.col(pickup) < file_month("source_file") - F.expr(f"interval {LATENESS}")
    second = seconds(pickup)
    timed = rows.where(~late).withColumns({"_second": second, "_stretch": F.floor(second / STRETCH), "_clock": seconds(file_month("source_file"))})
    steps = _steps(schema.names, dropoff)
    vendor = schema["VendorID"].dataType.simpleString()
    groups = with_clock(timed.mapInArrow(steps.pack, f"VendorID {vendor}, _clock bigint, _stretch bigint, _trips binary"), F.col("_clock"))
    with own_state(spark):
        unique = groups.groupBy("VendorID", "_stretch").transformWithState(steps.first_of_each_pickup, "_trips binary", "Append", "EventTime").mapInArrow(steps.unpack, schema)
        return [started(unique, f"{target}/trips", f"{checkpoint}/trips", available_now), started(rows.where(late), f"{target}/late", f"{checkpoint}/late", available_now)]


def streamed_trips(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """All rows passed on so far, with `late` telling those that came too late."""
    trips, late = (spark.read.schema(schema).parquet(f"{target}/{part}") for part in ("trips", "late"))
    return trips.withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))


# Reference SQL (DuckDB) over all files at once.
_REMAINING = ", ".join(f"{name} NULLS LAST" for name in YELLOW.names if name != "tpep_dropoff_datetime")
UNIQUE_TRIPS_SQL = rf"""
WITH t AS (SELECT *, tpep_pickup_datetime < strptime(regexp_extract(source_file, '_(\d{{4}}-\d{{2}})\.', 1) || '-01', '%Y-%m-%d') - INTERVAL 2 DAY AS late
           FROM yellow_trips WHERE VendorID IS NOT NULL)
SELECT * FROM t WHERE late
UNION ALL SELECT * FROM t WHERE NOT late QUALIFY row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime
  ORDER BY source_file, tpep_dropoff_datetime, {_REMAINING}) = 1
"""
