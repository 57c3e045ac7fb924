"""Model scoring and streaming jobs."""

import datetime as dt
import decimal
import tempfile
from tripkit.schemas import YELLOW
from tripkit.streaming.hourly_revenue import compact_log, current_hourly_revenue, start_hourly_revenue


def test_tip_model_beats_mean_baseline(spark, sf001):
    from tripkit import jobs

    scored = jobs.yellow_tip_predictions(spark, sf001)
    report = spark.table("tip_model_errors").first()
    assert scored.count() == report["rows"] > 0
    assert report["mae"] <= 0.85 * report["baseline_mae"]


def _yellow(spark, rows):
    full = []
    for pickup, zone, total in rows:
        vals = {f.name: None for f in YELLOW.fields}
        vals.update({"VendorID": "1", "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup,
                     "PULocationID": zone, "DOLocationID": zone, "total_amount": total})
        full.append(tuple(vals[f.name] for f in YELLOW.fields))
    return spark.createDataFrame(full, YELLOW)


def test_hourly_stream_restart_does_not_double_count(spark):
    work = tempfile.mkdtemp()
    src, log, cp = work + "/src", work + "/log", work + "/cp"
    h = dt.datetime(2020, 1, 1, 5, 10)
    _yellow(spark, [(h, 1, 1.0), (dt.datetime(2019, 12, 31, 23), 1, 100.0)]).write.mode("append").parquet(src)
    start_hourly_revenue(spark, src, YELLOW, log, cp).awaitTermination()
    start_hourly_revenue(spark, src, YELLOW, log, cp).awaitTermination()
    _yellow(spark, [(h, 1, 2.5), (h, 2, 1.0)]).write.mode("append").parquet(src)
    start_hourly_revenue(spark, src, YELLOW, log, cp).awaitTermination()
    got = {(r["zone"], r["amount"], r["number_records"]) for r in current_hourly_revenue(spark, log).collect()}
    assert got == {(1, decimal.Decimal("3.500000000"), 2), (2, decimal.Decimal("1.000000000"), 1)}
    compact_log(spark, log, work + "/compacted")
    compacted = spark.read.parquet(work + "/compacted")
    assert compacted.count() == 2 < spark.read.parquet(log).count()
    assert {tuple(r) for r in current_hourly_revenue(spark, work + "/compacted").collect()} == {tuple(r) for r in current_hourly_revenue(spark, log).collect()}
