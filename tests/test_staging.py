"""Staging, facts and the mart on hand-built trips."""

import datetime as dt

from tripkit.plans import core, staging
from tripkit.schemas import GREEN, YELLOW


def ts(h, m=0, day=1, month=1):
    return dt.datetime(2019, month, day, h, m)


def green_rows(spark, rows):
    """Trips with every green column; unspecified values are NULL or simple amounts."""
    full = []
    for r in rows:
        base = {f.name: None for f in GREEN.fields}
        base.update({"fare_amount": 10.0, "total_amount": 12.5, "trip_distance": 1.0})
        base.update(r)
        full.append(tuple(base[f.name] for f in GREEN.fields))
    return spark.createDataFrame(full, GREEN)


def test_dedup_keeps_earliest_dropoff_under_any_partitioning(spark):
    rows = [
        {"VendorID": "2", "lpep_pickup_datetime": ts(0), "lpep_dropoff_datetime": ts(0, 20), "PULocationID": 1, "DOLocationID": 2},
        {"VendorID": "2", "lpep_pickup_datetime": ts(0), "lpep_dropoff_datetime": ts(0, 10), "PULocationID": 1, "DOLocationID": 2},
        {"VendorID": None, "lpep_pickup_datetime": ts(1), "lpep_dropoff_datetime": ts(1, 10), "PULocationID": 1, "DOLocationID": 2},
    ]
    raw = green_rows(spark, rows)
    for parts in (1, 3, 7):
        got = staging.stage_green(raw.repartition(parts)).collect()
        assert len(got) == 1
        assert got[0]["dropoff_datetime"] == ts(0, 10)


def test_exact_repeats_collapse_and_dedup_is_idempotent(spark):
    row = {"VendorID": "1", "lpep_pickup_datetime": ts(3), "lpep_dropoff_datetime": ts(3, 5), "PULocationID": 4, "DOLocationID": 4}
    raw = green_rows(spark, [row, row, row])
    from tripkit.operators.dedup import dedup_on_pickup

    once = dedup_on_pickup(raw, "lpep_pickup_datetime", "lpep_dropoff_datetime")
    twice = dedup_on_pickup(once, "lpep_pickup_datetime", "lpep_dropoff_datetime")
    assert once.count() == 1 and sorted(once.collect()) == sorted(twice.collect())


def test_same_vendor_and_dropoff_share_a_key(spark):
    rows = [
        {"VendorID": "2", "lpep_pickup_datetime": ts(0), "lpep_dropoff_datetime": ts(0, 30), "PULocationID": 1, "DOLocationID": 2},
        {"VendorID": "2", "lpep_pickup_datetime": ts(0, 5), "lpep_dropoff_datetime": ts(0, 30), "PULocationID": 1, "DOLocationID": 2},
    ]
    staged = staging.stage_green(green_rows(spark, rows))
    keys = [r["tripid"] for r in staged.collect()]
    assert len(keys) == 2 and keys[0] == keys[1]


def test_staged_types_and_money(spark):
    row = {"VendorID": "2", "lpep_pickup_datetime": ts(0), "lpep_dropoff_datetime": ts(0, 30), "PULocationID": 1,
           "DOLocationID": 2, "payment_type": 1, "fare_amount": 0.1, "RatecodeID": 1}
    r = staging.stage_green(green_rows(spark, [row])).first()
    assert str(r["fare_amount"]) == "0.100000000"
    assert r["payment_type_description"] == "Credit card" and r["vendorid"] == 2


def test_yellow_text_rate_code_is_read_as_number(spark):
    vals = {f.name: None for f in YELLOW.fields}
    vals.update({"VendorID": "1", "tpep_pickup_datetime": ts(0), "tpep_dropoff_datetime": ts(1), "RatecodeID": "5.0",
                 "PULocationID": 1, "DOLocationID": 1})
    df = spark.createDataFrame([tuple(vals[f.name] for f in YELLOW.fields)], YELLOW)
    assert staging.stage_yellow(df).first()["ratecodeid"] == 5


def _zones(spark):
    return spark.createDataFrame(
        [(1, "Queens", "Alpha", "Boro Zone"), (2, "Queens", "Twin", "Boro Zone"), (3, "Bronx", "Twin", "Boro Zone"),
         (264, "Unknown", "NV", "N/A")],
        "LocationID bigint, Borough string, Zone string, service_zone string",
    )


def test_fact_drops_unknown_missing_and_null_dropoffs(spark):
    rows = [
        {"VendorID": "1", "lpep_pickup_datetime": ts(0), "lpep_dropoff_datetime": ts(1), "PULocationID": 1, "DOLocationID": 264},
        {"VendorID": "1", "lpep_pickup_datetime": ts(2), "lpep_dropoff_datetime": ts(3), "PULocationID": 1, "DOLocationID": 266},
        {"VendorID": "1", "lpep_pickup_datetime": ts(4), "lpep_dropoff_datetime": ts(5), "PULocationID": 1, "DOLocationID": None},
        {"VendorID": "1", "lpep_pickup_datetime": ts(6), "lpep_dropoff_datetime": ts(7), "PULocationID": 1, "DOLocationID": 2},
    ]
    g = staging.stage_green(green_rows(spark, rows))
    empty = staging.stage_yellow(spark.createDataFrame([], YELLOW))
    fact = core.fact_trips(g, empty, _zones(spark))
    got = fact.collect()
    assert len(got) == 1 and got[0]["dropoff_zone"] == "Twin" and got[0]["service_type"] == "Green"


def test_fact_plan_broadcasts_zones(spark, sf0001):
    g = staging.stage_green(spark.createDataFrame([], GREEN))
    y = staging.stage_yellow(spark.createDataFrame([], YELLOW))
    plan = core.fact_trips(g, y, spark.read.parquet(f"{sf0001}/zone_lookup.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_mart_merges_shared_names_and_counts_trips(spark):
    rows = [
        {"VendorID": "1", "lpep_pickup_datetime": ts(0), "lpep_dropoff_datetime": ts(1), "PULocationID": 2, "DOLocationID": 1, "passenger_count": 1},
        {"VendorID": "1", "lpep_pickup_datetime": ts(2), "lpep_dropoff_datetime": ts(3), "PULocationID": 3, "DOLocationID": 1, "passenger_count": None},
    ]
    g = staging.stage_green(green_rows(spark, rows))
    y = staging.stage_yellow(spark.createDataFrame([], YELLOW))
    fact = core.fact_trips(g, y, _zones(spark))
    mart = core.monthly_zone_revenue(fact).collect()
    assert len(mart) == 1
    r = mart[0]
    assert r["revenue_zone"] == "Twin" and r["total_monthly_trips"] == 2
    assert r["avg_montly_passenger_count"] == 1.0 and str(r["revenue_monthly_total_amount"]) == "25.000000000"
    assert r["revenue_month"] == dt.datetime(2019, 1, 1)
    assert fact.count() == mart[0]["total_monthly_trips"]


def test_all_null_sum_is_null(spark):
    rows = [{"VendorID": "1", "lpep_pickup_datetime": ts(0), "lpep_dropoff_datetime": ts(1), "PULocationID": 1,
             "DOLocationID": 1, "total_amount": None}]
    g = staging.stage_green(green_rows(spark, rows))
    y = staging.stage_yellow(spark.createDataFrame([], YELLOW))
    mart = core.monthly_zone_revenue(core.fact_trips(g, y, _zones(spark)))
    assert mart.first()["revenue_monthly_total_amount"] is None
