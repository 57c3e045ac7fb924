"""Typed schemas of the raw trip services and the zone lookup.

One ``StructType`` per service, in CSV column order. Timestamps carry no time
zone (``TimestampNTZType``); money and distances are doubles in raw data and
become ``decimal(38,9)`` from staging on.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, TS, L, D, I = StringType(), TimestampNTZType(), LongType(), DoubleType(), IntegerType()

# The eight money columns, in the order reports list them.
AMOUNTS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
]

MONEY = "decimal(38,9)"


def _struct(fields):
    return StructType([StructField(n, t, True) for n, t in fields])


GREEN = _struct([
    ("VendorID", S), ("lpep_pickup_datetime", TS), ("lpep_dropoff_datetime", TS),
    ("store_and_fwd_flag", S), ("RatecodeID", L), ("PULocationID", L), ("DOLocationID", L),
    ("passenger_count", L), ("trip_distance", D), ("fare_amount", D), ("extra", D),
    ("mta_tax", D), ("tip_amount", D), ("tolls_amount", D), ("ehail_fee", D),
    ("improvement_surcharge", D), ("total_amount", D), ("payment_type", L),
    ("trip_type", L), ("congestion_surcharge", D),
])

YELLOW = _struct([
    ("VendorID", S), ("tpep_pickup_datetime", TS), ("tpep_dropoff_datetime", TS),
    ("passenger_count", L), ("trip_distance", D), ("RatecodeID", S),
    ("store_and_fwd_flag", S), ("PULocationID", L), ("DOLocationID", L),
    ("payment_type", L), ("fare_amount", D), ("extra", D), ("mta_tax", D),
    ("tip_amount", D), ("tolls_amount", D), ("improvement_surcharge", D),
    ("total_amount", D), ("congestion_surcharge", D),
])

FHV = _struct([
    ("dispatching_base_num", S), ("pickup_datetime", TS), ("dropoff_datetime", TS),
    ("PULocationID", L), ("DOLocationID", L), ("SR_Flag", L), ("Affiliated_base_number", S),
])

# High-volume for-hire trips arrive as text; this is their typed form.
FHVHV = _struct([
    ("hvfhs_license_num", S), ("dispatching_base_num", S), ("pickup_datetime", TS),
    ("dropoff_datetime", TS), ("PULocationID", I), ("DOLocationID", I), ("SR_Flag", I),
])

ZONES = _struct([("LocationID", L), ("Borough", S), ("Zone", S), ("service_zone", S)])

SERVICES = {"green": GREEN, "yellow": YELLOW, "fhv": FHV, "fhvhv": FHVHV}

# Pickup and dropoff column names per service.
TIME_COLUMNS = {
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropoff_datetime"),
    "fhvhv": ("pickup_datetime", "dropoff_datetime"),
}


def schema_for(service: str) -> StructType:
    """The declared schema of a service; unknown services are refused."""
    try:
        return SERVICES[service]
    except KeyError:
        raise ValueError(f"unknown service {service!r}; expected one of {sorted(SERVICES)}") from None
