"""Column profiles against counting in plain Python."""

import datetime as dt
import math
from collections import Counter

from tripkit.plans.profile import profile_table, profile_tables


def test_profile_counts_values(spark):
    big = 2**60
    rows = [
        (big, 0.0, "b", dt.datetime(2020, 1, 2), None, {"k": 1}),
        (big + 1, -0.0, "a", dt.datetime(2020, 1, 1), None, None),
        (None, math.nan, "a ", None, None, None),
        (big + 1, math.nan, "b", None, None, None),
        (big, 5.0, "a", dt.datetime(2020, 1, 1), None, None),
    ]
    df = spark.createDataFrame(rows, "`position` bigint, `odd.name` double, t string, at timestamp_ntz, none string, m map<string,int>")
    got = {r.column_name: r for r in profile_table(df).collect()}
    assert sorted(r.position for r in got.values()) == list(range(6))
    number = got["position"]
    assert (number.row_count, number.null_count, number.distinct_count, number.common_count) == (5, 1, 2, 2)
    assert number.common_number == number.lowest_number == float(big) and number.lowest_text is None
    odd = got["odd.name"]
    assert (odd.distinct_count, odd.lowest_number, odd.common_number, odd.common_count) == (3, 0.0, 0.0, 2) and math.isnan(odd.highest_number)
    text = got["t"]
    assert (text.distinct_count, text.lowest_text, text.highest_text, text.common_text, text.common_count) == (3, "a", "b", "a", 2)
    assert got["at"].common_time == dt.datetime(2020, 1, 1) and got["at"].null_count == 2
    none = got["none"]
    assert (none.null_count, none.distinct_count, none.common_count) == (5, 0, 0) and none.lowest_text is none.common_text is None
    assert got["m"].distinct_count == 1 and got["m"].data_type == "map<string,int>"


def test_profile_of_trips_and_of_no_rows(spark, sf0001):
    trips = spark.read.parquet(f"{sf0001}/green_trips.parquet")
    rows = trips.collect()
    for r in profile_tables({"trips": trips, "none": trips.limit(0)}).collect():
        values = [] if r.table_name == "none" else [row[r.position] for row in rows]
        counts = Counter(v for v in values if v is not None)
        assert (r.row_count, r.null_count, r.distinct_count) == (len(values), len(values) - counts.total(), len(counts))
        most = max(counts.values(), default=0)
        shown = [next((v for v in r[k : k + 3] if v is not None), None) for k in (7, 10, 13)]
        expected = [min(counts), max(counts), min(v for v in counts if counts[v] == most)] if counts else [None] * 3
        assert shown == expected and r.common_count == most
