"""File and table sinks, layouts and source readers on small frames."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripkit.operators.layout import partition_row_counts
from tripkit.sinks import files, tables
from tripkit.sources import catalog, lake


def _local(p):
    return p[5:] if p.startswith("file:") else p


def test_parquet_write_refuses_existing_folder(spark):
    out = tempfile.mkdtemp() + "/t"
    df = spark.range(5)
    files.write_parquet(df, out)
    with pytest.raises(Exception):
        files.write_parquet(df, out)
    assert spark.read.parquet(out).count() == 5
    files.write_parquet(df, out, mode="overwrite")
    assert spark.read.parquet(out).count() == 5


def test_even_and_at_most_files(spark):
    df = spark.range(2400)
    out = tempfile.mkdtemp()
    files.write_even_files(df, out + "/even", 24)
    counts = [pq for pq in glob.glob(out + "/even/*.parquet")]
    assert len(counts) == 24
    import pyarrow.parquet as pq

    rows = [pq.ParquetFile(f).metadata.num_rows for f in counts]
    assert sum(rows) == 2400 and max(rows) - min(rows) <= 8
    files.write_at_most(df.repartition(40), out + "/few", 10)
    assert 1 <= len(glob.glob(out + "/few/*.parquet")) <= 10


def test_partition_row_counts_add_up(spark):
    counts = partition_row_counts(spark.range(100).repartition(3)).collect()
    assert len(counts) == 3 and sum(r[1] for r in counts) == 100


def test_gzip_parquet(spark):
    out = tempfile.mkdtemp() + "/g.parquet"
    files.write_parquet(spark.range(10), out, compression="gzip")
    import pyarrow.parquet as pq

    f = glob.glob(out + "/*.parquet")[0]
    assert pq.ParquetFile(f).metadata.row_group(0).column(0).compression == "GZIP"


def test_clustered_table_sorts_within_day(spark):
    rows = [(f"B{i % 5}", dt.datetime(2019, 1, 1 + i % 3, 1)) for i in range(60)] + [(None, None)]
    df = spark.createDataFrame(rows, "base string, ts timestamp_ntz").withColumn("day", F.to_date("ts"))
    stored = tables.clustered_table(df, "clustered_test", "day", ["base"], tie_break=["ts"])
    assert stored.count() == 61
    import pyarrow.parquet as pq

    root = _local(spark.sql("DESCRIBE TABLE EXTENDED clustered_test").where("col_name = 'Location'").first()[1])
    for d in glob.glob(root + "/day=*"):
        bases = []
        for f in sorted(glob.glob(d + "/*.parquet")):
            bases += pq.ParquetFile(f).read(columns=["base"]).column("base").to_pylist()
        key = [(b is not None, b) for b in bases]
        assert key == sorted(key)


def test_partition_count_guard(spark):
    df = spark.range(10).withColumn("p", F.col("id"))
    assert tables.check_partition_count(df, ["p"], limit=10) == 10
    with pytest.raises(ValueError):
        tables.check_partition_count(df, ["p"], limit=9)


def test_partition_schemes(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 5, 17, 13, 45), 57)], "t timestamp_ntz, n bigint")
    r = df.select(
        tables.partition_value("t", "hour"), tables.partition_value("t", "month"),
        tables.partition_value("t", "year"), tables.partition_value("n", ("range", 0, 100, 10)),
        tables.partition_value("t", "ingestion", load_date="2024-01-02"),
    ).first()
    assert r[0] == dt.datetime(2020, 5, 17, 13) and r[1] == dt.date(2020, 5, 1) and r[2] == 2020 and r[3] == 50
    assert r[4] == dt.date(2024, 1, 2)


def test_append_counts_and_replace_periods(spark):
    df = spark.createDataFrame([(1, 2019, 2), (2, 2019, 3)], "v bigint, year int, month int")
    name = "append_test_" + os.urandom(3).hex()
    assert tables.append_table(df, name, partition_by=["year", "month"]) == 2
    assert tables.append_table(df.where("month = 2"), name) == 1
    assert spark.table(name).count() == 3
    assert tables.replace_partitions(df.where("month = 2"), name, ["year", "month"]) == 1
    assert sorted(r[0] for r in spark.table(name).collect()) == [1, 2]
    tables.replace_partitions(df.where("month = 2"), name, ["year", "month"])
    assert spark.table(name).count() == 2


def test_append_goes_by_column_name(spark):
    name = "append_order_" + os.urandom(3).hex()
    tables.append_table(spark.createDataFrame([(1, 2)], "x bigint, y bigint"), name)
    tables.append_table(spark.createDataFrame([(20, 10)], "y bigint, x bigint"), name)
    assert sorted(tuple(r) for r in spark.table(name).select("x", "y").collect()) == [(1, 2), (10, 20)]


def test_replacing_a_period_without_rows_empties_it(spark):
    df = spark.createDataFrame([(1, 2019, 2), (2, 2019, 3), (3, 2019, 4)], "v bigint, year int, month int")
    name = "replace_empty_" + os.urandom(3).hex()
    tables.append_table(df, name, partition_by=["year", "month"])
    tables.replace_partitions(df.where("month = 2"), name, ["year", "month"], [(2019, 2), (2019, 3)])
    assert sorted(r[0] for r in spark.table(name).collect()) == [1, 3]


def test_managed_table_belongs_to_the_catalog(spark):
    tables.managed_table(spark.range(3), "managed_test")
    stored = tables.managed_table(spark.range(4), "managed_test")
    kind = spark.sql(f"DESCRIBE TABLE EXTENDED {tables.MANAGED_DATABASE}.managed_test").where("col_name = 'Type'").first()[1]
    assert kind == "MANAGED" and stored.count() == 4


def test_replaced_table_leaves_earlier_frames_readable(spark):
    before = tables.replace_table(spark.range(3), "versions_test")
    tables.replace_table(spark.range(5), "versions_test")
    assert before.count() == 3 and spark.table("versions_test").count() == 5


def test_view_reflects_source_appends(spark):
    name = "view_src_" + os.urandom(3).hex()
    tables.append_table(spark.createDataFrame([(1,)], "v bigint"), name)
    view = catalog.replace_view(spark, "view_test", f"SELECT * FROM {name}")
    assert view.count() == 1
    tables.append_table(spark.createDataFrame([(2,)], "v bigint"), name)
    assert spark.table("view_test").count() == 2
    assert spark.newSession().table("view_test").count() == 2


def test_period_folders_read_only_requested(spark):
    root = tempfile.mkdtemp()
    for m in (1, 2, 3):
        spark.range(m).write.parquet(lake.period_folder(root, "yellow", 2019, m))
    df = lake.read_period_folders(spark, root, "yellow", 2019, [2, 3])
    assert df.count() == 5
    assert "yellow/2019/01" not in df._jdf.queryExecution().executedPlan().toString()


def test_extended_table_stays_clustered(spark):
    import pyarrow.parquet as pq

    def delivery(source, days, bases="CAB"):
        rows = [(b, None if d is None else dt.date(2021, 1, d), source, "") for d in days for b in bases]
        return spark.createDataFrame(rows, "base string, day date, source string, written string")

    def files():
        return {f: pq.ParquetFile(f).read(columns=["base"]).column("base").to_pylist() for f in sorted(glob.glob(root + "/day=*/*.parquet"))}

    def days():
        return {(r.day and r.day.day, r.written): r["count"] for r in spark.table(name).groupBy("day", "written").count().collect()}

    def extend(rows, label):
        return tables.extend_clustered_table(rows, name, "day", ["base"], "source", stamp={"written": label})

    name = "extended_" + os.urandom(3).hex()
    tables.clustered_table(delivery("s1", [1, 2, None]).drop("written").withColumn("written", F.lit("first")), name, "day", ["base"])
    root = _local(spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()[1])
    before = files()
    assert extend(delivery("s2", [2, 3, None], "BBD"), "second") == 15
    assert days() == {(1, "first"): 3, (2, "second"): 6, (3, "second"): 3, (None, "second"): 6}
    after = files()
    assert {f for f in before if "day=2021-01-01" in f} == {f for f in after if "day=2021-01-01" in f}
    for day in ("2021-01-02", "__HIVE_DEFAULT_PARTITION__"):
        assert sum((bases for f, bases in after.items() if f"day={day}" in f), []) == ["A", "B", "B", "B", "C", "D"]
    # a repeated delivery changes nothing; a corrected one leaves none of its old rows
    extend(delivery("s2", [2, 3, None], "BBD"), "second")
    assert days() == {(1, "first"): 3, (2, "second"): 6, (3, "second"): 3, (None, "second"): 6}
    extend(delivery("s2", [4], "D"), "third")
    assert days() == {(1, "first"): 3, (2, "third"): 3, (4, "third"): 1, (None, "third"): 3}
    assert extend(delivery("s3", []), "fourth") == 0
