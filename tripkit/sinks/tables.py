"""Catalog table sinks: replace, append, publish, partitioned and clustered layouts.

Tables are stored under the session's shared root (see ``tripkit.session``) so
that every executor can reach them on a cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tripkit.session import run_folder, table_path
from tripkit.sinks.files import snapshot

# The database that holds managed tables.
MANAGED_DATABASE = "tripkit_managed"

# A warehouse table may have at most this many partitions.
MAX_PARTITIONS = 4000
# A table's rows may be clustered by at most this many columns.
MAX_CLUSTER_COLUMNS = 4
# Rows that one task sorts and writes when a table is laid out.
ROWS_PER_TASK = 2_000_000


def replace_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None, path: str | None = None) -> DataFrame:
    """Create or replace a table from a query; running twice never doubles rows."""
    spark = df.sparkSession
    w = df.write.mode("overwrite").option("path", path or table_path(spark, name))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    return spark.table(name)


def managed_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a table whose files belong to the catalog and go when it is dropped."""
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {MANAGED_DATABASE} LOCATION '{run_folder(spark, 'managed')}'")
    df.write.mode("overwrite").saveAsTable(f"{MANAGED_DATABASE}.{name}")
    return spark.table(f"{MANAGED_DATABASE}.{name}")


def append_table(df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> int:
    """Append rows to a table (creating it if absent) and return the rows appended,
    counted in the same job as the write."""
    spark = df.sparkSession
    obs = Observation("appended_rows")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if spark.catalog.tableExists(name):
        # insertInto goes by position
        counted.select(*spark.table(name).columns).write.insertInto(name, overwrite=False)
    else:
        w = counted.write.mode("append").option("path", table_path(spark, name))
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.saveAsTable(name)
    return int(obs.get.get("rows", 0))


def replace_partitions(df: DataFrame, name: str, partition_by: Sequence[str], periods: Sequence[Sequence] = ()) -> int:
    """Replace the partitions present in ``df`` (dynamic overwrite) and empty those
    of ``periods`` that it has no rows for; other partitions are untouched, so
    reruns are idempotent. Returns rows written."""
    spark = df.sparkSession
    obs = Observation("replaced_rows")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if spark.catalog.tableExists(name):
        # insertInto reads the overwrite mode from the session, not from writer options.
        key = "spark.sql.sources.partitionOverwriteMode"
        before = spark.conf.get(key)
        spark.conf.set(key, "dynamic")
        try:
            counted.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
        finally:
            spark.conf.set(key, before)
        written = {tuple(row) for row in df.select(*partition_by).distinct().collect()} if periods else set()
        for period in periods:
            if tuple(period) not in written:
                values = ", ".join(f"`{c}` = {v!r}" for c, v in zip(partition_by, period, strict=True))
                spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({values})")
    else:
        (
            counted.write.mode("overwrite")
            .option("path", table_path(spark, name))
            .partitionBy(*partition_by)
            .saveAsTable(name)
        )
    return int(obs.get.get("rows", 0))


def publish(df: DataFrame, table: str, fmt: str = "parquet", options: Mapping[str, str] | None = None, mode: str = "overwrite") -> DataFrame:
    """Write a report through a table connector, creating the table.

    ``fmt`` and ``options`` name the connector (for example a warehouse
    connector with its temporary bucket); the default is the session catalog.
    """
    spark = df.sparkSession
    opts = dict(options or {})
    if fmt in ("parquet", "orc", "csv", "json") and "path" not in opts:
        opts["path"] = table_path(spark, table)
    df.write.format(fmt).options(**opts).mode(mode).saveAsTable(table)
    return spark.table(table)


def partition_value(ts: Column | str, scheme, load_date: str | None = None) -> Column:
    """A partition column for a timestamp or number.

    ``scheme`` is 'hour', 'day', 'month' or 'year' for times; ('range', lo, hi,
    step) for integers (values outside [lo, hi) go to NULL); or 'ingestion',
    which stamps every row with the load date.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    zero = F.lit(0)
    if scheme == "hour":
        return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), zero, zero)
    if scheme == "day":
        return F.to_date(c)
    if scheme == "month":
        return F.make_date(F.year(c), F.month(c), F.lit(1))
    if scheme == "year":
        return F.year(c)
    if scheme == "ingestion":
        return F.to_date(F.lit(load_date)) if load_date else F.current_date()
    if isinstance(scheme, tuple) and scheme and scheme[0] == "range":
        _, lo, hi, step = scheme
        return F.when((c >= lo) & (c < hi), F.floor((c - F.lit(lo)) / F.lit(step)) * F.lit(step) + F.lit(lo))
    raise ValueError(f"unknown partition scheme {scheme!r}")


def check_partition_count(df: DataFrame, partition_cols: Sequence[str], limit: int = MAX_PARTITIONS) -> int:
    """Count the distinct partition values and refuse a layout with more than ``limit``.

    The count is an aggregate over the partition columns only (map-side
    combined), so it stays cheap however large the table is.
    """
    n = df.select(*partition_cols).distinct().count()
    if n > limit:
        raise ValueError(f"layout needs {n} partitions; at most {limit} are allowed")
    return n


def _laid_out(df: DataFrame, partition_col: str, cluster_by: Sequence[str], tie_break: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Rows dealt to the write tasks in consecutive ranges and sorted within each task."""
    keys = [partition_col, *cluster_by, *tie_break]
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = num_partitions or max(least, -(-df.count() // ROWS_PER_TASK))
    return df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys]).sortWithinPartitions(
        *[F.col(k).asc_nulls_first() for k in [partition_col, *cluster_by]]
    )


def clustered_table(
    df: DataFrame,
    name: str,
    partition_col: str,
    cluster_by: Sequence[str],
    tie_break: Sequence[str] = (),
    max_records_per_file: int = 5_000_000,
    num_partitions: int | None = None,
) -> DataFrame:
    """Write a table partitioned by ``partition_col`` with rows sorted by
    ``cluster_by`` inside each partition.

    Rows are range-partitioned on (partition, cluster columns, tie-break), so a
    large day is split over several tasks whose files cover consecutive ranges
    of the clustering columns; a hot key value is split by the tie-break
    columns. Each task sorts its rows before writing, so within a partition a
    cluster value's rows are contiguous in file order.

    The number of write tasks follows the number of rows (``ROWS_PER_TASK``) and is
    at least the session's shuffle partitions. It is explicit so that adaptive
    execution does not merge a small layout into one task that would write every
    partition's files in sequence.
    """
    spark = df.sparkSession
    check_partition_count(df, [partition_col])
    if len(cluster_by) > MAX_CLUSTER_COLUMNS:
        raise ValueError(f"at most {MAX_CLUSTER_COLUMNS} clustering columns are allowed")
    laid_out = _laid_out(df, partition_col, cluster_by, tie_break, num_partitions)
    (
        laid_out.write.mode("overwrite")
        .option("path", table_path(spark, name))
        .option("maxRecordsPerFile", str(max_records_per_file))
        .partitionBy(partition_col)
        .saveAsTable(name)
    )
    return spark.table(name)


def extend_clustered_table(
    arriving: DataFrame,
    name: str,
    partition_col: str,
    cluster_by: Sequence[str],
    source_col: str,
    tie_break: Sequence[str] = (),
    stamp: Mapping[str, object] | None = None,
) -> int:
    """Add rows to a table written by :func:`clustered_table` so that it stays clustered.

    Only partitions that the arriving rows belong to are laid out again, each as a
    whole; files of the others stay as they are. `source_col` names the delivery that
    a row came with. A delivery that the table already holds is replaced, wherever its
    rows lie, so a repeated one changes no row and one that was corrected leaves nothing
    of its old version behind. `stamp` gives values for columns that say when a
    partition was last written: all its rows get them.

    Rows without a `source_col` are always added. An empty delivery changes nothing.
    Returns the number of rows in the partitions that were written.
    """
    spark = arriving.sparkSession
    stored = spark.table(name)
    stamps = {column: F.lit(value).cast(stored.schema[column].dataType) for column, value in (stamp or {}).items()}
    sources = arriving.select(source_col).where(F.col(source_col).isNotNull()).distinct()
    # a delivery's old rows may lie in partitions that no new row belongs to
    delivered_before = stored.join(sources, source_col, "left_semi").select(partition_col)
    touched = arriving.select(partition_col).union(delivered_before).distinct().limit(MAX_PARTITIONS + 1).collect()
    if len(touched) > MAX_PARTITIONS:
        raise ValueError(f"a delivery may touch at most {MAX_PARTITIONS} partitions")
    if not touched:
        return 0
    values = [row[0] for row in touched if row[0] is not None]
    in_touched = F.col(partition_col).isin(values)
    if len(values) < len(touched):
        in_touched = in_touched | F.col(partition_col).isNull()
    kept = stored.where(in_touched).join(sources, source_col, "left_anti")
    rows = kept.drop(*stamps).unionByName(arriving.drop(*stamps)).withColumns(stamps)
    # The new layout is stored before any old file goes, so a job that dies in between loses nothing.
    rows = snapshot(rows, name)
    written = replace_partitions(_laid_out(rows, partition_col, cluster_by, tie_break), name, [partition_col])
    left = {row[0] for row in rows.select(partition_col).distinct().collect()}
    for (value,) in touched:
        if value not in left:
            text = "NULL" if value is None else f"'{value}'"
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION (`{partition_col}` = {text})")
    return written


def partitioned_table(df: DataFrame, name: str, partition_col: str, tie_break: Sequence[str] = (),
                      num_partitions: int | None = None) -> DataFrame:
    """Write a table partitioned by one column, range-partitioning rows first so that
    each partition gets few files and a large partition is split over tasks."""
    return clustered_table(df, name, partition_col, [], tie_break=tie_break, num_partitions=num_partitions)


def curve_position(df: DataFrame, columns: Sequence[str], bits: int = 4) -> Column:
    """Position of each row on a curve that keeps rows together which are close in all `columns`.

    Each column's values are cut into up to 2^`bits` - 1 ranges of about equally many
    rows, with nulls before them, and the bits of the ranges' numbers are interleaved.
    """
    steps = (1 << bits) - 1
    shares = [k / steps for k in range(1, steps)]
    edges = df.agg(*(F.percentile_approx(F.col(c), shares).alias(c) for c in columns)).first()
    position = F.lit(0)
    for number, column in enumerate(columns):
        part = F.lit(1)
        for edge in sorted(set(edges[column] or [])):
            part = part + F.when(F.col(column) > F.lit(edge), 1).otherwise(0)
        part = F.when(F.col(column).isNull(), 0).otherwise(part)
        for bit in range(bits):
            position = position + F.shiftleft(F.shiftright(part, bit).bitwiseAND(1), bit * len(columns) + number)
    return position


def curve_clustered_table(df: DataFrame, name: str, columns: Sequence[str]) -> DataFrame:
    """Write a table whose files each cover small ranges of all `columns`, so that a filter on any one of them skips most files.

    The table has one more column, `cell`, by which it is partitioned.
    """
    return clustered_table(df.withColumn("cell", curve_position(df, columns)), name, "cell", list(columns))
