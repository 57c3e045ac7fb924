"""File sinks. Executors write straight to the target URI; nothing passes through the driver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation

from tripkit.functions.columns import TIMESTAMP_TEXT
from tripkit.session import run_folder


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    compression: str | None = None,
    partition_by: Sequence[str] | None = None,
    dynamic_overwrite: bool = False,
) -> None:
    """Write a Parquet folder. The default mode refuses an existing target.

    With ``dynamic_overwrite`` only the partitions present in ``df`` are replaced.
    """
    w = df.write.mode(mode)
    if compression:
        w = w.option("compression", compression)
    if dynamic_overwrite:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_parquet_counted(df: DataFrame, path: str, **kwargs) -> int:
    """Write Parquet and return the rows written, observed in the same job."""
    obs = Observation("written_rows")
    write_parquet(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, **kwargs)
    return int(obs.get.get("rows", 0))


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """Store a frame under the shared root and read it back, so that several uses compute it once."""
    path = run_folder(df.sparkSession, f"snapshots/{name}")
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def write_even_files(df: DataFrame, path: str, files: int, mode: str = "overwrite") -> None:
    """Exactly ``files`` Parquet files of near-equal row counts (round-robin shuffle)."""
    df.repartition(files).write.mode(mode).parquet(path)


def write_at_most(df: DataFrame, path: str, max_files: int, mode: str = "overwrite") -> None:
    """At most ``max_files`` Parquet files.

    ``coalesce`` merges partitions without a shuffle; it also narrows every
    stage back to the last shuffle, so callers should pass a frame whose heavy
    work is already done (a small report, or a frame read back from storage).
    """
    df.coalesce(max_files).write.mode(mode).parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    compression: str | None = None,
    partition_by: Sequence[str] | None = None,
) -> None:
    """CSV with a header. Text is kept as is (no trimming); NULL and empty text are
    both written as an empty field; times as 'yyyy-MM-dd HH:mm:ss'."""
    w = (
        df.write.mode(mode)
        .option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("emptyValue", "")
        .option("nullValue", "")
        .option("timestampNTZFormat", TIMESTAMP_TEXT)
        .option("timestampFormat", TIMESTAMP_TEXT)
    )
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def select_positions(df: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Keep columns by ordinal, in the given order."""
    cols = df.columns
    return df.select(*[F.col(f"`{cols[i]}`") for i in positions])
