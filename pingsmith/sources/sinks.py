"""Writers for the study tables.

A daily table lives at ``{root}/{name}/v1/{key}={day}``: one directory per day, so a
rerun replaces exactly that day, other days stay untouched, and a rerun with no
rows leaves the day empty. The partition value is in the path, not in the files.

A table's old rows stay readable until the new ones are complete: day partitions are
staged by Spark and swapped in at commit, snapshots are computed into the shared work
folder before the table is touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingsmith.session import fresh_dir


def day_path(root: str, name: str, day: str, partition_key: str = "submission", version: str = "v1") -> str:
    return f"{root.rstrip('/')}/{name}/{version}/{partition_key}={day}"


def table_path(root: str, name: str, version: str = "v1") -> str:
    return f"{root.rstrip('/')}/{name}/{version}"


def write_day(
    df: DataFrame,
    root: str,
    name: str,
    day: str,
    partition_key: str = "submission",
    files: int | None = 1,
) -> str:
    """Replace one day of a daily table with ``df`` in ``files`` files, or as many as its size
    needs (``None``); returns the day's path.

    ``repartition`` (a shuffle) rather than ``coalesce`` sets the file count, so the
    upstream stage keeps its full parallelism.
    """
    path = day_path(root, name, day, partition_key)
    if df.isEmpty():
        # A dynamic overwrite leaves days without new rows as they are.
        clear_day(df, path)
    else:
        spread = by_partition(df) if files is None else df.repartition(files)
        swap_in(spread.withColumn(partition_key, F.lit(day)), table_path(root, name), partition_key)
    return path


def clear_day(df: DataFrame, path: str) -> None:
    """Leave one day partition without rows, in the schema of ``df``."""
    df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)


def swap_in(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace the partitions that ``df`` has rows for; Spark swaps their directories in at commit."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_snapshot(df: DataFrame, path: str, files: int = 1) -> str:
    """Replace a whole unpartitioned table.

    The rows are computed into the shared work folder first, so a run that fails on the
    way leaves the stored table as it was; only copying them happens in place.
    """
    staged(df, files).write.mode("overwrite").parquet(path)
    return path


def staged(df: DataFrame, files: int = 1) -> DataFrame:
    """The rows of ``df``, computed by all tasks into the shared work folder and laid out for ``files`` files.

    The one task that writes a single file reads the compressed columns of all parts, a
    fraction of what the same rows take in a shuffle.
    """
    folder = fresh_dir(df.sparkSession, "staged")
    df.write.option("compression", "zstd").parquet(folder)
    rows = df.sparkSession.read.schema(df.schema).parquet(folder)
    return rows.coalesce(1) if files == 1 else rows.repartition(files)


def write_days(
    df: DataFrame,
    path: str,
    partition_key: str,
    files_per_day: int | None = 1,
) -> str:
    """Replace every day present in ``df`` (a ``partition_key`` column) in one job, each in
    ``files_per_day`` files or in as many as its size needs (``None``).

    Rows are spread over ``files_per_day`` hash buckets within each day, one task for each
    bucket, so a day with enough rows has exactly that many files. Days share these tasks as
    far as the session's shuffle partitions are too few for tasks of their own.
    """
    if files_per_day is None:
        spread = by_partition(df, partition_key)
    elif files_per_day > 1:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_day))
        lots = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // files_per_day)
        lot = F.pmod(F.xxhash64(partition_key), F.lit(lots))
        spread = df.repartitionById(lots * files_per_day, (lot * files_per_day + bucket).cast("int"))
    else:
        spread = df.repartition(partition_key)
    swap_in(spread, path, partition_key)
    return path


def by_partition(df: DataFrame, *partition_by: str) -> DataFrame:
    """``df`` laid out for a partitioned write in files of a sensible size.

    Adaptive execution measures the shuffled data: a partition's rows go to one task, a
    partition larger than ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` to several,
    and small partitions share a task. So neither every task writes into every partition
    nor a hot partition is written by a single task.
    """
    return df.hint("rebalance", *partition_by)


def write_csv_text(df: DataFrame, path: str) -> str:
    """Write text columns as CSV with a header, keeping surrounding spaces; NULL is an
    empty unquoted field and empty text a quoted one, so reading it back is exact."""
    (
        df.write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path
