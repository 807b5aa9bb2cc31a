"""Stored daily tables whose days can be rewritten under their readers.

The daily jobs write a day's files to ``{path}/{key}={day}``. Maintenance never touches these
files. It writes new rows beside them and then notes, in one small file, which days they
stand for::

    {path}/submission=20240601/                         as the daily job wrote it
    {path}/_versions/version=ab12/submission=20240601/  rewritten later
    {path}/_commits/                                    which version counts for which day

Until that note exists readers see the old day, from then on the new one, and a run that was
stopped before it has changed nothing. When the daily job writes a day again, its files are no
longer those the version was made from, and the day counts as the job wrote it. Only one
maintenance run may work on a table at a time, and every row must have a day. Files that no reader needs any more are named
by :meth:`DayTable.superseded`, for the storage's own clean-up to delete.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingsmith.sources.tables import read_parquet_if_exists

COMMIT_SCHEMA = "number int, day string, version string, made_from string, state string"
# Days rewritten in one job and noted together: what a stopped run has to do again.
DAYS_PER_STEP = 30

# The folder in which Spark puts rows whose partition value is NULL or empty.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"


class Day(NamedTuple):
    """Where a day's rows are (no folder: it has none), the daily job's files behind them, and its state."""

    folder: str | None
    rewritten: bool
    made_from: str
    state: str | None


def _folders(files: Iterable[str]) -> dict[str, list[str]]:
    """Files by the folder of their day."""
    found = defaultdict(list)
    for file in files:
        folder, name = unquote(file).rsplit("/", 1)
        found[folder].append(name)
    return found


def _day_of(folder: str) -> str:
    day = unquote(folder.rsplit("=", 1)[1])
    if day == NO_DAY:
        raise ValueError(f"rows without a day in {folder}")
    return day


class DayTable:
    """A daily table as it stood when this object was made, or last changed through it."""

    def __init__(self, spark: SparkSession, path: str, key: str = "submission"):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        found = spark.read.parquet(self.path).schema
        # A day is text; Spark would guess a number from the folder names.
        self.schema = T.StructType([T.StructField(f.name, T.StringType() if f.name == key else f.dataType) for f in found])
        self._look()

    def _look(self) -> None:
        written = _folders(self.spark.read.schema(self.schema).parquet(self.path).inputFiles())
        self.days: dict[str, Day] = {
            _day_of(folder): Day(folder, False, hashlib.sha256("/".join(sorted(names)).encode()).hexdigest(), None)
            for folder, names in written.items()
        }
        commits = read_parquet_if_exists(self.spark, f"{self.path}/_commits", COMMIT_SCHEMA)
        self._commits = [] if commits is None else sorted(commits.collect(), key=lambda c: c["number"])
        self._old = []
        for c in self._commits:
            before = self.days.get(c["day"])
            if before is None or before.made_from == c["made_from"]:
                self._old += [before.folder] if before and before.folder else []
                self.days[c["day"]] = Day(c["version"], True, c["made_from"], c["state"])
            elif c["version"]:
                self._old.append(c["version"])

    def superseded(self) -> list[str]:
        """Folders whose rows no longer count. Whoever must be forgotten is still in them until they are deleted."""
        return list(self._old)

    def _relations(self, days: Iterable[str] | None) -> Iterator[DataFrame]:
        chosen = [self.days[d] for d in (self.days if days is None else days)]
        for rewritten, base in ((False, self.path), (True, f"{self.path}/_versions")):
            folders = [d.folder for d in chosen if d.folder and d.rewritten == rewritten]
            if folders:
                yield self.spark.read.schema(self.schema).option("basePath", base).parquet(*folders)

    def read(self, days: Iterable[str] | None = None) -> DataFrame:
        """The rows of the given days, or of all."""
        parts = [r.select(*self.schema.names) for r in self._relations(days)]
        return reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], self.schema)

    def file_counts(self) -> dict[str, int]:
        """Data files of each day, empty ones included."""
        files = [f for r in self._relations(None) for f in r.inputFiles()]
        return {_day_of(folder): len(names) for folder, names in _folders(files).items()}

    def sizes(self) -> DataFrame:
        """(day, rows, files, bytes) of each day that has rows."""
        file = [F.col(self.key).alias("day"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")]
        parts = [r.select(*file).groupBy("day", "file").agg(F.count(F.lit(1)).alias("rows"), F.max("size").alias("size")) for r in self._relations(None)]
        if not parts:
            return self.spark.createDataFrame([], "day string, rows bigint, files bigint, bytes bigint")
        return reduce(DataFrame.union, parts).groupBy("day").agg(
            F.sum("rows").alias("rows"), F.count("file").alias("files"), F.sum("size").alias("bytes")
        )

    def steps(self, days: Iterable[str]) -> Iterator[list[str]]:
        """The days in order, in lots that are rewritten together."""
        ordered = sorted(days)
        for start in range(0, len(ordered), DAYS_PER_STEP):
            yield ordered[start : start + DAYS_PER_STEP]

    def replace(self, rows: DataFrame, days: list[str], state: str | None = None) -> None:
        """Let ``rows`` stand for ``days`` from now on; a day without rows is then empty.

        ``state`` is a note on the days (see :class:`Day`); without one they keep theirs.
        """
        folder = f"{self.path}/_versions/version={uuid.uuid4().hex}"
        rows.write.partitionBy(self.key).parquet(folder)
        written = {_day_of(f): f for f in _folders(self.spark.read.schema(self.schema).parquet(folder).inputFiles())}
        number = max((c["number"] for c in self._commits), default=0) + 1
        notes = [(number, d, written.get(d), self.days[d].made_from, state or self.days[d].state) for d in days]
        self.spark.createDataFrame(notes, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/_commits")
        self._look()


def read_current(spark: SparkSession, path: str, key: str = "submission") -> DataFrame:
    """A stored table as its readers should see it, whether or not any day was ever rewritten."""
    if read_parquet_if_exists(spark, f"{path.rstrip('/')}/_commits", COMMIT_SCHEMA) is None:
        return spark.read.parquet(path)
    return DayTable(spark, path, key).read()
