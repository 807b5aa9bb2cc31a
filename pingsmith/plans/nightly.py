"""The nightly run: from newly landed ping lines to an up-to-date client-day profile.

A run takes four steps. It notes which landing files are new and which usage days have
changed, appends the files' usable lines to the ping store, extracts the submission days
again that received rows, and recomputes the profile of the clients that sent something.
Everything lives under one root folder::

    pings/         landed pings, partitioned like the ping store
    quarantine/    rejected lines with their reason
    testpilot/, testpilottest/     the two daily tables
    touched/run=N  (day, client_id) pairs that run N brought rows for
    profile/version=N              the profile after run N
    journal/       one row for each finished step

Each step can be repeated without harm and is written to the journal when it is done, so a
run that was stopped anywhere is taken up at its first unfinished step. Readers find the
current profile through the journal (:func:`current_profile`) and never see a half-written
one. Only one run may be at work at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingsmith.operators.history import affected_clients, merge_profile
from pingsmith.plans.backfill import daily_tables
from pingsmith.plans.daily import ENROLMENT_TABLE, EVENT_TABLE
from pingsmith.plans.ingest import landed_lines, parsed_once, store_parsed_lines
from pingsmith.sources.json_lines import accepted_pings
from pingsmith.sources.sinks import by_partition, table_path, write_days
from pingsmith.sources.study import StudyData
from pingsmith.sources.tables import read_parquet_if_exists

STEPS = ("start", "store", "tables", "profile")
JOURNAL_SCHEMA = "run int, step string, files array<string>, usage_days array<string>, usage_rows map<string,bigint>"


class Stopped(Exception):
    """The run ended after the step it was asked to stop after."""


class NightlyRun:
    """One root folder's nightly runs over a study whose ``pings`` are the ping store so far."""

    def __init__(self, data: StudyData, root: str):
        self.data = data
        self.spark = data.spark
        self.root = root.rstrip("/")

    # Journal ---------------------------------------------------------------------

    def _journal(self) -> list:
        """The journal's rows, a handful for each run."""
        rows = read_parquet_if_exists(self.spark, f"{self.root}/journal", JOURNAL_SCHEMA)
        return [] if rows is None else rows.collect()

    def _note(self, run: int, step: str, files=None, usage_days=None, usage_rows=None) -> None:
        row = self.spark.createDataFrame([(run, step, files, usage_days, usage_rows)], JOURNAL_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/journal")

    # Steps -----------------------------------------------------------------------

    def _usage_rows(self) -> dict[str, int]:
        """Rows in each day partition of the usage table."""
        counts = self.data.usage.groupBy("submission_date_s3").count()
        return {r["submission_date_s3"]: r["count"] for r in counts.collect()}

    def _start(self, run: int, journal: list) -> bool:
        """Note the landing files that no earlier run took and the usage days that changed; False if there are none."""
        starts = {r["run"]: r for r in journal if r["step"] == "start"}
        taken = {f for r in starts.values() for f in r["files"]}
        landed = self.spark.read.parquet(self.data.path("ping_lines")).inputFiles() if run else []
        files = sorted(set(landed) - taken)
        known, rows = starts[run - 1]["usage_rows"] if run else {}, self._usage_rows()
        days = sorted(d for d in {*known, *rows} if known.get(d) != rows.get(d))
        if run and not files and not days:
            return False
        self._note(run, "start", files, days, rows)
        return True

    def _store(self, run: int, files: list[str], usage_days: list[str]) -> None:
        """Append the files' accepted lines to the store and note whom and which days they touch."""
        if not files:
            return
        with parsed_once(landed_lines(self.spark, *files)) as parsed:
            store_parsed_lines(self.spark, parsed, f"{self.root}/pings", f"{self.root}/quarantine")
            touched = accepted_pings(parsed).select(F.col("submissionDate").alias("day"), F.col("clientId").alias("client_id"))
            by_partition(touched.distinct()).write.mode("overwrite").parquet(self._touched_path(run))

    def _touched_path(self, run: int) -> str:
        return f"{self.root}/touched/run={run}"

    def _all_pings(self) -> StudyData:
        """The study over the store so far and everything that landed since."""
        landed = f"{self.root}/pings"
        if read_parquet_if_exists(self.spark, landed, "documentId string") is None:
            return self.data
        return self.data.restrict(more_pings=landed)

    def _tables(self, run: int, files: list[str], usage_days: list[str]) -> None:
        """Extract the touched days again and replace their partitions of the two daily tables."""
        if not files:
            return
        touched = self.spark.read.parquet(self._touched_path(run))
        days = [r["day"] for r in touched.select("day").distinct().collect()]
        for name, key, count, build in daily_tables(self._all_pings()):
            if days and name in (ENROLMENT_TABLE, EVENT_TABLE):
                write_days(build(days), table_path(self.root, name), key, count)

    def _profile(self, run: int, files: list[str], usage_days: list[str]) -> None:
        """Write the profile with the rows of touched clients recomputed, as a new version beside the old one."""
        study = self._all_pings()
        if run == 0:
            profile = study.profile()
        else:
            sent = study.usage.where(F.col("submission_date_s3").isin(usage_days)).select("client_id")
            landed = [self.spark.read.parquet(self._touched_path(run))] if files else []
            clients = affected_clients(sent, *landed)
            stored = self.spark.read.parquet(self._profile_path(run - 1))
            profile = merge_profile(stored, study.restrict(clients=clients).profile(), clients)
        by_partition(profile).write.mode("overwrite").parquet(self._profile_path(run))

    def _profile_path(self, run: int) -> str:
        return f"{self.root}/profile/version={run}"

    # Runs ------------------------------------------------------------------------

    def run(self, stop_after: str | None = None) -> None:
        """Finish an interrupted run, if there is one, and take in what has landed since.

        The first call also builds the profile of the store so far (run 0). Without new lines
        and usage nothing changes. ``stop_after`` ends the run with :class:`Stopped` after that
        step, as if it had been interrupted there.
        """
        _ = self.data.key  # checked before any ping is read
        while True:
            journal = self._journal()
            number = max((r["run"] for r in journal), default=-1)
            done = {r["step"] for r in journal if r["run"] == number}
            if number < 0 or done == set(STEPS):
                number, done = number + 1, {"start"}
                if not self._start(number, journal):
                    return
                if stop_after == "start":
                    raise Stopped("start")
                journal = self._journal()
            start = next(r for r in journal if (r["run"], r["step"]) == (number, "start"))
            for step in STEPS[1:]:
                if step not in done:
                    getattr(self, f"_{step}")(number, start["files"], start["usage_days"])
                    self._note(number, step)
                    if step == stop_after:
                        raise Stopped(step)


def current_profile(spark: SparkSession, root: str) -> DataFrame:
    """The profile as the last finished run left it."""
    journal = spark.read.schema(JOURNAL_SCHEMA).parquet(f"{root.rstrip('/')}/journal")
    run = journal.where("step = 'profile'").agg(F.max("run")).first()[0]
    if run is None:
        raise ValueError(f"no run has finished under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/profile/version={run}")
