"""One place that names the study's input tables and the tables derived from them.

Queries share derived DataFrames (all-day enrolments, experiment events, the cohort)
through this object, so each is declared once and Catalyst sees one plan per query.
Nothing is cached or collected here.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingsmith.operators import extracts as X
from pingsmith.operators import rollup as R
from pingsmith.sources.day_tables import read_current
from pingsmith.sources.pings import filter_pings, read_pings
from pingsmith.sources.tables import read_key_lines, read_search_log, read_usage, require_usable_key

TABLES = ("pings", "main_summary", "search_log", "cipher_key", "ping_lines", "stored_enrolments", "stored_events")


class StudyData:
    """Input locations plus lazily built derived tables.

    ``base_dir`` holds one Parquet table per name (``{base_dir}/{name}.parquet``);
    any table can instead be given its own path by keyword, and the ping store may
    be newline-delimited JSON (``pings_format="json"``). ``more_pings`` names a second,
    Parquet part of the ping store.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        *,
        addon_id: str = X.ADDON_ID,
        application: str = X.APPLICATION,
        since: str = R.SINCE,
        lookback_days: int = R.LOOKBACK_DAYS,
        until: str | None = None,
        clients: DataFrame | None = None,
        pings_format: str = "parquet",
        more_pings: str | None = None,
        **paths: str,
    ):
        unknown = set(paths) - set(TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self.spark = spark
        self.paths = {
            name: paths.get(name) or (f"{base_dir.rstrip('/')}/{name}.parquet" if base_dir else None)
            for name in TABLES
        }
        self.addon_id = addon_id
        self.application = application
        self.since = since
        self.lookback_days = lookback_days
        self.until = until
        self.clients = clients
        self.pings_format = pings_format
        self.more_pings = more_pings

    def restrict(
        self, until: str | None = None, clients: DataFrame | None = None, more_pings: str | None = None
    ) -> "StudyData":
        """The same study seen only up to a submission day and/or for a set of client IDs, or with ``more_pings``."""
        return type(self)(
            self.spark,
            addon_id=self.addon_id,
            application=self.application,
            since=self.since,
            lookback_days=self.lookback_days,
            until=until if until is not None else self.until,
            clients=clients if clients is not None else self.clients,
            pings_format=self.pings_format,
            more_pings=more_pings if more_pings is not None else self.more_pings,
            **{k: v for k, v in self.paths.items() if v is not None},
        )

    def _limit(self, df: DataFrame, day_col: str, client_col: str) -> DataFrame:
        if self.until is not None:
            df = df.where(F.col(day_col) <= F.lit(self.until))
        if self.clients is not None:
            # Salted, so a client with a large share of the rows is checked by several tasks.
            ids = self.clients.select(F.col("client_id").alias(client_col))
            salt = F.xxhash64(*[F.col(c) for c in df.columns if c in ("documentId", "document_id", "creationDate", "creation_date", "client_timestamp")])
            df = R.salted_join(df, ids, client_col, salt, how="left_semi")
        return df

    def path(self, name: str) -> str:
        p = self.paths[name]
        if p is None:
            raise ValueError(f"no location given for table {name!r}")
        return p

    # Inputs -------------------------------------------------------------------

    @cached_property
    def _pings_table(self) -> DataFrame:
        # One relation per table: its files are listed once and every query filters it.
        pings = read_pings(self.spark, self.path("pings"), fmt=self.pings_format)
        return pings if self.more_pings is None else pings.unionByName(read_pings(self.spark, self.more_pings))

    @cached_property
    def _usage_table(self) -> DataFrame:
        return read_usage(self.spark, self.path("main_summary"))

    def pings(self, doc_type=None, day=None, app=None) -> DataFrame:
        df = filter_pings(self._pings_table, doc_type, day, app)
        return self._limit(df, "submissionDate", "clientId")

    @property
    def usage(self) -> DataFrame:
        return self._limit(self._usage_table, "submission_date_s3", "client_id")

    @property
    def usage_since(self) -> DataFrame:
        df = self._usage_table.where(F.col("submission_date_s3") > F.lit(self.since))
        return self._limit(df, "submission_date_s3", "client_id")

    @property
    def search_log(self) -> DataFrame:
        return read_search_log(self.spark, self.path("search_log"))

    @property
    def key_lines(self) -> DataFrame:
        return read_key_lines(self.spark, self.path("cipher_key"))

    @property
    def ping_lines(self) -> DataFrame:
        return self.spark.read.parquet(self.path("ping_lines")).select(F.col("value").cast("string"))

    @cached_property
    def key(self) -> DataFrame:
        """The checked one-row key; raises before any ping is read if it is unusable."""
        return require_usable_key(self.key_lines)

    # Study tables over all days ------------------------------------------------

    def enrolment_rows(self, day=None) -> DataFrame:
        pings = self.pings(X.ENROLMENT_DOC_TYPE, day, self.application)
        return X.enrolments(pings, self.addon_id, day_column="day")

    def experiment_rows(self, day=None, decrypt: bool = True) -> DataFrame:
        """Experiment-event rows; without ``decrypt`` the partner columns are left out of the plan."""
        if decrypt:
            key = self.key  # checked before the pings are touched
            pings = self.pings(X.EVENT_DOC_TYPE, day, self.application)
            return X.experiment_events(pings, key, self.addon_id, day_column="day")
        pings = self.pings(X.EVENT_DOC_TYPE, day, self.application)
        return X.experiment_events_plain(pings, self.addon_id, day_column="day")

    def container_rows(self, day=None) -> DataFrame:
        pings = self.pings(X.EVENT_DOC_TYPE, day, self.application)
        return X.container_events(pings, day_column="day")

    @property
    def search_typed(self) -> DataFrame:
        return X.search_log_typed(self.search_log)

    # Rollup --------------------------------------------------------------------

    @property
    def cohort(self) -> DataFrame:
        return R.first_seen(self.enrolment_rows(), self.experiment_rows(decrypt=False))

    @property
    def cohort_window(self) -> DataFrame:
        return R.cohort_usage_window(self.usage_since, self.cohort, self.lookback_days)

    @property
    def usage_side(self) -> DataFrame:
        return R.usage_client_day(self.cohort_window)

    def _partials(self) -> tuple[DataFrame, DataFrame]:
        """Per client-day partials of decrypted experiment rows and of enrolment rows."""
        return R.event_partials(self.experiment_rows()), R.enrolment_partials(self.enrolment_rows())

    def event_side(self, dedupe_enrolments: bool = False, compat: bool = False) -> DataFrame:
        events, enrolments = self._partials()
        return R.event_side_from_partials(events, enrolments, dedupe_enrolments, compat)

    def sides(self, dedupe_enrolments: bool = False, compat: bool = False) -> tuple[DataFrame, DataFrame]:
        """The usage and event sides, with the cohort taken from the event side's partials.

        The cohort, the event side and the usage window then share two scans of the
        ping store (one per document type) and their aggregation exchanges, instead
        of reading the store once per use.
        """
        events, enrolments = self._partials()
        cohort = R.first_seen_from_partials(events, enrolments)
        usage = R.usage_client_day(R.cohort_usage_window(self.usage_since, cohort, self.lookback_days))
        return usage, R.event_side_from_partials(events, enrolments, dedupe_enrolments, compat)

    def profile(self, dedupe_enrolments: bool = False, compat: bool = False) -> DataFrame:
        return R.profile_daily(*self.sides(dedupe_enrolments, compat))


class StoredStudyData(StudyData):
    """The study over the daily tables that earlier runs stored, instead of the raw pings.

    ``stored_enrolments`` and ``stored_events`` are the tables of the enrolment and the
    experiment-event job; their ``submission`` is the day. Reports built on these rows read no
    ping and decrypt nothing.
    """

    def _stored(self, name: str, day: str | None) -> DataFrame:
        rows = read_current(self.spark, self.path(name))
        # A partition folder's day is read as a number.
        rows = rows.withColumn("submission", F.col("submission").cast("string")).withColumnRenamed("submission", "day")
        rows = self._limit(rows, "day", "client_id")
        return rows if day is None else rows.where(F.col("day").isin(day))

    def enrolment_rows(self, day=None) -> DataFrame:
        return self._stored("stored_enrolments", day)

    def experiment_rows(self, day=None, decrypt: bool = True) -> DataFrame:
        """Experiment-event rows; partner IDs are stored decrypted, whatever ``decrypt`` says."""
        return self._stored("stored_events", day)
