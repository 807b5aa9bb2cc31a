"""The client-day profile as a stored table that follows its streams.

The streams leave partial aggregates for every batch. :meth:`ProfileTable.refresh` folds the
batches finished since its last run into merged aggregates and computes the profile anew from
them, both only for the buckets of clients that sent something::

    usage/, search/, enrolments/, events/    batch=N            partials, as the streams wrote them
    finished/                                stream=S/batch=N   batches that are complete
    merged/usage/ ... merged/events/         version=V/bucket=B one row per key
    profile/                                 version=V/bucket=B
    refreshes/                               one row for each finished refresh

A profile row depends on its own client alone, so a bucket is always right by itself, also
when a client's first day moves. A refresh counts once its row is in ``refreshes``. One that was
stopped before has changed nothing and is done again by the next. Only one may be at work at a
time; the streams may go on meanwhile.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingsmith.operators import rollup as R
from pingsmith.sources.sinks import by_partition
from pingsmith.sources.tables import read_parquet_if_exists
from pingsmith.streaming.jobs import PARTIALS, merged_partials, profile_from_partials

STREAMS = {"usage": ("usage", "search"), "pings": ("enrolments", "events")}
REFRESH_SCHEMA = "version int, n_buckets int, buckets array<int>, usage bigint, pings bigint"
_COUNTS = ", ".join(f"{name} bigint" for name, _ in R.EVENT_COUNTS)
PARTIAL_SCHEMAS = {
    "usage": "client_id string, submission_date string, attrs struct<normalized_channel:string,os:string,default_search_engine:string>, "
    "n_true bigint, n_false bigint, n_null bigint, seconds decimal(38,0)",
    "search": "client_id string, submission_date string, engine string, source string, searches decimal(38,0)",
    "enrolments": "client_id string, day string, n_enrol bigint, enrol_attrs struct<has_addon:boolean,addon_version:string>",
    "events": f"client_id string, day string, partner_client_id string, {_COUNTS}, first_date string",
}
PROFILE_SCHEMA = (
    "client_id string, partner_client_id string, date string, has_addon boolean, addon_version string, channel string, "
    "os string, is_default_browser boolean, session_hours double, search_default string, "
    f"search_counts map<struct<engine:string,source:string>,bigint>, {_COUNTS}"
)


class ProfileTable:
    """The profile kept under ``root``, the folder that the profile's streams write their partials to.

    ``n_buckets`` holds for a new table (by default, the session's shuffle partitions); an existing
    one keeps its own. A refresh writes whole
    buckets, so there should be many more of them than a usual batch has clients, as long as each
    still fills a file of sensible size.
    """

    def __init__(self, spark: SparkSession, root: str, lookback_days: int = R.LOOKBACK_DAYS, n_buckets: int | None = None):
        self.spark, self.root, self.lookback_days = spark, root.rstrip("/"), lookback_days
        done = read_parquet_if_exists(spark, f"{self.root}/refreshes", REFRESH_SCHEMA)
        self._done = [] if done is None else sorted(done.collect(), key=lambda r: r["version"])
        self.n_buckets = self._done[0]["n_buckets"] if self._done else n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("client_id"), F.lit(self.n_buckets)).cast("int")

    def _taken(self) -> dict[str, int]:
        """The last batch of each stream that the table holds."""
        return {s: max((r[s] for r in self._done), default=-1) for s in STREAMS}

    def _finished(self) -> dict[str, int]:
        """The last complete batch of each stream; a stream completes its batches in order."""
        taken = self._taken()
        marks = read_parquet_if_exists(self.spark, f"{self.root}/finished", "id bigint, stream string, batch bigint")
        found = {} if marks is None else {r[0]: r[1] for r in marks.groupBy("stream").agg(F.max("batch")).collect()}
        return {s: max(n, found.get(s, -1)) for s, n in taken.items()}

    def _new_partials(self, taken: dict[str, int], upto: dict[str, int]) -> dict[str, DataFrame]:
        """The partials of the batches after ``taken``, for the streams that have any."""
        return {
            name: self.spark.read.schema(PARTIAL_SCHEMAS[name]).parquet(*(f"{self.root}/{name}/batch={b}" for b in range(taken[stream] + 1, upto[stream] + 1)))
            for stream, names in STREAMS.items()
            if upto[stream] > taken[stream]
            for name in names
        }

    def _read(self, name: str, ddl: str, buckets: list[int] | None = None) -> DataFrame:
        """The rows that count of one of the bucketed tables, in all or the given buckets."""
        schema = T.StructType.fromDDL(ddl)
        versions = {b: r["version"] for r in self._done for b in r["buckets"] if buckets is None or b in buckets}
        if not versions:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("version", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
        # Both are folder names, so that only the folders that count are read.
        current = F.create_map(*(F.lit(x) for pair in versions.items() for x in pair))[F.col("bucket")] == F.col("version")
        return self.spark.read.schema(stored).parquet(f"{self.root}/{name}").where(current).select(*schema.names)

    def _write(self, name: str, rows: DataFrame, version: int) -> None:
        spread = by_partition(rows.withColumn("bucket", self._bucket()), "bucket")
        spread.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/{name}/version={version}")

    def refresh(self) -> list[int]:
        """Take in what the streams have finished since the last refresh; returns the buckets written again."""
        taken, upto = self._taken(), self._finished()
        new = self._new_partials(taken, upto)
        if not new:
            return []
        sent = reduce(DataFrame.union, (p.select(self._bucket().alias("bucket")) for p in new.values()))
        buckets = sorted(r["bucket"] for r in sent.distinct().collect())
        version = 1 + max((r["version"] for r in self._done), default=0)
        if buckets:
            merged = {}
            for name in PARTIALS:
                schema, path = PARTIAL_SCHEMAS[name], f"merged/{name}"
                rows = self._read(path, schema, buckets)
                self._write(path, merged_partials(name, rows.unionByName(new[name]) if name in new else rows), version)
                merged[name] = self.spark.read.schema(schema).parquet(f"{self.root}/{path}/version={version}").drop("bucket")
            self._write("profile", profile_from_partials(merged, self.lookback_days), version)
        row = (version, self.n_buckets, buckets, upto["usage"], upto["pings"])
        note = self.spark.createDataFrame([row], REFRESH_SCHEMA)
        note.coalesce(1).write.mode("append").parquet(f"{self.root}/refreshes")
        self._done.append(note.first())
        return buckets

    def read(self) -> DataFrame:
        """The profile as the last refresh left it."""
        return self._read("profile", PROFILE_SCHEMA)
