"""Idempotent ingestion of landed JSON ping lines into the ping store.

A line is known by the file that it landed in and its place there, so the same text landing
again later is stored again, as a stream over the landing folder would store it, while a file
ingested twice adds nothing. A run stopped between its two writes completes cleanly when
restarted.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pingsmith.sources.json_lines import accepted_pings, parse_ping_lines, rejected_lines
from pingsmith.sources.pings import PARTITION_COLUMNS, PING_SCHEMA, flatten_pings
from pingsmith.sources.sinks import by_partition
from pingsmith.sources.tables import read_parquet_if_exists

LINE_ID = "_line_id"
QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()), T.StructField(LINE_ID, T.StringType())]
)
STORE_SCHEMA = T.StructType(PING_SCHEMA.fields + [T.StructField(LINE_ID, T.StringType())])


def landed_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """The lines (``value``) of Parquet files or landing folders of them, each with its file and place in it."""
    place = F.concat("_metadata.file_path", F.lit("#"), F.col("_metadata.row_index").cast("string"))
    return spark.read.parquet(*paths).select(F.col("value").cast("string"), place.alias(LINE_ID))


@contextmanager
def parsed_once(lines: DataFrame) -> Iterator[DataFrame]:
    """The parsed ``lines`` (see :func:`landed_lines`), kept for every use within the context.

    They spill to disk if needed; a lost block is recomputed from its lineage.
    """
    parsed = parse_ping_lines(lines, "value", keep=(LINE_ID,)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield parsed
    finally:
        parsed.unpersist()


def ingest_ping_lines(spark: SparkSession, lines: DataFrame, store_path: str, quarantine_path: str) -> None:
    """Append new accepted ``lines`` (see :func:`landed_lines`) to the store, partitioned like the
    ping store, and new rejected lines, unchanged, with their reason, to the quarantine.

    A line is new when its identity is not yet stored. Accepted lines are checked only
    against the store partitions they fall into (a semi join on the partition
    columns, which lets Spark prune the rest of the store); rejected lines against
    the quarantine.
    """
    with parsed_once(lines) as parsed:
        store_parsed_lines(spark, parsed, store_path, quarantine_path)


def store_parsed_lines(spark: SparkSession, parsed: DataFrame, store_path: str, quarantine_path: str) -> None:
    """The two writes of :func:`ingest_ping_lines`, for lines that :func:`parsed_once` gives."""
    accepted = accepted_pings(parsed, keep=(LINE_ID,))
    stored = read_parquet_if_exists(spark, store_path, STORE_SCHEMA)
    if stored is not None:
        dims = list(PARTITION_COLUMNS)
        touched = stored.select(*dims, LINE_ID).join(accepted.select(*dims).distinct(), dims, "left_semi")
        accepted = accepted.join(touched, [*dims, LINE_ID], "left_anti")
    by_partition(accepted, *PARTITION_COLUMNS).write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(store_path)
    rejected = rejected_lines(parsed, keep=(LINE_ID,))
    quarantined = read_parquet_if_exists(spark, quarantine_path, QUARANTINE_SCHEMA)
    if quarantined is not None:
        rejected = rejected.join(quarantined.select(LINE_ID), LINE_ID, "left_anti")
    by_partition(rejected).write.mode("append").parquet(quarantine_path)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return spark.read.schema(STORE_SCHEMA).parquet(store_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


def flat_store(spark: SparkSession, store_path: str) -> DataFrame:
    return flatten_pings(read_store(spark, store_path))
