"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingsmith.llm.prefix_sums import running_totals
from pingsmith.session import work_root

SHARDS = 16


def byte_shards(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row of ``docs``.

    A row's size is the UTF-8 bytes of its text plus 1; a null text counts as no bytes and
    has the checksum of none (0). All rows stand in one order (by id, then checksum and
    size), and a row goes to the shard in whose equal share of all bytes its middle lies.
    Shards are therefore contiguous, and their sizes differ by less than two rows. ``slot``
    counts from 0 within the shard. Repeated rows each get a slot of their own, a shard may
    stay empty if one row is larger than its share, and other columns are ignored. No rows
    give no rows.

    The text is read once: all further work is on its size and checksum.
    """
    work_root(docs.sparkSession)
    body = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column),
        (F.octet_length(body).cast("long") + 1).alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
    ).checkpoint()
    order = [F.col(id_column), F.col("text_crc32"), F.col("size")]
    placed = running_totals(rows, order, "size", "_before", "_position")
    total = rows.agg(F.sum("size")).first()[0] or 1
    middle = F.col("_before").cast("decimal(30,0)") * 2 + F.col("size")
    sharded = placed.withColumn(
        "shard", F.least(F.floor(middle * shards / (2 * total)), F.lit(shards - 1)).cast("int")
    )
    firsts = sharded.groupBy("shard").agg(F.min("_position").alias("_first"))  # one row per shard
    return sharded.join(F.broadcast(firsts), "shard").select(
        id_column, "size", "text_crc32", "shard", (F.col("_position") - F.col("_first")).alias("slot")
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, for writing or training in parallel."""
    placed = byte_shards(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
