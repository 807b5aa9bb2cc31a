"""Running totals over one global order of all rows, without putting the rows in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pingsmith.session import work_root

# Words of a text: runs of anything but space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def running_totals(rows: DataFrame, order: list[Column], amount: str, before: str, position: str) -> DataFrame:
    """Adds to each row the sum of ``amount`` over all earlier rows and its position from 0.

    The rows are range-partitioned by ``order``; each partition's totals (one row per
    partition) are summed up to give its starting values, and a window inside each
    partition does the rest. Pass narrow rows: they are shuffled twice and kept once in
    the shared checkpoint folder, which fixes the partitions for both uses. Rows equal in
    ``order`` follow each other in any order.
    """
    work_root(rows.sparkSession)
    placed = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = placed.groupBy("_part").agg(F.sum(amount).alias("_amount"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "_part",
        F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("_amount_start"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_row_start"),
    )
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = placed.withColumn("_upto", F.sum(amount).over(inside)).withColumn("_number", F.row_number().over(inside))
    # ``starts`` has one row per partition, so it can always be broadcast.
    return (
        counted.join(F.broadcast(starts), "_part")
        .withColumn(before, F.col("_amount_start") + F.col("_upto") - F.col(amount))
        .withColumn(position, F.col("_row_start") + F.col("_number") - 1)
        .drop("_part", "_upto", "_number", "_amount_start", "_row_start")
    )
