"""Mixing sources to target weights by weighted fair queueing.

Every source's documents are shuffled into a queue, repeated if the mix may take them more
than once. A document's virtual finish time is the number of its source's words up to and
including it, divided by the source's target. All queues are merged by finish time and cut
where the mix has its total number of words, so that at any point of the merged order the
sources stand in proportion to their targets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingsmith.llm.prefix_sums import WORD, running_totals
from pingsmith.llm.sized_joins import sized
from pingsmith.session import work_root

WEIGHTS = (3, 1, 2)  # of the sources in code point order, repeating
SHARE = 1.5  # words of the mix per word of all documents
REPEATS = 2  # times that a document may be taken
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """(source, source_size, start, target): how many words the mix should take from each source.

    Each source's part of the budget follows its weight but stops at ``repeats`` times the
    source's words; what it cannot give is shared again among the others by weight. That
    ends at one level L with target = min(limit, weight * L). Sorted by limit / weight, the
    sources that stop are a prefix, so L follows from running sums over the sources. ``start``
    is the number of words in all sources before this one. One row per source is handled here.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    named = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("_rank", F.row_number().over(by_name) - 1)
        .withColumn("start", F.sum("source_size").over(by_name.rowsBetween(Window.unboundedPreceding, 0)) - F.col("source_size"))
        .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("_rank") % len(weights) + 1).cast("int")))
        .withColumn("_limit", F.col("source_size") * repeats)
    )
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("_limit") / F.col("_weight"), "_rank")
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    levelled = named.withColumn(
        "_level", (budget - F.coalesce(F.sum("_limit").over(earlier), F.lit(0))) / F.sum("_weight").over(onward)
    )
    # The first source whose limit is not reached at its level sets the level of all that follow.
    open_level = F.min(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.struct("_limit_per_weight", "_rank", "_level")))
    return (
        levelled.withColumn("_limit_per_weight", F.col("_limit") / F.col("_weight"))
        .withColumn("_open", open_level.over(everything)["_level"])
        .withColumn(
            "target",
            F.least(F.col("_limit").cast("double"), F.coalesce(F.col("_open") * F.col("_weight"), F.col("_limit").cast("double"))),
        )
        .select("source", "source_size", "start", "target")
    )


def _with_sources(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """``rows`` with their source's facts; null sources match each other."""
    named = sized(facts.withColumnRenamed("source", "_source"), BROADCAST_SOURCES)
    return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _shuffle_key(id_column: str, seed: int) -> Column:
    return F.xxhash64(F.col(id_column), F.lit(seed))


def _plan(
    docs: DataFrame,
    more: tuple[Column, ...] = (),
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    repeats: int = REPEATS,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``mix_plan`` with the columns ``more`` of ``docs``."""
    work_root(docs.sparkSession)
    names = docs.select(*more).columns if more else []
    sizes = docs.select(
        F.col(id_column).alias("id"),
        *more,
        F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    facts = source_targets(sizes, weights, share, repeats).checkpoint()
    queue_order = [F.col("source").asc_nulls_last(), _shuffle_key("id", seed), F.col("id"), F.col("row")]
    queued = _with_sources(running_totals(sizes, queue_order, "size", "_before", "_position"), facts)
    in_source = F.col("_before") - F.col("start") + F.col("size")
    finishing = queued.select(
        "row", "id", *names, "source", "size", "source_size", "target", in_source.alias("_upto"),
        F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_pass"),
    ).withColumn("_finish", F.coalesce((F.col("_pass") * F.col("source_size") + F.col("_upto")) / F.nullif(F.col("target"), F.lit(0.0)), F.lit(0.0)))
    merged = running_totals(finishing, [F.col("_finish"), F.col("source"), F.col("row"), F.col("_pass")], "size", "_mixed", "_place")
    budget = facts.agg(F.sum("target")).first()[0] or 0.0
    taken = (F.col("_mixed") + F.col("size") <= budget + 0.5).cast("int")
    return (
        merged.groupBy("row")
        .agg(*(F.first(c).alias(c) for c in ("id", *names, "source", "size", "source_size", "target")), F.sum(taken).alias("copies"))
        .select(F.col("id").alias(id_column), *names, "source", "size", "source_size", "target", "copies")
    )


def mix_plan(docs: DataFrame, **options) -> DataFrame:
    """(id, source, size, source_size, target, copies) for every row of ``docs``.

    ``copies`` is how often the mix takes the document, from 0 to ``repeats``. Sizes are words;
    a null text has none, and such texts go along with the words around them. Documents without
    a source form one source, the last. The order within a source is a hash of the id, so the
    same documents give the same mix; rows that repeat an id are queued one after the other.
    Other columns are ignored; no rows give no rows.
    """
    return _plan(docs, **options)


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``.

    Takes the options of ``mix_plan``. Rows with the same id and text share what the plan takes of
    them as evenly as can be.
    """
    id_column, text_column = options.get("id_column", "doc_id"), options.get("text_column", "text")
    plan = _plan(docs, (F.xxhash64(text_column).alias("_hash"),), **options)
    alike = plan.groupBy(F.col(id_column).alias("_id"), "_hash")
    plan = alike.agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows")).where("_copies > 0").checkpoint()
    # Whole rows travel as one column, so that no name of theirs can clash.
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    same = F.col(f"row.`{id_column}`").eqNullSafe(F.col("_id")) & (F.xxhash64(F.col(f"row.`{text_column}`")) == F.col("_hash"))
    taken = packed.join(plan.where("_rows = 1"), same).select("row", "_copies")
    repeated = plan.where("_rows > 1")
    if not repeated.isEmpty():
        number = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy(F.xxhash64("row")))
        shared = F.floor(F.col("_copies") / F.col("_rows")) + (number <= F.col("_copies") % F.col("_rows")).cast("long")
        taken = taken.unionByName(packed.join(repeated, same).select("row", shared.alias("_copies")))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int")))
    return taken.select("row", copies.alias("_copy")).select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a training mix takes, with its source's size and target."""
    plan = mix_plan(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
