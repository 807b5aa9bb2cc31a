"""What each corpus filter removes in every order of applying the filters, and what it costs.

Every filter stores a table of the documents that fail it. Each filter's table then splits the
corpus by a left-semi join (what it removes) and a left-anti join (what it leaves), the next table
splits both parts, and so on. In the end the documents lie in disjoint groups by the filters they
fail, and only the groups' sizes go on: the survivors of any filters applied so far are the groups
that fail none of them. So all orders of n filters take 2 n joins of narrow tables, not a chain of
joins for each order.
"""

from __future__ import annotations

from itertools import combinations, permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingsmith.session import fresh_dir, work_root

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITAL_PERCENT = 10
MARKS = "[#$%&*|]"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text: too few words (A), too few different ones (B), too many capitals (C), marks (D)."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < MIN_WORDS,
        "B": 100 * F.size(F.array_distinct(words)) < MIN_DISTINCT_PERCENT * F.size(words),
        "C": 100 * capitals > MAX_CAPITAL_PERCENT * F.length(text),
        "D": text.rlike(MARKS),
    }


def repeated_texts(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` (document: id and text digest) whose text a smaller id has too."""
    first = documents.groupBy("document.digest").agg(F.min("document.id").alias("id"))
    return documents.where("document.id IS NOT NULL").join(
        first.select(F.struct("id", "digest").alias("document")), "document", "left_anti"
    )


def failure_tables(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang") -> tuple[DataFrame, dict[str, DataFrame]]:
    """(all documents with their part, one stored table of failing documents for each filter).

    A document is an id with the digest of its text, so rows that repeat an id with another text
    stay apart. The fifth filter, E, fails texts that a smaller id has too.
    """
    spark = docs.sparkSession
    work_root(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    document = F.struct(F.col(id_column).alias("id"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    rules = text_failures(text)
    failing = F.array_compact(F.array(*(F.when(fails, F.lit(name)) for name, fails in rules.items())))
    documents = docs.select(
        document.alias("document"), F.coalesce(F.col(part_column), F.lit("")).alias("part"), failing.alias("failing")
    ).checkpoint()
    found = documents.select("document", F.explode("failing").alias("filter"))
    found = found.unionByName(repeated_texts(documents.select("document")).withColumn("filter", F.lit("E")))
    path = fresh_dir(spark, "failing-documents")
    found.distinct().write.partitionBy("filter").parquet(path)
    stored = spark.read.schema(found.schema).parquet(path)
    return documents.drop("failing"), {name: stored.where(F.col("filter") == name).select("document") for name in (*rules, "E")}


def _labelled(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with whether they are labelled good and toxic; an id's labels count if one of its rows has them."""
    flags = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"),
    )
    rows = documents.withColumn("id", F.col("document.id")).join(flags, "id", "left")
    return rows.select("document", "part", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))


def audit_filters(documents: DataFrame, failures: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters (all permutations) and step (from 1).

    ``documents`` has (document, part), each of ``failures`` the documents that fail one filter
    (named by one letter), ``labels`` (doc_id, quality, toxic). Counts of documents in the part:
    kept, left after the step; removed, by the step; redundant, failing its filter but removed
    earlier; unique_fails, failing this filter only; good_lost and toxic_lost, removed here with
    quality or toxic 1; shapley, what the step's filter removes, summed over all orders. Repeated
    rows count each, a null text or part is empty, and no documents give no rows. The number of
    orders grows with the factorial of the filters: this is for up to seven or so.
    """
    spark = documents.sparkSession
    names = list(failures)
    groups = _labelled(documents, labels).withColumn("fails", F.lit(0))
    for i, failing in enumerate(failures.values()):
        removed = groups.join(failing, "document", "left_semi").withColumn("fails", F.col("fails") + (1 << i))
        groups = removed.unionByName(groups.join(failing, "document", "left_anti")).checkpoint()
    sizes = groups.groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("n_good"), F.count_if("toxic").alias("n_toxic")
    )

    bits = {name: 1 << i for i, name in enumerate(names)}
    steps = [
        (sum(bits[e] for e in earlier), bits[name], factorial(len(earlier)) * factorial(len(names) - 1 - len(earlier)))
        for name in names
        for k in range(len(names))
        for earlier in combinations([n for n in names if n != name], k)
    ]
    each = F.explode(F.array(*(F.struct(F.lit(e).alias("earlier"), F.lit(b).alias("bit"), F.lit(w).alias("orders")) for e, b, w in steps)))
    alive = F.col("fails").bitwiseAND(F.col("earlier")) == 0
    hit = F.col("fails").bitwiseAND(F.col("bit")) != 0
    total = lambda condition, size: F.sum(F.when(condition, F.col(size)).otherwise(0))
    counted = (
        sizes.select("*", each.alias("step"))
        .select("part", "fails", "n", "n_good", "n_toxic", "step.*")
        .groupBy("part", "earlier", "bit", "orders")
        .agg(
            total(alive & ~hit, "n").alias("kept"),
            total(alive & hit, "n").alias("removed"),
            total(~alive & hit, "n").alias("redundant"),
            total(F.col("fails") == F.col("bit"), "n").alias("unique_fails"),
            total(alive & hit, "n_good").alias("good_lost"),
            total(alive & hit, "n_toxic").alias("toxic_lost"),
        )
    )
    in_all_orders = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "bit"))
    counted = counted.withColumn("shapley", in_all_orders)

    orders = [
        ("".join(order), step + 1, sum(bits[n] for n in order[:step]), bits[order[step]])
        for order in permutations(names)
        for step in range(len(names))
    ]
    places = spark.createDataFrame(orders, "filter_order string, step int, earlier int, bit int")
    return counted.join(F.broadcast(places), ["earlier", "bit"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit of five filters over all documents, for each language."""
    documents, failures = failure_tables(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return audit_filters(documents, failures, spark.read.parquet(f"{base_dir}/labels.parquet"))
