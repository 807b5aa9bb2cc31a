"""Near-duplicate documents: SuperMinHash signatures, banding, verification, union-find.

1. Every text becomes its set of distinct word shingles. Equal sets are one group from here on.
2. SuperMinHash signs each set: an element gives its j-th random rank, plus j, to the j-th slot
   of its own random permutation of the slots. No two ranks of one element fall on the same
   slot, which lowers the variance, and ranks j and above can be skipped as soon as every slot
   holds less than j.
3. Bands of the signature put sets into buckets. Each bucket's pivot is its member that shares
   most buckets with others, so in a group of edited copies the common original.
4. A pivot and the sets that met it are compared exactly, in cells of bounded size: each set with
   the pivot and with the other sets of its cell. Cells give spanning links (union-find), not pairs.
   Sets of a group with several cells that are not linked to the pivot are then compared with the
   whole group, so that no pair that shared a bucket goes unseen: they are dealt into cells too,
   and each meets every cell of the group whose sets are not too small or too large to be linked.
5. Connected components of all links, named by their smallest document.

A set is named by the first row that has it (the smallest id, then text and place), not by an id
alone: rows that share an id may hold different texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pingsmith.llm.sized_joins import sized
from pingsmith.llm.text_arrays import as_large, chunks, mix, word_hashes
from pingsmith.operators.graph import connected_components
from pingsmith.operators.rollup import salted_join
from pingsmith.session import work_root

BANDS = 24
BAND_ROWS = 4  # a pair at similarity 0.85 misses all bands about twice in 100 million, at 0.8 thrice in a million
CELL_SETS = 250
CELL_SHINGLES = 400_000
PIVOT, MEMBER, VISITOR = 0, 1, 2  # roles of a set in a cell


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(distinct shingle hashes of each text in ascending order, n + 1 offsets of the texts in them)."""
    hashes, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    # A text of fewer words is one shingle: its last, shortened one is kept below.
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(hashes)) - offsets[text]
    left = counts[text] - place
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    value = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        value = mix(value * np.uint64(3) + np.where(left > i, padded[i : i + len(hashes)], np.uint64(i + 1)))
    whole = (left >= words) | ((place == 0) & (counts[text] < words))
    value, text = value[whole], text[whole]
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    first = np.ones(len(value), dtype=bool)
    first[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[first], np.searchsorted(text[first], np.arange(len(counts) + 1))


def super_minhash(values: np.ndarray, offsets: np.ndarray, slots: int) -> np.ndarray:
    """One signature of ``slots`` integers for each set of hashes; empty sets get the largest integers.

    A slot's value is the rank's number j in the top 8 bits and 56 random bits below.
    """
    n = len(offsets) - 1
    signature = np.full(n * slots, np.iinfo(np.uint64).max, dtype=np.uint64)
    owner = np.repeat(np.arange(n), np.diff(offsets))
    permutation = None
    for j in range(slots):
        if not len(values):
            break
        draw = mix(values + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        pick = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots - j) >> np.uint64(32)).astype(np.int64)
        if permutation is None:
            slot = pick
        else:
            rows = np.arange(len(values))
            slot = permutation[rows, pick].astype(np.int64)
            permutation[rows, pick] = permutation[:, j]
        rank = (np.uint64(j) << np.uint64(56)) | (mix(draw) >> np.uint64(8))
        np.minimum.at(signature, owner * slots + slot, rank)
        # Sets whose every slot holds less than j + 1 can't change any more.
        open_sets = (signature.reshape(n, slots) >> np.uint64(56)).max(axis=1) > j
        going = open_sets[owner]
        if permutation is None:
            # The permutations are only needed from the second rank on, for the sets still open.
            permutation = np.tile(np.arange(slots, dtype=np.uint8), (int(going.sum()), 1))
            rows = np.arange(len(permutation))
            permutation[rows, pick[going]] = 0
        else:
            permutation = permutation[going]
        values, owner = values[going], owner[going]
    return signature.reshape(n, slots)


def _signed(words: int):
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids, hashes = as_large(batch.column("text")), batch.column("id"), batch.column("text_hash")
            for a, b in chunks(texts):
                values, offsets = shingle_sets(texts[a:b], words)
                sums = np.concatenate([np.zeros((1, 2), np.uint64), np.cumsum(np.stack([mix(values), mix(values ^ np.uint64(0xA5A5))], 1), axis=0, dtype=np.uint64)])
                key = (sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)
                signature = super_minhash(values, offsets, BANDS * BAND_ROWS).reshape(b - a, BANDS, BAND_ROWS)
                band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (b - a, BANDS)).copy()
                for r in range(BAND_ROWS):
                    band = mix(band * np.uint64(5) + signature[:, :, r])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1) * BANDS, pa.int32()), pa.array(band.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays(
                    [ids[a:b], hashes[a:b], pa.array(np.diff(offsets)), pa.array(key[:, 0]), pa.array(key[:, 1]), lists],
                    ["id", "text_hash", "n_shingles", "key_a", "key_b", "bands"],
                )

    return signed


class Groups:
    """Union-find over a few numbered sets."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, x: int, y: int) -> bool:
        x, y = self.find(x), self.find(y)
        self.parent[max(x, y)] = min(x, y)
        return x != y


def _compared(words: int, percent: int):
    """Links within one group of sets: visitors with all sets or, where there are none, all sets with each other."""

    def compared(cell: pa.Table) -> pa.Table:
        texts, ids = as_large(cell.column("text")), cell.column("set").to_pylist()
        parts = [shingle_sets(texts[a:b], words) for a, b in chunks(texts)]
        sets = [v[o[i] : o[i + 1]] for v, o in parts for i in range(len(o) - 1)]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        values = np.concatenate(sets)
        order = np.argsort(values, kind="stable")
        values, owner = values[order], owner[order]
        groups, links = Groups(len(sets)), []
        role = cell.column("role").to_numpy()
        # The pivot first: most sets join it, and sets already joined need no further look at each other.
        turns = np.flatnonzero(role == VISITOR) if (role == VISITOR).any() else np.argsort(role, kind="stable")
        for i in turns.tolist():
            root = groups.find(i)
            rest = np.array([groups.find(x) != root for x in range(len(sets))])
            if not rest.any():
                break
            left, right = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
            spread = right - left
            at = np.arange(spread.sum()) + np.repeat(left - (np.cumsum(spread) - spread), spread)
            shared = np.bincount(owner[at], minlength=len(sets))
            close = rest & (100 * shared >= percent * (sizes + sizes[i] - shared))
            for x in np.flatnonzero(close).tolist():
                if groups.union(i, x):
                    links.append((ids[i], ids[x]))
        columns = list(zip(*links)) or [(), ()]
        kind = cell.schema.field("set").type
        return pa.table({"left": pa.array(columns[0], kind), "right": pa.array(columns[1], kind)})

    return compared


def _candidates(sets: DataFrame) -> DataFrame:
    """(set, pivot, n_shingles) for every set that shares a bucket with another; pivots come with themselves."""
    entries = sets.select("set", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    entries = salted_join(entries, shared, "bucket", F.xxhash64("set")).checkpoint()
    company = entries.groupBy("set").agg(F.sum("members").alias("company"))
    pivots = entries.join(company, "set").groupBy("bucket").agg(F.max_by("set", F.struct("company", "set")).alias("pivot"))
    met = salted_join(entries.select("set", "bucket"), pivots, "bucket", F.xxhash64("set")).select("set", "pivot").distinct()
    return met.join(sets.select("set", "n_shingles"), "set")


def _cells() -> Column:
    """The number of cells that hold a group's sets."""
    return F.greatest(F.ceil(F.count(F.lit(1)) / CELL_SETS), F.ceil(F.sum("n_shingles") / CELL_SHINGLES)).cast("int")


def _own_cell(cells: str) -> Column:
    return F.pmod(F.xxhash64("set", F.lit(3)), F.col(cells)).cast("int")


def _tiles(members: DataFrame, apart: DataFrame, percent: int) -> DataFrame:
    """(set, pivot, cell, role): each of ``apart`` with all ``members`` of its group that it may be linked to.

    Both sides have (set, pivot, n_shingles). A tile holds one cell of each. Linked sets differ in
    size by a factor of at most 100 / percent, so they are in the same size class or in adjacent ones.
    """
    step = math.log(100 / percent) + 1e-6  # a little wider, against rounding
    size_class = F.floor(F.log("n_shingles") / step)
    members, apart = members.withColumn("class", size_class), apart.withColumn("visiting", size_class)
    there = members.groupBy("pivot", "class").agg(_cells().alias("cells"))
    here = apart.groupBy("pivot", "visiting").agg(_cells().alias("visits"))
    pairs = there.join(here, "pivot").where(F.abs(F.col("class") - F.col("visiting")) <= 1).checkpoint()
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    def dealt(sets: DataFrame, own: str, role: int) -> DataFrame:
        key = F.struct("pivot", own)
        meets = pairs.groupBy(key.alias("key")).agg(F.collect_list(F.struct("class", "visiting", "cells", "visits")).alias("pairs"))
        met = salted_join(sets.withColumn("key", key), meets, "key", F.xxhash64("set")).select("set", "pivot", F.inline("pairs"))
        if role == MEMBER:
            met = met.withColumn("i", _own_cell("cells")).withColumn("j", each("visits"))
        else:
            met = met.withColumn("j", _own_cell("visits")).withColumn("i", each("cells"))
        return met.select("set", "pivot", F.struct("class", "visiting", "i", "j").alias("cell"), F.lit(role).alias("role"))

    return dealt(members, "class", MEMBER).unionByName(dealt(apart, "visiting", VISITOR))


def _rows(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(id, text_hash, n_shingles, component_id, kept) for every row of ``docs``, as ``near_duplicates`` has them."""
    spark = docs.sparkSession
    work_root(spark)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash"))
    name = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash", F.monotonically_increasing_id().alias("row"))
    signed = (
        texts.mapInArrow(_signed(words), f"id {kind}, text_hash long, n_shingles long, key_a long, key_b long, bands array<long>")
        .select(name.alias("name"), "n_shingles", "key_a", "key_b", "bands")
        .checkpoint()
    )
    link = StructType().add("left", signed.schema["name"].dataType).add("right", signed.schema["name"].dataType)
    key = F.struct("key_a", "key_b")
    sets = (
        signed.where("n_shingles > 0")
        .groupBy("key_a", "key_b")
        .agg(F.min("name").alias("set"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"))
        .checkpoint()
    )
    met = _candidates(sets).checkpoint()
    met = salted_join(met, met.groupBy("pivot").agg(_cells().alias("cells")), "pivot", F.xxhash64("set"))
    everywhere = F.sequence(F.lit(0), F.col("cells") - 1)
    placed = met.select(
        "set",
        "pivot",
        "n_shingles",
        "cells",
        F.when(F.col("set") == F.col("pivot"), PIVOT).otherwise(MEMBER).alias("role"),
        F.explode(F.when(F.col("set") == F.col("pivot"), everywhere).otherwise(F.array(_own_cell("cells")))).alias("cell"),
    ).checkpoint()
    asked = sized(placed.select("set").distinct())
    same = texts["id"].eqNullSafe(asked["set.id"]) & (texts["text_hash"] == asked["set.text_hash"])
    needed = texts.join(asked, same).select("set", "text").dropDuplicates(["set"])

    def links(cells: DataFrame) -> DataFrame:
        with_text = cells.join(needed, "set").select("set", "pivot", "cell", "role", "text")
        return with_text.groupBy("pivot", "cell").applyInArrow(_compared(words, percent), link)

    found = links(placed).checkpoint()
    components = connected_components(found, "left", "right").checkpoint()
    # In groups of several cells, sets apart from their pivot meet the rest of the group.
    members = placed.where((F.col("cells") > 1) & (F.col("role") == MEMBER)).select("set", "pivot", "n_shingles")
    of = lambda name: components.select(F.col("node").alias(name), F.col("component").alias(f"{name}_component"))
    apart = (
        members.join(of("set"), "set", "left")
        .join(of("pivot"), "pivot", "left")
        .where(~F.coalesce(F.col("set_component") == F.col("pivot_component"), F.lit(False)))
        .select("set", "pivot", "n_shingles")
        .checkpoint()
    )
    if not apart.isEmpty():
        found = found.unionByName(links(_tiles(members, apart, percent)))
        components = connected_components(found, "left", "right")
    named = sets.select("key_a", "key_b", "set").join(components.withColumnRenamed("node", "set"), "set", "left")
    named = named.select(key.alias("key"), F.coalesce("component", "set").alias("first"))
    linked = salted_join(signed.where("n_shingles > 0").withColumn("key", key), named, "key", F.xxhash64("name"))
    alone = signed.where("n_shingles = 0").withColumn("first", F.col("name"))
    both = linked.select("name", "n_shingles", "first").unionByName(alone.select("name", "n_shingles", "first"))
    return both.select("name.id", "name.text_hash", "n_shingles", F.col("first.id").alias("component_id"), (F.col("name") == F.col("first")).alias("kept"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    Two texts are linked if their sets of ``words``-word shingles (A-Z lower-cased) have at least
    ``percent`` % of their union in common; ``component_id`` is the smallest id that links lead to
    and ``kept`` marks one row that has it. A text of fewer words is one shingle, a text without
    words (or null) has none and is linked with nothing. Rows that repeat an id belong together by
    their texts only, so groups may share a ``component_id``, but each has one kept row. Other
    columns are ignored.
    """
    rows = _rows(docs, words, percent, id_column, text_column)
    return rows.select(F.col("id").alias(id_column), "n_shingles", "component_id", "kept")


def without_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, one with the smallest id.

    Takes the options of ``near_duplicates``. Rows without words stay.
    """
    rows = _rows(docs, id_column=id_column, text_column=text_column, **options).where("n_shingles > 0")
    alike = rows.groupBy(F.col("id").alias("_id"), F.col("text_hash").alias("_hash"))
    surplus = alike.agg(F.count(F.lit(1)).alias("_rows"), F.max("kept").alias("_one")).where("_rows > 1 OR NOT _one").checkpoint()
    # Whole rows travel as one column, so that no name of theirs can clash.
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    same = F.col(f"row.`{id_column}`").eqNullSafe(F.col("_id")) & (F.xxhash64(F.col(f"row.`{text_column}`")) == F.col("_hash"))
    left = packed.join(sized(surplus.select("_id", "_hash")), same, "left_anti")
    repeated = surplus.where("_one")
    if repeated.isEmpty():
        return left.select("row.*")
    # Rows with the same id and text: one of them stays.
    once = packed.join(sized(repeated.select("_id", "_hash")), same).dropDuplicates(["_id", "_hash"])
    return left.unionByName(once.select("row")).select("row.*")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by three-word shingles at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), words=3, percent=85)
