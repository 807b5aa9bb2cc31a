"""Benchmark passages in training texts, found with suffix arrays of the training texts.

The training texts are cut into shards of a few MB. Each shard's words get a suffix array: the
start positions of all its suffixes, sorted by as many words as the longest benchmark item has.
Every suffix of every item that holds a whole window is then looked up by binary search, word by
word: the range of the array that still agrees after one window gives all places where the window
stands verbatim, and the range that agrees longest gives the longest verbatim match.

A document lies in one shard as a whole, so the training texts are read once and never shuffled.
The benchmark goes to every task in parts of bounded size; a larger benchmark has more parts,
which are searched one after the other while a document passes by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingsmith.llm.text_arrays import PUNCTUATION, as_large, chunks, word_hashes

WINDOW = 10  # consecutive words that make a match
PART_BYTES = 16 << 20  # benchmark text that a task holds at a time
PLACES = 1 << 21  # matched places that are worked on at a time


@dataclass
class Items:
    """The words of some benchmark items, end to end, and the item suffixes to look up."""

    names: list[str | None]
    words: np.ndarray  # word hashes
    starts: np.ndarray  # first word of each suffix
    ends: np.ndarray  # end of the suffix's item
    windows: np.ndarray  # words that a match needs at least
    owners: np.ndarray  # number of the suffix's item

    @property
    def depth(self) -> int:
        return int((self.ends - self.starts).max(initial=1))


def read_items(names: list[str | None], texts: list[str | None], window: int = WINDOW) -> Items:
    """Items ready to be looked up. An item shorter than a window is one window; without words it has none."""
    words, offsets = word_hashes(as_large(pa.array(texts, pa.string())), PUNCTUATION)
    sizes = np.diff(offsets)
    windows = np.minimum(sizes, window)
    suffixes = np.where(sizes > 0, sizes - windows + 1, 0)
    owners = np.repeat(np.arange(len(sizes)), suffixes)
    inside = np.arange(suffixes.sum()) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    return Items(names, words, offsets[owners] + inside, offsets[owners + 1], windows[owners], owners)


def sorted_suffixes(words: np.ndarray, depth: int) -> np.ndarray:
    """The start positions of all suffixes of ``words``, sorted by their first ``depth`` words at least.

    ``words`` are small positive integers, and 0 where a document ends; what follows a 0 does not
    count. The first sort takes as many words as fit into 63
    bits; then the sorted length doubles, and only suffixes that still tie are sorted again.
    """
    n = len(words)
    bits = max(1, int(words.max(initial=0)).bit_length())
    length = min(63 // bits, depth)
    keys = words.astype(np.int64)
    for i in range(1, min(length, n)):
        keys <<= bits
        keys[: n - i] |= words[i:]
    order = np.argsort(keys, kind="stable")
    places, keys = np.arange(n), keys[order]
    rank = np.empty(n, dtype=np.int64)
    while True:
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(first, append=len(keys))
        rank[order[places]] = np.repeat(places[first], sizes)
        places = places[np.repeat(sizes > 1, sizes)]
        if length >= depth or not len(places):
            return order
        tied = order[places]
        later = tied + length
        following = np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
        keys = (rank[tied] << 32) | following
        again = np.argsort(keys, kind="stable")
        order[places], keys = tied[again], keys[again]
        length *= 2


def _bound(values, low: np.ndarray, high: np.ndarray, targets: np.ndarray, after: bool) -> np.ndarray:
    """For each sorted range [low, high), the first place whose value is not below its target (or is above it)."""
    low, high = low.copy(), high.copy()
    left = np.flatnonzero(low < high)
    while len(left):
        middle = (low[left] + high[left]) >> 1
        found = values(middle)
        up = found <= targets[left] if after else found < targets[left]
        low[left[up]] = middle[up] + 1
        high[left[~up]] = middle[~up]
        left = left[low[left] < high[left]]
    return low


@dataclass
class Matches:
    """Where the items' suffixes stand in one shard."""

    order: np.ndarray  # the suffix array
    low: np.ndarray  # range of ``order`` in which each item suffix's window stands
    high: np.ndarray
    longest: np.ndarray  # words of each item suffix's longest match, 0 if below a window
    place: np.ndarray  # where that match begins


def look_up(words: np.ndarray, items: Items) -> Matches:
    """The windows and longest matches of ``items`` in a shard's word hashes; 0 parts documents."""
    known, ranks = np.unique(words, return_inverse=True)
    order = sorted_suffixes(ranks, items.depth)
    padded = np.concatenate([ranks, np.zeros(items.depth, ranks.dtype)])
    # The items' words by their rank in the shard; -1 stands nowhere.
    at = np.minimum(np.searchsorted(known, items.words), len(known) - 1)
    wanted = np.where(known[at] == items.words, at, -1)

    n = len(items.starts)
    matches = Matches(order, np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64), np.zeros(n, np.int64))
    left, low, high = np.arange(n), np.zeros(n, np.int64), np.full(n, len(words))
    depth = 0
    while len(left):
        targets = wanted[items.starts[left] + depth]
        values = lambda places: padded[order[places] + depth]
        low, high = _bound(values, low, high, targets, False), _bound(values, low, high, targets, True)
        depth += 1
        here = low < high
        left, low, high = left[here], low[here], high[here]
        whole = items.windows[left] == depth
        matches.low[left[whole]], matches.high[left[whole]] = low[whole], high[whole]
        long = items.windows[left] <= depth
        matches.longest[left[long]], matches.place[left[long]] = depth, order[low[long]]
        more = items.starts[left] + depth < items.ends[left]
        left, low, high = left[more], low[more], high[more]
    return matches


def _shard(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of the texts with a 0 after each text, and the n + 1 offsets of the texts in them."""
    words, offsets = word_hashes(texts, PUNCTUATION)
    words = np.maximum(words, 1)
    return np.insert(words, offsets[1:], 0), offsets + np.arange(len(offsets))


def _found(matches: Matches, items: Items, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which words of the shard lie in a match, document * number of items + item for every item in a document)."""
    edges = np.zeros(offsets[-1] + 1, dtype=np.int64)
    pairs = [np.zeros(0, np.int64)]
    hits = np.flatnonzero(matches.low < matches.high)
    sizes = matches.high[hits] - matches.low[hits]
    part = np.cumsum(sizes) // PLACES
    for some in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(part)) + 1):
        size, hit = sizes[some], hits[some]
        inside = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        places = matches.order[np.repeat(matches.low[hit], size) + inside]
        edges += np.bincount(places, minlength=len(edges))
        edges -= np.bincount(places + np.repeat(items.windows[hit], size), minlength=len(edges))
        documents = np.searchsorted(offsets, places, side="right") - 1
        pairs.append(np.unique(documents * len(items.names) + np.repeat(items.owners[hit], size)))
    return np.cumsum(edges[:-1]) > 0, np.unique(np.concatenate(pairs))


def _marks(part, text_field: int, kept: list[int]):
    """Adds the matches of one part of the benchmark to documents; ``row`` keeps the fields ``kept``."""

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = part.value
        for batch in batches:
            row = batch.column("row")
            texts = as_large(row.field(text_field))
            before_hits, before_items = batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for a, b in chunks(texts):
                words, offsets = _shard(texts[a:b])
                hit, pairs = _found(look_up(words, items), items, offsets)
                listed: list[list[str]] = [[] for _ in range(b - a)]
                for document, item in zip(*np.divmod(pairs, len(items.names))) if len(pairs) else ():
                    if items.names[item] is not None:
                        listed[document].append(items.names[item])
                hits, counts = [], []
                for i in range(b - a):
                    mine, before = hit[offsets[i] : offsets[i + 1] - 1], before_hits[a + i]
                    if before:
                        mine = mine | np.unpackbits(np.frombuffer(before, np.uint8), count=len(mine)).astype(bool)
                    counts.append(int(mine.sum()))
                    hits.append(np.packbits(mine).tobytes() if counts[-1] else None)
                    listed[i] = sorted({*listed[i], *(before_items[a + i] or ())})
                fields = [row.type.field(i) for i in kept]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.StructArray.from_arrays([row.field(i)[a:b] for i in kept], fields=fields),
                        pa.array(np.diff(offsets) - 1, pa.int64()),
                        pa.array(counts, pa.int64()),
                        pa.array(hits, pa.binary()),
                        pa.array(listed, pa.list_(pa.string())),
                    ],
                    ["row", "n_words", "n_hit", "hits", "items"],
                )

    return marked


def _parts(items: DataFrame, id_column: str, text_column: str, window: int) -> list:
    """The items as broadcast variables of about PART_BYTES each; the Python driver holds one at a time."""
    items = items.select(F.col(id_column).cast("string").alias("name"), F.col(text_column).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + size // PART_BYTES
    parts = []
    for i in range(count):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(count)) == i).collect()
        part = read_items([r["name"] for r in rows], [r["text"] for r in rows], window)
        parts.append(items.sparkSession.sparkContext.broadcast(part))
    return parts


def _searched(docs: DataFrame, items: DataFrame, text_column: str, keep: list[str], window: int, item_columns: tuple[str, str]) -> DataFrame:
    """(row, n_words, n_hit, hits, items) of every document, with the columns ``keep`` in ``row``."""
    names = [*keep, *({text_column} - set(keep))]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    rows = docs.select(
        F.struct(*(F.col(f"`{n}`") for n in names)).alias("row"),
        F.lit(None).cast("binary").alias("hits"),
        F.lit(None).cast("array<string>").alias("items"),
    )
    parts = _parts(items, *item_columns, window)
    for i, part in enumerate(parts):
        left = names if i < len(parts) - 1 else keep
        fields = ", ".join(f"`{n}`: {kinds[n]}" for n in left)
        function = _marks(part, names.index(text_column), list(range(len(left))))
        rows = rows.mapInArrow(function, f"row struct<{fields}>, n_words long, n_hit long, hits binary, items array<string>")
    return rows


def contaminated_words(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    item_columns: tuple[str, str] = ("item_id", "text"),
) -> DataFrame:
    """(id, n_words, n_hit, hits, items) for every row of ``docs``.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lower-cased. ``n_hit``
    counts the words that lie inside a window of ``window`` words which some item has too, ``hits``
    has one bit for each word (null if none is hit), and ``items`` lists those items by their ids as
    sorted strings. A null or empty text has no words. Repeated rows each have a row here, repeated
    item ids are listed once, an item without an id marks words but is not listed, and other columns
    are ignored. No documents give no rows, no items no hits.
    """
    found = _searched(docs.select(id_column, text_column), items, text_column, [id_column], window, item_columns)
    return found.select(F.col(f"row.`{id_column}`").alias(id_column), "n_words", "n_hit", "hits", "items")


def without_contaminated(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    window: int = WINDOW,
    item_columns: tuple[str, str] = ("item_id", "text"),
) -> DataFrame:
    """The rows of ``docs`` that share no window with any item, with all their columns as they were."""
    found = _searched(docs, items, text_column, docs.columns, window, item_columns)
    return found.where("n_hit = 0").select("row.*")


def longest_matches(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = WINDOW,
    item_columns: tuple[str, str] = ("item_id", "text"),
) -> DataFrame:
    """(item, length, item_start, id, doc_start) of each item's longest verbatim match in ``docs``, in words.

    Items without a match of a whole window have no row. Of equally long matches the one that
    begins first in the item counts, then the one in the document with the smallest id.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def best(part):
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            items = part.value
            for batch in batches:
                texts = as_large(batch.column("text"))
                for a, b in chunks(texts):
                    words, offsets = _shard(texts[a:b])
                    matches = look_up(words, items)
                    order = np.lexsort([items.starts, -matches.longest, items.owners])
                    order = order[np.concatenate([[True], np.diff(items.owners[order]) > 0])[: len(order)]]
                    order = order[matches.longest[order] > 0]
                    document = np.searchsorted(offsets, matches.place[order], side="right") - 1
                    first = np.searchsorted(items.owners, items.owners[order])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([items.names[i] for i in items.owners[order]], pa.string()),
                            pa.array(matches.longest[order], pa.int64()),
                            pa.array(items.starts[order] - items.starts[first], pa.int64()),
                            batch.column("id")[a:b].take(pa.array(document)),
                            pa.array(matches.place[order] - offsets[document], pa.int64()),
                        ],
                        ["item", "length", "item_start", "id", "doc_start"],
                    )

        return searched

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = [
        texts.mapInArrow(best(part), f"item string, length long, item_start long, id {kind}, doc_start long")
        for part in _parts(items, *item_columns, window)
    ]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    first = F.min(F.struct((-F.col("length")).alias("shorter"), "item_start", "id", "doc_start")).alias("first")
    return every.groupBy("item").agg(first).select(
        "item",
        (-F.col("first.shorter")).alias("length"),
        "first.item_start",
        F.col("first.id").alias(id_column),
        "first.doc_start",
    )


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's words that also stand in benchmark items, and a checksum of those items' ids."""
    docs, items = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    found = contaminated_words(docs, items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
