"""The trie of all conversations' turns: which beginnings are shared, and what sharing them saves.

Each turn is known by a digest, each conversation by its turns' digests in a row. Conversations are
sorted by these rows over the whole cluster, which puts those with a common beginning next to each
other, and are cut into shards. A shard's trie is a sequence of balanced parentheses, one pair for
a node. A range minimum tree over blocks of the parentheses' excess finds where each node closes,
and so where its subtree ends; counts and sums over a subtree are then differences of running totals.

Neighbouring shards share the nodes on the path that leads from one to the other, the spine. Only
spine nodes are merged by a shuffle: their sums are added up, less what both sides of a border
count. All other nodes are done within their shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingsmith.llm.sized_joins import sized
from pingsmith.session import work_root

SHARD_TURNS = 200_000
EXCESS_BLOCK = 64
DIGEST = 16  # bytes of a turn's digest


def _close_in_block(excess: np.ndarray, starts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The first place from each start to its block's end whose excess is at most the target, or -1."""
    found = np.full(len(starts), -1, dtype=np.int64)
    left, places = np.arange(len(starts)), starts.copy()
    while len(left):
        here = excess[places] <= targets[left]
        found[left[here]] = places[here]
        left, places = left[~here], places[~here] + 1
        inside = places % EXCESS_BLOCK != 0
        left, places = left[inside], places[inside]
    return found


def find_close(parentheses: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The places of the parentheses that close those at ``opens`` (True opens, False closes)."""
    blocks = 1 << max(0, int(np.ceil(len(parentheses) / EXCESS_BLOCK)) - 1).bit_length()
    excess = np.full(blocks * EXCESS_BLOCK, np.iinfo(np.int32).max, dtype=np.int32)
    excess[: len(parentheses)] = np.cumsum(np.where(parentheses, 1, -1))
    # Node i of the tree holds the least excess of nodes 2i and 2i + 1; the blocks are its leaves.
    least = np.empty(2 * blocks, dtype=np.int32)
    least[blocks:] = excess.reshape(blocks, EXCESS_BLOCK).min(axis=1)
    level = blocks
    while level > 1:
        least[level // 2 : level] = least[level : 2 * level].reshape(-1, 2).min(axis=1)
        level //= 2

    targets = excess[opens] - 1
    closes = _close_in_block(excess, opens, targets)
    far = np.flatnonzero(closes < 0)
    nodes, target = blocks + opens[far] // EXCESS_BLOCK, targets[far]
    climbing = np.arange(len(far))
    while len(climbing):
        at = nodes[climbing]
        right = (at % 2 == 0) & (least[at ^ 1] <= target[climbing])
        nodes[climbing] = np.where(right, at + 1, at // 2)
        climbing = climbing[~right]
    while (nodes < blocks).any():
        inner = nodes < blocks
        left = 2 * nodes[inner]
        nodes[inner] = np.where(least[left] <= target[inner], left, left + 1)
    closes[far] = _close_in_block(excess, (nodes - blocks) * EXCESS_BLOCK, target)
    return closes


def _keys(path: bytes) -> list[bytes]:
    """A key for every beginning of a path, from none of its turns to all."""
    digest = hashlib.blake2b(digest_size=DIGEST)
    keys = [digest.digest()]
    for i in range(0, len(path), DIGEST):
        digest.update(path[i : i + DIGEST])
        keys.append(digest.copy().digest())
    return keys


_COUNTS = ("n_convs", "n_children", "n_leaves", "said", "held")
_NODES = pa.schema(
    [
        ("key", pa.binary()),
        ("parent_key", pa.binary()),
        ("depth", pa.int64()),
        ("conv_id", pa.int64()),
        ("parent_conv_id", pa.int64()),
        *((name, pa.int64()) for name in _COUNTS),
        ("ends", pa.string()),
        ("shard", pa.int64()),
        ("first_path", pa.binary()),
        ("last_path", pa.binary()),
        ("last_sizes", pa.list_(pa.int64())),
    ]
)
_NODE_TYPES = (
    "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, said long, held long, ends string, shard long, first_path binary, last_path binary, last_sizes array<long>"
)


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _shard_nodes(paths: list[bytes], sizes: np.ndarray, ids: np.ndarray, shard: int) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard's trie; ``paths`` are sorted, ``sizes`` has the text bytes of all their turns.

    A node on the first or last path has a key, and its ending conversations' ids as text; any
    other is complete and has their digest. The last row has the shard's own first and last path.
    """
    lengths = np.array([len(p) // DIGEST for p in paths], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    turns = np.frombuffer(b"".join(paths), dtype=np.uint64).reshape(-1, 2)
    conv = np.repeat(np.arange(len(paths)), lengths)
    step = np.arange(offsets[-1]) - offsets[conv]
    comparable = (conv > 0) & (step < lengths[conv - 1])
    before = np.where(comparable, offsets[conv - 1] + step, 0)
    differs = np.flatnonzero(~comparable | (turns != turns[before]).any(axis=1)) if len(conv) else conv
    first = np.append(differs, offsets[-1])[np.searchsorted(differs, offsets[:-1])]
    shared = np.minimum(first, offsets[1:]) - offsets[:-1]  # turns in common with the conversation before

    opened = np.flatnonzero(step >= shared[conv])
    n = 1 + len(opened)  # the root comes first
    depth = np.concatenate([[0], step[opened] + 1])
    size = np.concatenate([[0], sizes[opened]])
    closed = np.cumsum(np.concatenate([[0], lengths[:-1] - shared[1:]]))
    opens = np.arange(n) + np.concatenate([[0], closed[conv[opened]]])
    parentheses = np.zeros(2 * n, dtype=bool)
    parentheses[opens] = True
    ends = np.arange(n) + (find_close(parentheses, opens) - opens + 1) // 2  # first node after the subtree

    total = lambda values: np.concatenate([[0], np.cumsum(values)])
    subtree = lambda sums: sums[ends] - sums[:n]
    leaves = subtree(total(~parentheses[opens + 1]))
    last = np.searchsorted(opened, offsets[1:])  # the node at which each conversation ends
    low, high = np.searchsorted(last, np.arange(n)), np.searchsorted(last, ends)
    members = high - low
    smallest = np.minimum.reduceat(np.append(ids, ids[-1]), np.column_stack([low, high]).ravel())[::2]
    by_depth = np.sort(depth * n + np.arange(n))
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * n + np.arange(n)) - 1] % n
    children = np.bincount(parent[1:], minlength=n)
    said, held = subtree(total(members * size)), subtree(total(size))

    keys: dict[int, bytes] = dict(enumerate(_keys(paths[0])))
    spine, node = [], int(last[-1])
    for key in reversed(_keys(paths[-1])):
        spine.append((node, key))
        node = int(parent[node])
    keys.update(spine)

    ended = np.searchsorted(last, np.arange(n), side="right")
    nothing = hashlib.sha256().hexdigest()
    texts: list[str | None] = [None if i in keys else nothing for i in range(n)]
    for i in np.flatnonzero(ended > low).tolist():
        text = _joined(ids[low[i] : ended[i]])
        texts[i] = text if i in keys else hashlib.sha256(text.encode()).hexdigest()

    up = [keys.get(p) for p in parent.tolist()]
    up[0] = None
    known = np.array([key is None for key in up])
    known[0] = False
    values = {
        "key": pa.array([keys.get(i) for i in range(n)], pa.binary()),
        "parent_key": pa.array(up, pa.binary()),
        "depth": depth,
        "conv_id": smallest,
        "parent_conv_id": pa.array(smallest[parent], mask=~known),
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaves,
        "said": said,
        "held": held,
        "ends": pa.array(texts, pa.string()),
    }
    columns = [pa.array(values[f.name], f.type) if f.name in values else pa.nulls(n, f.type) for f in _NODES]
    yield pa.RecordBatch.from_arrays(columns, schema=_NODES)
    border = {"shard": shard, "first_path": paths[0], "last_path": paths[-1], "last_sizes": sizes[offsets[-2] :].tolist()}
    yield pa.RecordBatch.from_pylist([border], schema=_NODES)


def _nodes(shard_turns: int):
    """Cuts each task's sorted conversations into shards of about ``shard_turns`` turns, and gives the nodes of each."""

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        paths, sizes, ids, held = [], [], [], 0
        for batch in batches:
            for path, size, conv_id in zip(batch.column("path"), batch.column("sizes"), batch.column("conv_id")):
                paths.append(path.as_py())
                sizes.append(np.asarray(size.values, dtype=np.int64))
                ids.append(conv_id.as_py())
                held += 1 + len(sizes[-1])
                if held >= shard_turns:
                    yield from _shard_nodes(paths, np.concatenate(sizes), np.array(ids), shard)
                    paths, sizes, ids, held, shard = [], [], [], 0, shard + 1
        if paths:
            yield from _shard_nodes(paths, np.concatenate(sizes), np.array(ids), shard)

    return nodes


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each border between shards, what both sides count of the nodes on their common path, negative."""
    for batch in batches:
        for row in batch.to_pylist():
            last, following = row["last_path"], row["next_path"]
            common = 0
            while last[common : common + DIGEST] == following[common : common + DIGEST] != b"":
                common += DIGEST
            depth = common // DIGEST
            keys, sizes = _keys(last[:common]), np.array([0, *row["last_sizes"][:depth]], dtype=np.int64)
            below = np.cumsum(sizes[::-1])[::-1]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.binary()),
                    pa.array([-1] * depth + [0], pa.int64()),
                    pa.array([-1 if len(last) == common else 0] * (depth + 1), pa.int64()),
                    pa.array(-below, pa.int64()),
                ],
                ["key", "n_children", "n_leaves", "held"],
            )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ends_sha256) from pieces of text that come sorted by key and place, hashed as they pass."""
    key, digest = None, None
    row = lambda: pa.RecordBatch.from_pylist([{"key": key, "ends_sha256": digest.hexdigest()}])
    for batch in batches:
        for next_key, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if next_key == key:
                digest.update(b"," + text.encode())
                continue
            if key is not None:
                yield row()
            key, digest = next_key, hashlib.sha256(text.encode())
    if key is not None:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A beginning of d turns is a node of depth d; its members are the conversations that start with
    it. ``conversations`` (conv_id) may name conversations that have no turns; these belong to the
    root only. Columns, all long but the last: conv_id, the smallest member; depth; parent_conv_id,
    the parent's conv_id (null for the root); n_convs, the members; n_children; n_leaves, the nodes
    without children in the subtree, itself included; saved_tokens, the bytes of text that need not
    be processed again if each node of the subtree is processed once; ends_sha256, a digest of the
    ids of the members that end here, ascending and joined by commas.

    Turns are ordered by ``turn``, null first, and equal ones by a digest of their content. A null
    role or text counts as empty, repeated rows are repeated turns, rows without a conv_id are left
    out, other columns are ignored, and no conversations give no rows. The digests of one
    conversation's turns (16 bytes each) must fit into a task; its texts need not.
    """
    work_root(turns.sparkSession)
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    entry = F.struct(F.col("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    entries = turns.select(F.col("conv_id").cast("long").alias("conv_id"), entry.alias("entry"))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        entries = entries.unionByName(named.distinct(), allowMissingColumns=True)
    listed = entries.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    paths = listed.select(
        "conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes")
    )
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = ordered.mapInArrow(_nodes(shard_turns), _NODE_TYPES).checkpoint()

    # One row per shard, so a single task can number them.
    shards = nodes.where("shard IS NOT NULL").select("shard", "first_path", "last_path", "last_sizes")
    numbers = shards.select("shard", F.lead("shard").over(Window.orderBy("shard")).alias("next"))
    following = shards.select(F.col("shard").alias("next"), F.col("first_path").alias("next_path"))
    borders = shards.join(numbers, "shard").join(following, "next").select("last_path", "last_sizes", "next_path")
    twice = borders.mapInArrow(_counted_twice, "key binary, n_children long, n_leaves long, held long")

    spine = nodes.where("key IS NOT NULL")
    merged = (
        spine.drop("ends", "shard", "first_path", "last_path", "last_sizes")
        .unionByName(twice, allowMissingColumns=True)
        .groupBy("key")
        .agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *(F.sum(c).alias(c) for c in _COUNTS))
        .checkpoint()
    )
    pieces = spine.where("ends IS NOT NULL").select("key", F.split_part("ends", F.lit(","), F.lit(1)).cast("long").alias("place"), "ends")
    digests = pieces.repartition("key").sortWithinPartitions("key", "place").select("key", "ends")
    digests = digests.mapInArrow(_digests, "key binary, ends_sha256 string")
    spine_nodes = merged.join(digests, "key", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))
    )

    inner = nodes.where("key IS NULL AND shard IS NULL").withColumnRenamed("ends", "ends_sha256")
    columns = ["parent_key", "depth", "conv_id", "parent_conv_id", *_COUNTS, "ends_sha256"]
    every = inner.select(columns).unionByName(spine_nodes.withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    return every.join(sized(parents), "parent_key", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        (F.col("said") - F.col("held")).alias("saved_tokens"),
        "ends_sha256",
    )
