"""Scoring texts with an n-gram model by deleted interpolation.

The probability of a token after its predecessor mixes three estimates: the pair's share of the
predecessor's occurrences, the token's share of all tokens, and 1 / (V + 1) for a token never seen.
The mixture weights depend on how often the predecessor was seen, and expectation-maximisation
learns them on a part of the training texts whose own counts are deleted first.

Counting works on blocks of texts. Each block sends its distinct tokens and pairs, as sorted
64-bit hashes with counts, to the tasks that own those hashes; these add up the whole corpus and
answer with the totals in the same order. Both ways, a word that stands everywhere costs each
block one entry. The texts meet their block's answers in one more shuffle, and each text is kept
as the counts of its tokens, from which the weights are learned and the scores are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingsmith.llm.text_arrays import as_large, chunks, mix, word_hashes
from pingsmith.session import work_root

BLOCK_BYTES = 12 << 20
END = np.uint64(0x5DEECE66D1CE4E5B)  # the token after a text's last word, and the one before its first
BUCKETS = 24  # of predecessor counts, by powers of two
GRID = 5.0  # held-out tokens are summed in cells of 1 / GRID in the logarithm of their two estimates
CELLS = 200
ROUNDS = 60

TRAIN, DELETED, HELD_OUT = 0, 1, 2  # parts; the deleted part trains the weights, and counts for the scores too


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(tokens with an end after each text, their predecessors, n + 1 offsets of the texts in them)."""
    out, ends = [], [np.zeros(1, np.int64)]
    for a, b in chunks(texts):
        words, offsets = word_hashes(texts[a:b])
        out.append(np.insert(words, offsets[1:], END))
        ends.append(offsets[1:] + np.arange(1, b - a + 1) + ends[-1][-1])
    tokens = np.concatenate(out) if out else np.zeros(0, np.uint64)
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)[: len(tokens)]
    return tokens, before, np.concatenate(ends)


def _keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, is it a single token, each token's key, its pair's key, offsets).

    A key's lowest bit says whether it stands for a token (0) or a pair (1).
    """
    tokens, before, offsets = _tokens(texts)
    pairs = mix(before * np.uint64(3) + mix(tokens)) | np.uint64(1)
    keys, at = np.unique(np.concatenate([tokens & ~np.uint64(1), pairs]), return_inverse=True)
    return keys, (keys & np.uint64(1)) == 0, at[: len(tokens)], at[len(tokens) :], offsets


def _pack(numbers: np.ndarray) -> bytes:
    """Integers by byte position, compressed."""
    planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpack(data: bytes, n: int, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    raw = pa.decompress(data, decompressed_size=n * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(size, n).T).view(kind).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.Array, np.ndarray]]:
    """(block key, ids, texts, parts) of some texts at a time; the key is a digest of ids and texts."""
    for batch in batches:
        texts = as_large(batch.column("text"))
        parts = np.asarray(batch.column("part"))
        for a, b in chunks(texts, BLOCK_BYTES):
            digest = hashlib.blake2b(digest_size=8)
            for text in texts[a:b]:
                digest.update(text.as_buffer())
                digest.update(b"\0")
            digest.update(parts[a:b].tobytes())
            yield int.from_bytes(digest.digest(), "little", signed=True), batch.column("id")[a:b], texts[a:b], parts[a:b]


def _asking(owners: int):
    def asking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, (block, _, texts, parts) in enumerate(_blocks(batches)):
            keys, _, single, pair, offsets = _keys(texts)
            part = np.repeat(parts, np.diff(offsets))
            count = lambda chosen: np.bincount(np.concatenate([single[chosen], pair[chosen]]), minlength=len(keys)).astype("<u4")
            every, deleted = count(part != HELD_OUT), count(part == DELETED)
            cuts = np.searchsorted(keys, np.array([(i << 64) // owners for i in range(1, owners)], dtype=np.uint64))
            rows = []
            for owner, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(keys)])):
                if a < b:
                    steps = np.diff(keys[a:b], prepend=np.uint64(0))
                    rows.append((owner, block, b - a, _pack(steps), _pack(every[a:b]), _pack(deleted[a:b])))
            yield pa.RecordBatch.from_pylist([dict(zip(_ASK.names, r)) for r in rows], schema=_ASK)

    return asking


_ASK = pa.schema([("owner", pa.int32()), ("block", pa.int64()), ("n", pa.int32()), ("keys", pa.binary()), ("every", pa.binary()), ("deleted", pa.binary())])
_ANSWER = pa.schema(
    [("owner", pa.int32()), ("block", pa.int64()), ("n", pa.int32()), ("every", pa.binary()), ("deleted", pa.binary()), ("tokens", pa.int64()), ("deleted_tokens", pa.int64()), ("words", pa.int64())]
)


def _answered(asked: pa.Table) -> pa.Table:
    """The corpus totals of one owner's keys, for every block that asked."""
    sizes = asked.column("n").to_pylist()
    column = lambda name, kind: [_unpack(x, n, kind) for x, n in zip(asked.column(name).to_pylist(), sizes)]
    keys, at = np.unique(np.concatenate([np.cumsum(x, dtype=np.uint64) for x in column("keys", "<u8")]), return_inverse=True)
    totals = {c: np.bincount(at, np.concatenate(column(c, "<u4")), len(keys)).astype("<u8") for c in ("every", "deleted")}
    single = (keys & np.uint64(1)) == 0
    facts = [int(totals["every"][single].sum()), int(totals["deleted"][single].sum()), int((totals["every"][single] > 0).sum())]
    rows, a = [], 0
    for owner, block, n in zip(asked.column("owner").to_pylist(), asked.column("block").to_pylist(), sizes):
        mine = at[a : a + n]
        a += n
        rows.append((owner, block, n, _pack(totals["every"][mine]), _pack(totals["deleted"][mine]), *facts))
        facts = [0, 0, 0]  # the owner's sums stand in its first row only
    return pa.Table.from_pylist([dict(zip(_ANSWER.names, r)) for r in rows], schema=_ANSWER)


def _texts_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, ids, texts, parts in _blocks(batches):
        data = [pa.compress(t.as_buffer(), codec="zstd", asbytes=True) if t.as_buffer() else b"" for t in texts]
        sizes = [len(t.as_buffer() or b"") for t in texts]
        order = pa.array(range(len(texts)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array([block] * len(texts), pa.int64()), order, ids, pa.array(parts, pa.int32()), pa.array(sizes, pa.int64()), pa.array(data, pa.binary())],
            ["block", "place", "id", "part", "size", "text"],
        )


def _counted(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Each text of one block as the corpus counts of its tokens and pairs."""
    texts = texts.sort_by("place")
    _, first = np.unique(texts.column("place").to_numpy(), return_index=True)
    copies = len(texts) // max(1, len(first))  # equal blocks meet here, and their rows follow each other
    one = texts.take(pa.array(first))
    raw = [pa.decompress(t, decompressed_size=n, codec="zstd", asbytes=True) if n else b"" for t, n in zip(one.column("text").to_pylist(), one.column("size").to_pylist())]
    _, _, single, pair, offsets = _keys(pa.array(raw, pa.large_binary()).cast(pa.large_string()))
    answers = answers.sort_by("owner")
    _, owners = np.unique(answers.column("owner").to_numpy(), return_index=True)
    answers = answers.take(pa.array(owners))
    total = {c: np.concatenate([_unpack(x, n, "<u8") for x, n in zip(answers.column(c).to_pylist(), answers.column("n").to_pylist())]) for c in ("every", "deleted")}
    fields = {c: [] for c in ("tokens", "pairs", "other_tokens", "other_pairs")}
    parts = one.column("part").to_pylist()
    for i, part in enumerate(parts):
        here = slice(offsets[i], offsets[i + 1])
        fields["tokens"].append(_pack(total["every"][single[here]]))
        fields["pairs"].append(_pack(total["every"][pair[here]]))
        for name, at in (("other_tokens", single), ("other_pairs", pair)):
            fields[name].append(_pack((total["every"] - total["deleted"])[at[here]]) if part == DELETED else None)
    copied = np.repeat(np.arange(len(one)), copies)
    return pa.table(
        {"id": texts.column("id"), "part": texts.column("part"), "n_tokens": pa.array(np.diff(offsets)[copied])}
        | {k: pa.array(v, pa.binary()).take(pa.array(copied)) for k, v in fields.items()}
    )


def _estimates(tokens: np.ndarray, pairs: np.ndarray, end: int, total: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of the predecessor's count, the pair's share of it, the token's share of all tokens)."""
    before = np.concatenate([[end], tokens[:-1]]).astype(np.float64)
    bucket = np.minimum(np.frexp(before)[1], BUCKETS - 1)  # 0 for a predecessor never seen
    return bucket, pairs / np.maximum(before, 1), tokens / max(total, 1)


def _cells(end: int, total: int):
    """Sums up the deleted texts' tokens by bucket and rounded logarithms of their two estimates."""
    rounded = lambda p: np.where(p > 0, np.minimum(np.round(-GRID * np.log(np.maximum(p, 1e-300))), CELLS - 2), CELLS - 1).astype(np.int64)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, int] = {}
        for batch in batches:
            for row in batch.to_pylist():
                tokens, pairs = (_unpack(row[c], row["n_tokens"], "<u8") for c in ("other_tokens", "other_pairs"))
                bucket, by_pair, alone = _estimates(tokens, pairs, end, total)
                cell, n = np.unique((bucket * CELLS + rounded(by_pair)) * CELLS + rounded(alone), return_counts=True)
                for c, k in zip(cell.tolist(), n.tolist()):
                    sums[c] = sums.get(c, 0) + k
        yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int64()), pa.array(sums.values(), pa.int64())], ["cell", "n"])

    return cells


def learn_weights(cells: np.ndarray, counts: np.ndarray, unseen: float) -> np.ndarray:
    """Mixture weights (pair, token, unseen) of every bucket by expectation-maximisation on the cells."""
    bucket, by_pair, alone = cells // CELLS**2, cells // CELLS % CELLS, cells % CELLS
    value = lambda c: np.where(c < CELLS - 1, np.exp(-c / GRID), 0.0)
    estimates = np.stack([value(by_pair), value(alone), np.full(len(cells), unseen)], axis=1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(ROUNDS):
        shares = weights[bucket] * estimates
        shares *= (counts / shares.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, shares[:, i], BUCKETS) for i in range(3)], axis=1)
        # One imagined token for each estimate keeps every weight above zero.
        weights = (sums + 1) / (sums + 1).sum(axis=1, keepdims=True)
    return weights


def _scores(weights: np.ndarray, end: int, total: int, words: int):
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, base, score = [], [], []
            for row in batch.to_pylist():
                tokens, pairs = (_unpack(row[c], row["n_tokens"], "<u8") for c in ("tokens", "pairs"))
                bucket, by_pair, alone = _estimates(tokens, pairs, end, total)
                w = weights[bucket]
                p = w[:, 0] * by_pair + w[:, 1] * alone + w[:, 2] / (words + 1)
                # Where the predecessor was never seen its share goes to the other two.
                p = np.where(bucket == 0, p / np.maximum(w[:, 1] + w[:, 2], 1e-300), p)
                known.append(int((tokens > 0).sum()))
                base.append(float(np.log10((tokens + 1.0) / (total + words + 1.0)).sum()))
                score.append(float(np.log10(p).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("part"), batch.column("n_tokens"), pa.array(known, pa.int64()), pa.array(base, pa.float64()), pa.array(score, pa.float64())],
                ["id", "part", "n_tokens", "n_known", "base_score", "score"],
            )

    return scores


def score_texts(docs: DataFrame, part: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, part, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs``.

    ``part`` is TRAIN, DELETED or HELD_OUT for each row; the first two are counted. Tokens are
    words (A-Z lower-cased) and an end after each text; a null or empty text is its end alone.
    ``base_score`` is the text's log10 probability by single tokens with one added to every count,
    ``score`` that of the interpolated model. Without a training text every token is unseen.
    Repeated rows each have a row here. ``docs`` is read twice and must be the same both times, as
    a table is.
    """
    spark = docs.sparkSession
    work_root(spark)
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), part.cast("int").alias("part"))
    owners = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = texts.mapInArrow(_asking(owners), "owner int, block long, n int, keys binary, every binary, deleted binary")
    answers = asked.groupBy("owner").applyInArrow(
        _answered, "owner int, block long, n int, every binary, deleted binary, tokens long, deleted_tokens long, words long"
    ).checkpoint()
    facts = answers.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "deleted_tokens", "words"))).first()
    total, deleted_total, words = map(int, facts)
    ends = docs.select(part.alias("part")).groupBy("part").count().collect()
    ends = {r["part"]: r["count"] for r in ends}
    counted = (
        texts.mapInArrow(_texts_by_block, f"block long, place int, id {kind}, part int, size long, text binary")
        .groupBy("block")
        .cogroup(answers.drop("tokens", "deleted_tokens", "words").groupBy("block"))
        .applyInArrow(_counted, f"id {kind}, part int, n_tokens long, tokens binary, pairs binary, other_tokens binary, other_pairs binary")
        .checkpoint()
    )
    cells = (
        counted.where(F.col("part") == DELETED)
        .mapInArrow(_cells(ends.get(TRAIN, 0), total - deleted_total), "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # at most BUCKETS * CELLS ** 2 rows, whatever the corpus
    )
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64), 1 / (words + 1))
    end = ends.get(TRAIN, 0) + ends.get(DELETED, 0)
    scored = counted.mapInArrow(
        _scores(weights, end, total, words), f"id {kind}, part int, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(total).cast("long")).withColumnRenamed("id", id_column)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's log10 probability; a seventh of the documents is held out from all counts."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7, F.lit(0))
    part = F.when(fold == 2, HELD_OUT).when(fold == 5, DELETED).otherwise(TRAIN)
    scored = score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), part)
    return scored.select(
        "doc_id", (F.col("part") == HELD_OUT).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
