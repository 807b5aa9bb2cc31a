"""Language identification by a small convolutional network over bytes, written in numpy.

A text is cut into windows of a fixed number of bytes. Each byte has a short learned vector;
filters of several widths slide over them, each filter's highest response in the window is
kept, and a softmax layer turns these into language probabilities. A text's probabilities are
the mean over all its windows, weighted by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pingsmith.llm.text_arrays import as_large, chunks, text_bytes

WINDOW = 512  # bytes
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
BYTE_DIMS = 8
SAMPLE = 6_000  # labelled texts that the network is trained on, about
EPOCHS = 6
BATCH = 64
PIECE = 2048  # characters of a piece of text to learn from
MIN_SCORE = 0.5  # a text is in a language if that is likelier than all others together
UNKNOWN = "und"


@dataclass
class ByteNet:
    """The weights: byte vectors, a filter bank and bias per width, and the softmax layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def random(cls, languages: list[str], seed: int = 5) -> ByteNet:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        w = {"bytes": draw(256, BYTE_DIMS) * 4}
        for width in WIDTHS:
            w[f"f{width}"], w[f"b{width}"] = draw(width * BYTE_DIMS, FILTERS), np.zeros(FILTERS, np.float32)
        w["out"], w["bias"] = draw(FILTERS * len(WIDTHS), len(languages)), np.zeros(len(languages), np.float32)
        return cls(languages, w)

    def _slices(self, windows: np.ndarray, width: int) -> np.ndarray:
        """The vectors of every run of ``width`` bytes, as rows of one matrix per window."""
        v = self.weights["bytes"][windows]
        n, length = windows.shape
        shape, step = (n, length - width + 1, width * BYTE_DIMS), v.strides
        return np.lib.stride_tricks.as_strided(v, shape, (step[0], step[1], step[2]))

    def forward(self, windows: np.ndarray, keep: bool = False):
        pooled, peaks = [], []
        for width in WIDTHS:
            response = self._slices(windows, width) @ self.weights[f"f{width}"]
            if keep:
                peaks.append(response.argmax(axis=1))
            pooled.append(np.maximum(response.max(axis=1) + self.weights[f"b{width}"], 0))
        features = np.concatenate(pooled, axis=1)
        z = features @ self.weights["out"] + self.weights["bias"]
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        return (p, features, peaks) if keep else p

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, features, peaks = self.forward(windows, keep=True)
        n = len(windows)
        p[np.arange(n), labels] -= 1
        p /= n
        g = {"out": features.T @ p, "bias": p.sum(axis=0), "bytes": np.zeros_like(self.weights["bytes"])}
        back = (p @ self.weights["out"].T) * (features > 0)
        for i, width in enumerate(WIDTHS):
            d = back[:, i * FILTERS : (i + 1) * FILTERS]
            at = windows[np.arange(n)[:, None, None], peaks[i][:, :, None] + np.arange(width)]  # (n, filters, width)
            vectors = self.weights["bytes"][at].reshape(n, FILTERS, width * BYTE_DIMS)
            g[f"f{width}"], g[f"b{width}"] = np.einsum("nfk,nf->kf", vectors, d), d.sum(axis=0)
            into = (d[:, :, None] * self.weights[f"f{width}"].T).reshape(n, FILTERS, width, BYTE_DIMS)
            np.add.at(g["bytes"], at, into)
        return g


def _windows(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A text's bytes as rows of WINDOW bytes, the last filled up with spaces, and each row's own bytes."""
    n = max(1, -(-len(raw) // WINDOW))
    out = np.full(n * WINDOW, 0x20, dtype=np.uint8)
    out[: len(raw)] = raw
    used = np.full(n, WINDOW)
    used[-1] = len(raw) - (n - 1) * WINDOW
    return out.reshape(n, WINDOW), used


def train(texts: list[str], labels: list[str], seed: int = 5) -> ByteNet:
    """A network fitted by Adam on up to three windows of each text."""
    languages = sorted(set(labels))
    net, rng = ByteNet.random(languages, seed), np.random.default_rng(seed)
    x, y = [], []
    for text, label in zip(texts, labels):
        rows, _ = _windows(np.frombuffer(text.encode(), dtype=np.uint8))
        rows = rows[rng.permutation(len(rows))[:3]]
        short = rows[:1].copy()  # the beginning of one window alone, to learn short texts as well
        short[:, int(rng.integers(8, 128)) :] = 0x20
        x += [rows, short]
        y += [languages.index(label)] * (len(rows) + 1)
    x, y = np.concatenate(x), np.array(y)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    step, steps = 0, EPOCHS * -(-len(x) // BATCH)
    for _ in range(EPOCHS):
        order = rng.permutation(len(x))
        for i in range(0, len(x), BATCH):
            step += 1
            rate = 0.01 * (1 - step / (steps + 1))
            for k, g in net.gradients(x[order[i : i + BATCH]], y[order[i : i + BATCH]]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                scaled = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                net.weights[k] = (net.weights[k] - rate * scaled).astype(np.float32)
    return net


def predict(net: ByteNet, texts: pa.Array) -> np.ndarray:
    """Language probabilities of each text, over all its windows."""
    raw, offsets = text_bytes(texts)
    out = np.zeros((len(texts), len(net.languages)))
    parts = [_windows(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    if not parts:
        return out
    windows, used = np.concatenate([w for w, _ in parts]), np.concatenate([u for _, u in parts])
    owner = np.repeat(np.arange(len(parts)), [len(w) for w, _ in parts])
    for i in range(0, len(windows), BATCH):
        p = net.forward(windows[i : i + BATCH]) * np.maximum(used[i : i + BATCH, None], 1)
        np.add.at(out, owner[i : i + BATCH], p)
    return out / out.sum(axis=1, keepdims=True)


def with_language(docs: DataFrame, net: ByteNet | None, text_column: str = "text") -> DataFrame:
    """``docs`` with lang_pred and lang_score (0 to 1).

    A text without a letter, an empty or a null one gets ``und`` with score 0, and so does every
    text when there is no network. Columns of ``docs`` with these two names are replaced.
    """
    docs = docs.drop("lang_pred", "lang_score")
    if net is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(net.languages)
        for batch in batches:
            texts = as_large(batch.column(batch.schema.get_field_index(text_column)))
            p = np.concatenate([predict(net, texts[a:b]) for a, b in chunks(texts)] or [np.zeros((0, len(names)))])
            best = names.take(pa.array(p.argmax(axis=1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, best, pa.array(p.max(axis=1))], [*batch.schema.names, "lang_pred", "lang_score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    known = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    marked = docs.mapInArrow(scored, f"{fields}, lang_pred string, lang_score double")
    return marked.withColumns(
        {
            "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
            "lang_score": F.when(known, F.col("lang_score")).otherwise(0.0),
        }
    )


def train_on(docs: DataFrame, may_learn: Column, sample: int = SAMPLE) -> ByteNet | None:
    """A network trained on about ``sample`` labelled pieces of ``docs`` (text, lang), or None if there are none.

    Every labelled text is cut into pieces of 2048 characters, from its beginning to its end. Pieces
    are picked by a hash of their text and place, so the same documents give the same network, and
    copies of a text count once.
    """
    text_hash, size = F.xxhash64("text"), F.ceil(F.length("text") / PIECE)
    labelled = docs.where(may_learn & F.col("lang").isNotNull() & (F.length("text") > 0))
    pieces = labelled.select(text_hash.alias("text_hash"), size.alias("pieces")).distinct().agg(F.sum("pieces")).first()[0]
    share = min(1.0, sample / max(1, pieces or 0))
    chosen = F.filter(F.sequence(F.lit(0).cast("long"), size - 1), lambda i: F.pmod(F.xxhash64(text_hash, i), F.lit(1 << 30)) < int(share * (1 << 30)))
    picked = labelled.select("lang", "text", text_hash.alias("text_hash"), F.explode(chosen).alias("piece"))
    piece = F.substring("text", (F.col("piece") * PIECE + 1).cast("int"), F.lit(PIECE))
    once = picked.groupBy("text_hash", "piece").agg(F.min(F.struct("lang", piece.alias("text"))).alias("first")).select("first.*")
    rows = once.where(F.col("text").rlike(r"\p{L}")).collect()
    rows.sort()  # the order of collected rows may differ between runs
    return train([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else None


def in_known_language(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` (text, lang) without the texts that are in no known language; a missing lang is filled in.

    A text goes if it has no letter, or if the network gives its likeliest language less than
    ``min_score``. Without any labelled text there is nothing to learn from: texts with a letter
    stay as they are. Other columns may have any names; repeated rows are judged alike.
    """
    net = train_on(docs, F.lit(True))
    if net is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Whole rows travel as one column, so that no name of theirs can clash.
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "text")
    found = with_language(packed, net).where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= min_score))
    lang = F.coalesce("row.lang", "lang_pred").alias("lang")
    return found.select(*(lang if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the documents is held out from training."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    net = train_on(docs, ~_held_out())
    found = with_language(docs.select("doc_id", "text"), net)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
