"""Byte-level BPE encoding with every distinct word encoded once, and decoding.

Texts are split into pre-tokens: a word with the space before it, or white space. A match of
the split pattern never crosses such a border, so a pre-token has the same ids wherever it
stands. Texts are worked on in blocks. A first read sends each block's distinct pre-tokens to the
tasks that own them by hash; these encode each distinct one in the corpus once and send its ids
back to the blocks that asked. A second read gives each text's pre-tokens as positions in its
block's list, and one shuffle by block puts the ids in their places. Only distinct words and these
small numbers are shuffled, packed, never texts.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingsmith.llm.text_arrays import as_large, chunks, text_bytes

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 7 << 20
OWNER_BYTES = 32 << 20  # text for each task that encodes words
SLICE_TOKENS = 1 << 18  # tokens that are decoded at a time

# The characters that \s of the split pattern stands for.
_WHITE = "\t-\r \x85\xa0  -     　"
# A space followed by more white space: such texts are split by expression, others at their spaces.
_MIXED_WHITE = f"[ ][{_WHITE}]"
_PRE_TOKEN = re.compile(f" ?[^{_WHITE}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")


def read_rank_file(path: str | None = None) -> bytes:
    """The rank file's content; by default byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def _ranks(rank_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in rank_file.splitlines() if line)}


@lru_cache(maxsize=2)
def _encoding(rank_file: bytes):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=_ranks(rank_file), special_tokens={})


@lru_cache(maxsize=2)
def _token_table(rank_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes end to end in the order of their ids, and the offsets of each."""
    ranks = _ranks(rank_file)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum([0, *map(len, tokens)])


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, picks: np.ndarray) -> np.ndarray:
    """The lists ``picks`` end to end, out of lists that lie in ``values`` at ``starts``."""
    lengths, starts = lengths[picks], starts[picks]
    ends = np.cumsum(lengths)
    if not len(picks) or not ends[-1]:
        return values[:0]
    places = np.repeat(starts - (ends - lengths), lengths)
    places += np.arange(ends[-1], dtype=places.dtype)
    return values[places]


def _binary(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column over one buffer, cut at ``ends`` (in bytes)."""
    offsets = np.concatenate([[0], ends])
    kind, width = (pa.binary(), "<i4") if offsets[-1] < 1 << 31 else (pa.large_binary(), "<i8")
    buffers = [None, pa.py_buffer(offsets.astype(width)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind, len(ends), buffers)


def _decoded(rank_file: bytes, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of texts whose ids lie end to end in ``ids``, each up to its place in ``ends``."""
    values, offsets = _token_table(rank_file)
    starts, lengths = offsets[:-1], np.diff(offsets)
    upto = np.concatenate([[0], np.cumsum(lengths[ids], dtype=np.int64)])
    out = np.empty(upto[-1], dtype=np.uint8)
    for a in range(0, len(ids), SLICE_TOKENS):
        b = min(a + SLICE_TOKENS, len(ids))
        out[upto[a] : upto[b]] = _gather(values, starts, lengths, ids[a:b])
    return _binary(out, upto[ends])


def _pre_tokens(texts: pa.Array, ids: pa.Array) -> tuple[int, list[str], list[np.ndarray], np.ndarray]:
    """(block key, from its words and ids, the block's pre-tokens, each text's positions in them, rows in the order of the lists)."""
    mixed = pc.match_substring_regex(texts, _MIXED_WHITE).to_numpy(zero_copy_only=False)
    rows = np.concatenate([np.flatnonzero(~mixed), np.flatnonzero(mixed)])
    plain = pc.split_pattern(texts.filter(pa.array(~mixed)), " ")
    pieces, cuts = plain.flatten(), np.asarray(plain.offsets)
    cuts = cuts - cuts[0]
    first = np.zeros(len(pieces), dtype=bool)
    first[cuts[:-1]] = True  # a split text has one piece at least
    found = [_PRE_TOKEN.findall(t) for t in texts.filter(pa.array(mixed)).to_pylist()]
    spaced = pieces.filter(pa.array(~first)).dictionary_encode()
    whole = pa.concat_arrays(
        [pieces.filter(pa.array(first)), pa.array([t for ts in found for t in ts], pa.large_string())]
    ).dictionary_encode()
    numbers = np.empty(len(pieces) + sum(map(len, found)), dtype=np.int64)
    later = np.asarray(whole.indices) + len(spaced.dictionary)
    numbers[: len(pieces)][~first] = np.asarray(spaced.indices)
    numbers[: len(pieces)][first] = later[: first.sum()]
    numbers[len(pieces) :] = later[first.sum() :]
    words = [" " + w for w in spaced.dictionary.to_pylist()] + whole.dictionary.to_pylist()
    # Frequent pre-tokens get small numbers, which pack into fewer bytes.
    order = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")
    place = np.empty(len(words), dtype=np.int64)
    place[order] = np.arange(len(words))
    words = [words[i] for i in order]
    key = hashlib.blake2b("\0".join(words).encode(), digest_size=8, key=hashlib.md5(repr(ids.to_pylist()).encode()).digest()).digest()
    ends = np.concatenate([cuts[1:], len(pieces) + np.cumsum([len(ts) for ts in found], dtype=np.int64)]).astype(np.int64)
    return int.from_bytes(key, "little", signed=True), words, np.split(place[numbers], ends[:-1]) if len(ends) else [], rows


def _packed(numbers: np.ndarray) -> bytes:
    """Non-negative integers as their first, second, third and fourth bytes, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, n: int) -> np.ndarray:
    raw = pa.decompress(data, decompressed_size=4 * n, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


_ASKED = pa.schema(
    [("owner", pa.int32()), ("block", pa.int64()), ("n", pa.int32()), ("places", pa.binary()), ("lengths", pa.binary()), ("size", pa.int64()), ("words", pa.binary())]
)


def _block_words(owners: int):
    """Each block's pre-tokens, one row per owner, with their places in the block's list."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, ids = as_large(batch.column("text")), batch.column("id")
            for a, b in chunks(texts, BLOCK_BYTES):
                key, words, _, _ = _pre_tokens(texts[a:b], ids[a:b])
                data = [w.encode() for w in words]
                owner = np.array([zlib.crc32(w) % owners for w in data], dtype=np.int64)
                order = np.argsort(owner, kind="stable")
                rows = []
                for places in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
                    if len(places):
                        mine = [data[i] for i in places]
                        joined = b"".join(mine)
                        steps, lengths = np.diff(places, prepend=0), np.array([len(w) for w in mine])
                        packed = pa.compress(joined, codec="zstd", asbytes=True) if joined else b""
                        rows.append((int(owner[places[0]]), key, len(places), _packed(steps), _packed(lengths), len(joined), packed))
                yield pa.RecordBatch.from_pylist([dict(zip(_ASKED.names, r)) for r in rows], schema=_ASKED)
                del words, data, rows
                pa.default_memory_pool().release_unused()

    return asked


_ENCODED = pa.schema([("block", pa.int64()), ("n", pa.int32()), ("places", pa.binary()), ("lengths", pa.binary()), ("size", pa.int64()), ("ids", pa.binary())])


def _encoded_words(rank_file: bytes):
    """The ids of one owner's pre-tokens, for every block that asked."""

    def encoded(asked: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _encoding(rank_file), {}
        for batch in asked:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                data = pa.decompress(row["words"], decompressed_size=row["size"], codec="zstd", asbytes=True) if row["size"] else b""
                ends = np.cumsum(_unpacked(row["lengths"], row["n"])).tolist()
                found = []
                for word in (data[a:b] for a, b in zip([0, *ends], ends)):
                    ids = known.get(word)
                    if ids is None:
                        ids = known[word] = np.array(encoder.encode_ordinary(word.decode()), dtype="<u4").tobytes()
                    found.append(ids)
                every = np.frombuffer(b"".join(found), dtype="<u4")
                lengths = _packed(np.array([len(ids) // 4 for ids in found]))
                answer = (row["block"], row["n"], row["places"], lengths, len(every), _packed(every))
                yield pa.RecordBatch.from_pylist([dict(zip(_ENCODED.names, answer))], schema=_ENCODED)

    return encoded


def _block_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, ids = as_large(batch.column("text")), batch.column("id")
        for a, b in chunks(texts, BLOCK_BYTES):
            key, words, numbers, rows = _pre_tokens(texts[a:b], ids[a:b])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([key] * (b - a), pa.int64()),
                    ids[a:b].take(pa.array(rows)),
                    pa.array([len(words)] * (b - a), pa.int32()),
                    pa.array([len(n) for n in numbers], pa.int32()),
                    pa.array([_packed(n) if len(n) else b"" for n in numbers], pa.binary()),
                ],
                ["block", "id", "words", "pieces", "numbers"],
            )
            del words, numbers
            pa.default_memory_pool().release_unused()


def _assembled(rank_file: bytes | None):
    """Puts one block's texts together from its pre-tokens' ids; with a rank file their decoded bytes too."""

    def assembled(texts: pa.Table, words: pa.Table) -> pa.Table:
        n = texts.column("words")[0].as_py() if len(texts) else 0
        starts, lengths, values, before = np.full(n, -1, np.int32), np.zeros(n, np.int32), [], 0
        for row in words.to_pylist() if len(texts) else []:
            places, sizes = np.cumsum(_unpacked(row["places"], row["n"])), _unpacked(row["lengths"], row["n"])
            starts[places], lengths[places] = before + np.cumsum(sizes) - sizes, sizes
            values.append(_unpacked(row["ids"], row["size"]).astype("<u4"))
            before += row["size"]
        if (starts < 0).any():
            raise RuntimeError("the texts changed between two reads; write them to a table first")
        values = np.concatenate(values) if values else np.zeros(0, "<u4")
        found = []
        for size, data in zip(texts.column("pieces").to_pylist(), texts.column("numbers")):
            picks = _unpacked(data.as_py(), size) if size else np.zeros(0, np.int64)
            found.append(_gather(values, starts, lengths, picks))
        counts = np.array([len(x) for x in found], dtype=np.int64)
        ids, ends = np.concatenate([values[:0], *found]), np.cumsum(counts)
        del found
        columns = {"id": texts.column("id"), "n_tokens": pa.array(counts), "ids": _binary(ids.view(np.uint8), 4 * ends)}
        if rank_file is not None:
            columns["decoded"] = _decoded(rank_file, ids, ends)
        return pa.table(columns)

    return assembled


def encode(
    docs: DataFrame, rank_file: bytes, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False
) -> DataFrame:
    """(id, n_tokens, ids) for every row of ``docs``; ids are little-endian unsigned 32-bit integers.

    The ids are those of the rank file with the split pattern and without special tokens. A null
    or empty text has no ids. Repeated rows each have a row here, other columns are ignored, and
    no rows give no rows. ``docs`` is read twice and must give the same rows in the same batches
    both times, as a table does; if it does not, the job fails rather than mix up ids. With
    ``decoded`` a further column holds the bytes that the ids stand for, as ``decode`` gives them.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    owners = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + size // OWNER_BYTES)
    asked = texts.mapInArrow(
        _block_words(owners), "owner int, block long, n int, places binary, lengths binary, size long, words binary"
    )
    answers = asked.groupBy("owner").applyInArrow(
        _encoded_words(rank_file), "block long, n int, places binary, lengths binary, size long, ids binary"
    )
    placed = texts.mapInArrow(_block_texts, f"block long, id {kind}, words int, pieces int, numbers binary")
    return (
        placed.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _assembled(rank_file if decoded else None), f"id {kind}, n_tokens long, ids binary" + ", decoded binary" * decoded
        )
        .withColumnRenamed("id", id_column)
    )


def decode(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """``encoded`` (with the ids of ``encode``) with a column ``decoded``: the bytes that the ids stand for."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids").cast(pa.large_binary()).fill_null(b"")
            data, offsets = text_bytes(ids)
            out = _decoded(rank_file, data.view("<u4"), offsets[1:] // 4)
            yield pa.RecordBatch.from_arrays([*batch.columns, out], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decoded, f"{fields}, decoded binary")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of tokens, with checksums of its ids and of the text decoded from them."""
    ranks = read_rank_file()
    tokens = encode(spark.read.parquet(f"{base_dir}/documents.parquet"), ranks, decoded=True)
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
