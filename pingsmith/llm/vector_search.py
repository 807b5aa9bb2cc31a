"""Exact top-k search by inner product with the MaxScore rule.

The components of a vector are its terms. Within a block of vectors, a query's term can add at
least and at most so much to a score (from the block's smallest and largest component). Once k
good scores are known, the terms whose best contributions together cannot lift a vector to the
k-th score are non-essential: only the essential terms are added up for all vectors, and the
others only for vectors that are still competitive for some query of a group. Every block of
vectors gives the k best of each query, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingsmith.session import work_root

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
SCORED_ROWS = 256  # queries whose scores with a block are held at once
SCALE = 256


def _blocks(rows: int):
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(np.asarray(lists.offsets))
            for dims in np.unique(sizes):  # vectors of different lengths are not comparable
                at = np.flatnonzero(sizes == dims)
                values = np.asarray(lists.take(pa.array(at)).flatten(), dtype=np.float64).reshape(len(at), dims)
                ids = np.asarray(batch.column("id"), dtype=np.int64)[at]
                terms = np.floor(SCALE * values)
                for i in range(0, len(at), rows):
                    data = [terms[i : i + rows].tobytes(), ids[i : i + rows].tobytes()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(dims)], pa.int32()), *(pa.array([x], pa.binary()) for x in data)], ["dims", "terms", "ids"]
                    )

    return packed


def best_of_each(owner: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each owner's k highest scores, ties to the smaller id, grouped by owner."""
    order = np.lexsort((ids, -scores, owner))
    first = np.flatnonzero(np.diff(owner[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    return order[rank < k]


def max_score(
    queries: np.ndarray, own_ids: np.ndarray, terms: np.ndarray, ids: np.ndarray, k: int, floors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block's k best for each query, as query positions, ids and scores; ``terms`` has a row per component.

    A query's floor is a score that k other vectors reach already (or minus infinity). Vectors
    below it are left out, vectors equal to it are kept, since a smaller id wins a tie.
    """
    ends = np.stack([queries * terms.min(axis=1), queries * terms.max(axis=1)])
    low, high = ends.min(axis=0), ends.max(axis=0)
    order = np.argsort(high - low, axis=1)  # the least telling terms first
    reach = low.sum(axis=1, keepdims=True) + np.cumsum(np.take_along_axis(high - low, order, axis=1), axis=1)
    optional = np.empty(queries.shape, dtype=bool)  # best score with lowest contributions elsewhere is too low
    np.put_along_axis(optional, order, reach < floors[:, None], axis=1)
    able = np.flatnonzero(~optional.all(axis=1))
    queries, optional, floors = queries[able], optional[able], floors[able]
    score = np.where(optional, 0, queries) @ terms
    own_query, own = np.nonzero(own_ids[able][:, None] == ids)
    score[own_query, own] = -np.inf
    needed = floors - np.where(optional, high[able], 0).sum(axis=1)
    alive = np.flatnonzero((score >= needed[:, None]).any(axis=0))  # competitive for some query
    if optional.any():
        score = score[:, alive] + np.where(optional, queries, 0) @ terms[:, alive]
    else:
        score = score[:, alive]
    new = np.flatnonzero(floors == -np.inf)
    if len(new) and len(alive) > k:
        floors[new] = np.partition(score[new], -k, axis=1)[:, -k]
    at, kept = np.nonzero((score >= floors[:, None]) & (score > -np.inf))
    found, alive = score[at, kept], alive[kept]
    best = best_of_each(at, ids[alive], found, k)
    return able[at[best]], ids[alive[best]], found[best]


def _search(k: int):
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[bytes, np.ndarray] = {}  # the k best scores of recent queries in this task
        for batch in batches:
            for row in batch.to_pylist():
                ids, query_ids = (np.frombuffer(row[c], dtype=np.int64) for c in ("ids", "query_ids"))
                terms = np.ascontiguousarray(np.frombuffer(row["terms"]).reshape(len(ids), row["dims"]).T)
                queries = np.frombuffer(row["query_terms"]).reshape(len(query_ids), row["dims"])
                if len(floors) > 16:
                    floors.clear()
                seen = floors.setdefault(row["query_ids"], np.full((len(query_ids), k), -np.inf))
                for i in range(0, len(queries), SCORED_ROWS):
                    part = slice(i, i + SCORED_ROWS)
                    at, found, scores = max_score(queries[part], query_ids[part], terms, ids, k, seen[part].min(axis=1))
                    first = np.flatnonzero(np.diff(at, prepend=-1))
                    new = np.full((len(seen[part]), k), -np.inf)
                    new[at, np.arange(len(at)) - np.repeat(first, np.diff(first, append=len(at)))] = scores
                    seen[part] = np.sort(np.hstack([seen[part], new]), axis=1)[:, -k:]
                    columns = [query_ids[part][at], found, scores.astype(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return searched


def top_k(vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the k other rows with the highest scores.

    Components x count as floor(256 * x), and a score is their exact integer inner product while
    it stays below 2**53. Ties go to the smaller id. Rows whose id or vector is null, or whose
    vector holds a null, infinite or NaN component, take no part; vectors are compared with
    those of the same length only. Ids must be unique. Fewer than k others give fewer rows.

    The stated queries meet all vectors in blocks of a fixed size: each block of queries is sent
    once to every block of vectors, and only the k best of each pair of blocks go on.
    """
    work_root(vectors.sparkSession)
    values = F.col(vector_column).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.where(F.col(id_column).isNotNull() & F.coalesce(sound, F.lit(False)) & (F.size(values) > 0))
    rows = valid.select(F.col(id_column).cast("long").alias("id"), values.alias("vector"), is_query.alias("asked"))
    asked = rows.where("asked").select("id", "vector").checkpoint()
    packs = max(1, asked.count() // QUERY_ROWS)
    schema = "dims int, terms binary, ids binary"
    queries = asked.repartition(packs, "id").mapInArrow(_blocks(QUERY_ROWS), schema).select(
        F.col("dims").alias("query_dims"), F.col("terms").alias("query_terms"), F.col("ids").alias("query_ids")
    )
    blocks = rows.select("id", "vector").mapInArrow(_blocks(BLOCK_ROWS), schema)
    # Blocks are spread over tasks by their content; every task gets every block of queries.
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = blocks.withColumn("task", F.pmod(F.xxhash64("ids"), F.lit(tasks)))
    sent = queries.withColumn("task", F.explode(F.expr(f"sequence(0L, {tasks - 1}L)")))
    # The copies for all tasks are many times the queries' own size, which Spark's estimates leave out:
    # it would broadcast them. In a merge join a task holds only its own blocks of vectors in memory.
    pairs = sent.join(spread.hint("merge"), (spread["task"] == sent["task"]) & (F.col("dims") == F.col("query_dims")))
    best = pairs.select("dims", "terms", "ids", "query_terms", "query_ids").mapInArrow(
        _search(k), "query_id long, vec_id long, score long"
    )
    ranked = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 50 == 0, k=5)
