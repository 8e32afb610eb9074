"""Nearest neighbours by inner product, exactly, through products of small integers.

The query vectors are taken in blocks of bounded size. Each block is broadcast, and every task
multiplies it with its own rows tile by tile:

1. All vectors are rounded to 8-bit whole numbers with a scale of their own. The product of a
   tile's rounded vectors gives every inner product up to a bound that follows from the rounding errors.
2. Only pairs that may still enter a query's best are computed again from the original vectors.
3. Each query keeps its best so far in a heap, whose worst entry sets the mark for the next tile.

A task sends on only the heaps' contents, so the rows to merge at the end don't depend on how many vectors there are.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import words
from tillroll.llm.tables import read
from tillroll.operators.storage import shuffles_removed
from tillroll.session import fresh_work_dir

QUERY_BLOCK = 8192
QUERY_TILE = 1024
TILE = 4096
EXACT_SUMS = 1024  # so many products of 8-bit numbers add up exactly in 32-bit floats


class Rounded:
    """Vectors with their 8-bit forms: ``values`` is about ``scale * codes``, off by ``error`` in length."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.scale = np.maximum(np.abs(values).max(1) / 127, np.finfo(float).tiny)
        # Kept as floats that hold whole numbers, which matrix products handle fastest.
        self.codes = np.rint(values / self.scale[:, None]).astype(np.int8).astype(np.float32)
        near = self.codes * self.scale[:, None]
        self.error = np.sqrt(((values - near) ** 2).sum(1))
        self.length = np.sqrt((near**2).sum(1))

    def upper_bounds(self, others: Rounded) -> np.ndarray:
        """No inner product of these vectors with ``others`` is larger than this."""
        sums = np.zeros((len(self.codes), len(others.codes)))
        for at in range(0, self.codes.shape[1], EXACT_SUMS):
            sums += self.codes[:, at : at + EXACT_SUMS] @ others.codes[:, at : at + EXACT_SUMS].T
        sums *= self.scale[:, None]
        sums *= others.scale
        sums += np.outer(self.error, others.length + others.error)
        sums += np.outer(self.length, others.error)
        # Room for the rounding of these sums themselves.
        sums += 1e-9 * np.outer(self.length + self.error, others.length + others.error)
        return sums


def usable(ids: pa.Array, vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and values of the vectors of ``size`` finite numbers that are not all zero."""
    fits = pc.and_(pc.equal(pc.list_value_length(vectors), size).fill_null(False), ids.is_valid())
    values = vectors.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    good = np.isfinite(values).all(1) & (values != 0).any(1)
    return ids.filter(fits).to_numpy()[good], values[good]


def _without_crowds(ids: np.ndarray, values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Of equal vectors those with the ``most`` smallest ids, since ties go to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, values = ids[order], values[order]
    _, kind = np.unique(values.view(f"V{values.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.argsort(kind, kind="stable")
    first = np.flatnonzero(np.diff(kind[order], prepend=-1))
    place = np.arange(len(kind)) - np.repeat(first, np.diff(np.append(first, len(kind))))
    keep = np.sort(order[place < most])
    return ids[keep], values[keep]


class Best:
    """The ``count`` nearest vectors of each query so far."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, count: int):
        self.ids, self.count = ids, count
        self.tiles = [Rounded(values[i : i + QUERY_TILE]) for i in range(0, len(values), QUERY_TILE)]
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in ids]
        self.mark = np.full(len(ids), -np.inf)

    def look_at(self, ids: np.ndarray, values: np.ndarray) -> None:
        ids, values = _without_crowds(ids, values, self.count + 1)
        if not len(ids):
            return
        tile = Rounded(values)
        for i, queries in enumerate(self.tiles):
            own = slice(i * QUERY_TILE, i * QUERY_TILE + len(queries.codes))
            bounds = queries.upper_bounds(tile)
            mark = self.mark[own]
            if np.isinf(mark).any() and len(ids) > self.count + 1:
                # Nothing known yet: the pairs with the highest bounds set a first mark.
                top = np.argpartition(-bounds, self.count + 1, axis=1)[:, : self.count + 1]
                scores = np.stack([(queries.values * values[c]).sum(1) for c in top.T], 1)
                scores[ids[top] == self.ids[own, None]] = np.inf
                mark = np.maximum(mark, scores.min(1))
            query, other = np.nonzero(~(bounds < mark[:, None]))  # bounds that overflow rule nothing out
            for at in range(0, len(query), 100_000):
                q, o = query[at : at + 100_000], other[at : at + 100_000]
                scores = (queries.values[q] * values[o]).sum(1)
                q = q + own.start
                new = (scores >= self.mark[q]) & (ids[o] != self.ids[q])
                for number, score, found in zip(q[new].tolist(), scores[new].tolist(), ids[o[new]].tolist(), strict=True):
                    heap = self.heaps[number]
                    if len(heap) < self.count:
                        heapq.heappush(heap, (score, -found))
                    else:
                        heapq.heappushpop(heap, (score, -found))
                    if len(heap) == self.count:
                        self.mark[number] = heap[0][0]

    def rows(self) -> pa.RecordBatch:
        found = [(int(q), -other, score) for q, heap in zip(self.ids, self.heaps, strict=True) for score, other in heap]
        columns = list(zip(*found, strict=True)) or [[]] * 3
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` rows with the largest inner product for each query row.

    ``vectors`` has vec_id and embedding. The queries are its rows that fulfil ``is_query``; all other
    rows are candidates for each, those with the query's own vec_id excepted. Scores are those of the original vectors
    in double precision; of equal ones the smaller vec_id comes first. Rows with a null vec_id and vectors that are null, zero,
    of another length than most, or with a null, infinite or undefined component take no part. Other columns are ignored.
    Repeated rows among the candidates are each returned.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    queries = vectors.where(is_query & F.col("embedding").isNotNull() & F.col("vec_id").isNotNull())
    size = vectors.where("size(embedding) > 0").select(F.mode(F.size("embedding"), True)).first()[0] or 1
    blocks = queries.count() // QUERY_BLOCK + 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    # As many tasks as run at once: each has its own heaps, and all of them are merged in the end.
    tasks = spark.sparkContext.defaultParallelism
    path = fresh_work_dir(spark, "nearest")

    def search(batches):
        best, waiting, rows = Best(*asked.value, count), [], 0
        for batch in batches:
            for at in range(0, len(batch), TILE):
                part = batch.slice(at, TILE)
                waiting.append(usable(part.column("vec_id"), part.column("embedding"), size))
                rows += len(waiting[-1][0])
                if rows >= TILE:
                    best.look_at(*map(np.concatenate, zip(*waiting, strict=True)))
                    waiting, rows = [], 0
        if waiting:
            best.look_at(*map(np.concatenate, zip(*waiting, strict=True)))
        yield best.rows()

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for i in range(blocks):
        own = queries.where(block == i).toArrow()
        asked = spark.sparkContext.broadcast(usable(*(words.column(own.column(c)) for c in ("vec_id", "embedding")), size))
        found = vectors.repartition(tasks).mapInArrow(search, "query_id long, vec_id long, score double")
        found = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count)
        with shuffles_removed(spark):
            found.write.parquet(f"{path}/block={i}")
        asked.destroy()
    return spark.read.parquet(path).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector its 20 nearest among all others."""
    return nearest(read(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
