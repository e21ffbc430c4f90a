"""Nearest neighbours by randomly rotated one-bit codes.

Every vector is scaled to length 1 and rotated at random; its code keeps one bit for each
dimension, the sign. The inner product of a code with a rotated query, divided by that of the code
with its own vector, estimates the cosine. The estimate is off by little: its error shrinks with the
number of dimensions and is bounded with high probability. So only vectors whose estimate plus
that bound reaches the neighbours found so far are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.storage import written

#: Queries that tasks hold at once. The index is read once for every such block.
QUERY_BLOCK = 20_000

#: Bits of a query's numbers, vectors compared at once with QUERIES_AT_ONCE queries, and how many
#: standard errors of an estimate are allowed for.
QUERY_BITS, VECTORS_AT_ONCE, QUERIES_AT_ONCE, ERRORS = 6, 8192, 128, 3.0

_SEED, _WORD = 20, 64


@dataclass(frozen=True)
class Rotation:
    """A random rotation of vectors of one length, filled up to whole 64-bit words."""

    matrix: np.ndarray

    @classmethod
    def of(cls, size: int) -> Rotation:
        """The rotation for vectors of `size` numbers, the same in every task."""
        wide = -(-size // _WORD) * _WORD
        square = np.random.default_rng(_SEED).standard_normal((wide, wide))
        return cls(np.linalg.qr(square)[0][:size])

    def codes(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sign bits as 64-bit words, inner product of each code with its vector)."""
        turned = unit @ self.matrix
        bits = np.packbits(turned > 0, axis=1, bitorder="little").view(np.uint64)
        return bits, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


@dataclass(frozen=True)
class QueryPlanes:
    """Rotated queries as planes of bits: number = low + step * (its QUERY_BITS-bit integer)."""

    planes: np.ndarray
    low: np.ndarray
    step: np.ndarray
    total: np.ndarray
    width: int

    @classmethod
    def of(cls, unit: np.ndarray, rotation: Rotation) -> QueryPlanes:
        """The planes of unit queries."""
        turned = unit @ rotation.matrix
        low = turned.min(axis=1)
        step = (turned.max(axis=1) - low) / (2 ** QUERY_BITS - 1)
        whole = np.rint((turned - low[:, None]) / step[:, None]).astype(np.uint8)
        planes = [np.packbits(whole >> i & 1, axis=1, bitorder="little").view(np.uint64) for i in range(QUERY_BITS)]
        return cls(np.stack(planes), low, step, low * turned.shape[1] + step * whole.sum(axis=1), turned.shape[1])

    def estimates(self, some: slice, bits: np.ndarray, fit: np.ndarray) -> np.ndarray:
        """Estimated cosines of some queries (rows) with coded vectors (columns), from their bits."""
        ones = np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        common = np.zeros((some.stop - some.start, len(bits)), np.int32)
        for i, plane in enumerate(self.planes[:, some]):
            for word in range(bits.shape[1]):
                common += np.bitwise_count(plane[:, word, None] & bits[None, :, word]).astype(np.int32) << i
        positive = self.low[some, None] * ones + self.step[some, None] * common
        return (2 * positive - self.total[some, None]) / np.sqrt(self.width) / fit


def _error(fit: np.ndarray, width: int) -> np.ndarray:
    """How far an estimate may be from the cosine."""
    return ERRORS * np.sqrt(np.maximum(1 - fit ** 2, 0) / (fit ** 2 * (width - 1))) + 2.0 ** -QUERY_BITS


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _directions(vectors: DataFrame) -> DataFrame:
    """(vec_id, size, embedding, length) of the vectors that have a direction."""
    usable = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    # Scaled by a power of two, which changes no digit, so that no square is too small or too large.
    scale = F.pow(F.lit(2.0), F.floor(F.log2(F.array_max(F.transform("embedding", F.abs)))))
    return (vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where(usable)
            .select("vec_id", F.size("embedding").alias("size"),
                    F.transform("embedding", lambda x: x / scale).alias("embedding")))


def build_index(vectors: DataFrame) -> DataFrame:
    """Codes of all vectors, written to the shared work folder.

    vectors: vec_id and embedding, other columns are ignored. A vector that is null, all zeros or
    holds a null or non-finite number has no direction and is left out, as are rows without vec_id;
    repeated rows stay. Columns: vec_id, size, embedding, bits and fit."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in np.unique(sizes).tolist():
                some = batch.filter(pa.array(sizes == size))
                vectors = _rows(some.column(2), size)
                bits, fit = Rotation.of(size).codes(vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None])
                yield pa.RecordBatch.from_arrays(
                    [*some.columns, pa.array([b.tobytes() for b in bits], pa.binary()), pa.array(fit)],
                    ["vec_id", "size", "embedding", "bits", "fit"])

    return written(_directions(vectors).mapInArrow(
        encode, "vec_id bigint, size int, embedding array<double>, bits binary, fit double"), "one-bit-index")


class _Best:
    """The nearest vectors found so far for each query of one block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> None:
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors * vectors).sum(axis=1))
        rotation = Rotation.of(vectors.shape[1])
        self.planes = QueryPlanes.of(vectors / self.lengths[:, None], rotation)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def search(self, ids: np.ndarray, vectors: np.ndarray, bits: np.ndarray, fit: np.ndarray) -> None:
        """Take in more vectors."""
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        error = _error(fit, self.planes.width)
        for start in range(0, len(self.ids), QUERIES_AT_ONCE):
            some = slice(start, min(start + QUERIES_AT_ONCE, len(self.ids)))
            about = self.planes.estimates(some, bits, fit)
            least = self.scores[some, -1]
            if len(ids) > self.k + 1:
                # A query's own row may be among them, so one more than k must be sure to reach the limit.
                sure = np.partition(about - error, len(ids) - self.k - 1, axis=1)[:, len(ids) - self.k - 1]
                least = np.maximum(least, sure)
            query, other = np.nonzero(about + error >= least[:, None])
            query += start
            own = self.ids[query] == ids[other]
            query, other = query[~own], other[~own]
            if not len(query):
                continue
            cosine = np.concatenate([(self.vectors[q] * vectors[o]).sum(axis=1) / (self.lengths[q] * lengths[o])
                                     for q, o in zip(*(np.split(x, range(1 << 15, len(x), 1 << 15)) for x in (query, other)), strict=True)])
            self._keep(query, ids[other], cosine)

    def _keep(self, query: np.ndarray, ids: np.ndarray, cosine: np.ndarray) -> None:
        """Merge new neighbours with those of the same queries; ties go to the smaller id."""
        touched = np.unique(query)
        query = np.concatenate([query, np.repeat(touched, self.k)])
        ids = np.concatenate([ids, self.found[touched].ravel()])
        cosine = np.concatenate([cosine, self.scores[touched].ravel()])
        order = np.lexsort((ids, -cosine, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        first = rank < self.k
        at = (query[first], rank[first])
        self.found[at], self.scores[at] = ids[order][first], cosine[order][first]


def nearest(index: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k indexed vectors with the largest cosine to each query.

    index: as `build_index` returns it. queries: rows of such an index, of which repeated ones count once;
    a query is not its own neighbour. Vectors of different sizes are not compared. Returns query_id, rank (from 1), vec_id
    and score, the cosine in double precision of the whole vectors; ties go to the smaller vec_id,
    and a query with fewer than k others has them all.

    Tasks read their part of the index where it lies; what moves is a block of QUERY_BLOCK queries and,
    for each part and query, its k best."""
    spark = index.sparkSession
    queries = queries.select("vec_id", "size", "embedding").dropDuplicates(["vec_id"])
    blocks = -(-queries.count() // QUERY_BLOCK)
    result = "query_id bigint, vec_id bigint, score double"
    found = spark.createDataFrame([], result)
    for block in range(blocks):
        held = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        found = found.union(index.mapInArrow(_searcher(spark.sparkContext.broadcast(held), k), result))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _searcher(queries, k: int):
    """Search one part of the index for a block of queries."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = queries.value
        sizes = table["size"].to_numpy()
        best = {}
        for size in np.unique(sizes).tolist():
            some = table.filter(pa.array(sizes == size))
            best[size] = _Best(some["vec_id"].to_numpy(), _rows(some["embedding"].combine_chunks(), size), k)
        for batch in batches:
            sizes = batch.column(1).to_numpy()
            for size in set(np.unique(sizes).tolist()) & set(best):
                some = batch.filter(pa.array(sizes == size))
                for at in range(0, len(some), VECTORS_AT_ONCE):
                    part = some.slice(at, VECTORS_AT_ONCE)
                    bits = np.frombuffer(b"".join(part.column(3).to_pylist()), np.uint64).reshape(len(part), -1)
                    best[size].search(part.column(0).to_numpy(), _rows(part.column(2), size), bits, part.column(4).to_numpy())
        for b in best.values():
            query, rank = np.nonzero(b.scores > -np.inf)
            yield pa.RecordBatch.from_arrays(
                [pa.array(b.ids[query]), pa.array(b.found[query, rank]), pa.array(b.scores[query, rank])],
                ["query_id", "vec_id", "score"])

    return search
