"""Near-duplicate vectors by product quantisation.

Vectors are filed in inverted lists, one for each coarse centroid, and each stores a short
code for its residual: the nearest codeword in every subspace. Distances to codes come from
lookup tables. Both steps prune by exact bounds, so that they lose no pair: a list is skipped
only if its cell lies further away than two similar vectors can, and a code only if the
distance exceeds that by more than the code's own error. What remains is checked by its cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.graph import UnionFind, connected_components
from caseflow.llm.storage import written

#: Vectors that the index is fitted on, lists at most, and vectors to a list, about.
SAMPLE, MAX_LISTS, LIST_SIZE = 20_000, 1024, 1000

#: Subspaces, and codewords in each.
SUBSPACES, CODEWORDS = 8, 256

#: Vectors with one label are compared in parts of about this many bytes, as doubles.
PART_BYTES = 32 << 20

#: Vectors compared at once inside a part.
BLOCK = 1024

_SLACK = 1e-6


def _nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(squared distances to all centres, number of the nearest one)."""
    square = (points ** 2).sum(axis=1)[:, None] - 2 * points @ centres.T + (centres ** 2).sum(axis=1)
    np.maximum(square, 0, out=square)
    return square, square.argmin(axis=1)


def _k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids, started from evenly spaced points. An empty cell keeps its centroid."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)].copy()
    for _ in range(rounds):
        _, own = _nearest(points, centres)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


@dataclass
class QuantisedIndex:
    """Coarse centroids and the codewords of each subspace of the residuals."""

    centres: np.ndarray
    codewords: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, lists: int) -> QuantisedIndex:
        """Fit to unit vectors whose length is a multiple of SUBSPACES."""
        centres = _k_means(points, lists)
        residuals = points - centres[_nearest(points, centres)[1]]
        parts = np.split(residuals, SUBSPACES, axis=1)
        words = [_k_means(p, CODEWORDS) for p in parts]
        return cls(centres, np.stack(words))

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(list, codes, distance between a vector and its code)."""
        own = _nearest(points, self.centres)[1]
        residuals = points - self.centres[own]
        codes = np.stack([_nearest(p, w)[1] for p, w in zip(np.split(residuals, SUBSPACES, axis=1), self.codewords, strict=True)], axis=1)
        decoded = np.concatenate([w[c] for w, c in zip(self.codewords, codes.T, strict=True)], axis=1)
        return own, codes.astype(np.uint8), np.sqrt(((residuals - decoded) ** 2).sum(axis=1))

    def probes(self, points: np.ndarray, own: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a vector within `reach`, for every point. A vector belongs to the
        nearest centroid, so it is at least as far away as the plane between the two centroids."""
        square, _ = _nearest(points, self.centres)
        apart = np.sqrt(_nearest(self.centres[own], self.centres)[0])
        to_plane = square - square[np.arange(len(points)), own][:, None]
        return to_plane <= 2 * apart * (reach + _SLACK) + _SLACK

    def lookup(self, points: np.ndarray) -> np.ndarray:
        """Inner products of the codewords, one row each, with the points."""
        parts = np.split(points, SUBSPACES, axis=1)
        return np.concatenate([w @ p.T for w, p in zip(self.codewords, parts, strict=True)]).astype(np.float32)

    def lengths(self, own: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """What the distance to a code owes to the code alone: |w|^2 + 2 cw, for its centroid c and codewords w."""
        total = np.zeros(len(codes))
        for words, centres, code in zip(self.codewords, np.split(self.centres, SUBSPACES, axis=1), codes.T, strict=True):
            total += ((words ** 2).sum(axis=1) + 2 * centres @ words.T)[own, code]
        return total


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of one length as unit vectors, filled up with zeros to `width`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    points = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    # By a power of two, which is exact: squares of very large or small numbers stay in range.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    points /= np.sqrt((points ** 2).sum(axis=1, keepdims=True))
    return np.pad(points, ((0, 0), (0, width - points.shape[1])))


class _Links:
    """Links among numbered vectors: how many each has, and the smallest number in its group."""

    def __init__(self, copies: np.ndarray) -> None:
        self.copies, self.counts, self.roots = copies, np.zeros(len(copies), np.int64), np.arange(len(copies))

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        np.add.at(self.counts, a, self.copies[b])
        np.add.at(self.counts, b, self.copies[a])
        ends = np.stack([self.roots[a], self.roots[b]], axis=1)
        ends = np.unique(ends[ends[:, 0] != ends[:, 1]], axis=0)
        if len(ends):
            groups = UnionFind()
            for x, y in ends.tolist():
                groups.join(x, y)
            renamed = np.arange(len(self.roots))
            moved = np.unique(ends)
            renamed[moved] = [groups.find(x) for x in moved.tolist()]
            self.roots = renamed[self.roots]


def _compare(index: QuantisedIndex, least: float, width: int):
    """Links inside one part of a label, or between two parts."""
    reach = float(np.sqrt(2 - 2 * least))

    def compare(block: pa.Table) -> pa.Table:
        unit = _matrix(block["embedding"], width)
        encoded = [index.encode(unit[at:at + BLOCK]) for at in range(0, len(unit), BLOCK)]
        own, codes, error = (np.concatenate(x) for x in zip(*encoded, strict=True))
        # By list, so that vectors looked at together open the same lists.
        order = np.lexsort((block["node"].to_numpy(), own))
        unit, own, codes, error = unit[order], own[order], codes[order], error[order]
        nodes, copies, part = (block[c].to_numpy()[order] for c in ("node", "copies", "part"))
        first, second = block["first"][0].as_py(), block["second"][0].as_py()
        alone = first == second
        queries, entries = np.flatnonzero(part == first), np.flatnonzero(part == second)
        rows, lengths = codes + np.arange(SUBSPACES) * len(index.codewords[0]), index.lengths(own, codes)
        links = _Links(copies)
        for at in range(0, len(queries), BLOCK):
            some = queries[at:at + BLOCK]
            table = index.lookup(unit[some])
            square = _nearest(unit[some], index.centres)[0].T.astype(np.float32)
            is_open = index.probes(unit[some], own[some], reach).T
            # Inside a part, a pair is looked at from its earlier vector alone.
            rest = entries[at:] if alone else entries
            rest = rest[is_open.any(axis=1)[own[rest]]]
            for start in range(0, len(rest), BLOCK):
                others = rest[start:start + BLOCK]
                inner = table[rows[others, 0]]
                for s in range(1, SUBSPACES):
                    inner += table[rows[others, s]]
                far = square[own[others]] + lengths[others, None].astype(np.float32) - 2 * inner
                near = (far <= ((reach + error[others] + 1e-3) ** 2)[:, None]) & is_open[own[others]]
                if alone:
                    near &= others[:, None] > some
                j, i = np.nonzero(near)
                for k in range(0, len(i), 1 << 15):
                    a, b = some[i[k:k + (1 << 15)]], others[j[k:k + (1 << 15)]]
                    linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= least
                    links.add(a[linked], b[linked])
        found = np.flatnonzero(links.counts)
        return pa.table({"node": pa.array(nodes[found], pa.int64()), "links": pa.array(links.counts[found], pa.int64()),
                         "root": pa.array(nodes[links.roots[found]], pa.int64())})

    return compare


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Groups of vectors with a cosine of `least` or more.

    vectors: vec_id, embedding and label, other columns are ignored. Only vectors with equal
    labels and equal lengths are compared. A vector that is null, all zeros, or holds a null or
    non-finite number links with nothing, nor does one without a label or vec_id. Returns for every
    row vec_id, n_links (other vectors linked directly, copies included), component_id (the
    smallest vec_id reachable by links, itself included) and kept (vec_id = component_id).

    Equal vectors are collapsed to one first. The index is fitted on SAMPLE vectors at most and holds all.
    The vectors of a label go to one task together, or, beyond PART_BYTES, in parts that meet in pairs: a vector
    is sent once for each part of its label, however many lists it has to be looked up in."""
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    # Single precision is kept as it is, which takes half the room; cosines are computed in double precision.
    given = vectors.schema["embedding"].dataType.simpleString()
    rows = vectors.select(F.col("vec_id").cast("bigint"), "label",
                          F.col("embedding").cast(given if given == "array<float>" else "array<double>"))
    keys = [F.when(usable, F.xxhash64(F.lit(i), "label", "embedding")).alias(f"key_{i}") for i in (0, 1)]
    rows = rows.select("*", *keys)
    classes = (rows.where("key_0 is not null").groupBy("key_0", "key_1")
               .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"),
                    F.first("embedding").alias("embedding")))
    classes = written(classes.withColumn("size", F.size("embedding"))
                      .withColumn("space", F.xxhash64("label", "size")).drop("label"), "vectors")
    total, longest = classes.agg(F.count("*"), F.max("size")).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    width = -(-longest // SUBSPACES) * SUBSPACES
    padded = F.concat("embedding", F.array_repeat(F.lit(0.0), F.lit(width) - F.col("size")))
    sample = classes.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select(padded.alias("embedding")).toArrow()
    index = QuantisedIndex.fit(_matrix(sample["embedding"], width), min(MAX_LISTS, -(-total // LIST_SIZE)))

    most = max(BLOCK, PART_BYTES // (8 * width))
    large = classes.groupBy("space").agg(F.ceil(F.count("*") / most).alias("parts")).where("parts > 1")
    dealt = (classes.join(F.broadcast(large), "space", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("node"), "parts"))
             .withColumn("other", F.explode(F.expr("sequence(0L, parts - 1)")))
             .select("space", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                     "part", "node", "copies", "embedding"))
    found = written(dealt.groupBy("space", "first", "second")
                    .applyInArrow(_compare(index, least, width), "node bigint, links bigint, root bigint"), "found")
    groups = connected_components(found.select("node", "root"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (classes.select("key_0", "key_1", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
             .select("key_0", "key_1", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.select("vec_id", "key_0", "key_1").join(named, ["key_0", "key_1"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
