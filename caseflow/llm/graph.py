"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.storage import written


class UnionFind:
    """Disjoint sets; the root of a set is its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        """The root of the set that holds x."""
        parent, root = self.parent, x
        while (up := parent.get(root, root)) != root:
            root = up
        while x != root:
            parent[x], x = root, parent.get(x, x)
        return root

    def join(self, a: int, b: int) -> None:
        """Merge the sets of a and b."""
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of one partition by stars with the same components."""
    sets = UnionFind()
    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            sets.join(a, b)
    nodes = list(sets.parent)
    for i in range(0, len(nodes), 100_000):
        part = nodes[i:i + 100_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int64()), pa.array([sets.find(x) for x in part], pa.int64())],
            ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link to another.

    `links` has two bigint columns. The component is the smallest node reachable.
    Union-find contracts the links inside each partition; then every node in turn
    hands its larger and its smaller neighbours to the smallest one it knows, until
    nothing changes. Each step is a grouped minimum and a join, so that a node with
    very many neighbours needs no task of its own."""
    a, b = links.columns
    stars = written(links.where(F.col(a) != F.col(b)).mapInArrow(_forest, "node bigint, root bigint"), "links")
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % (1 << 31))).first()
        if state == before or not state[0]:
            return stars.select("node", F.col("root").alias("component"))
        before = state
        both = stars.union(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = (both.join(least, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        moved = (larger.join(least, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("least").alias("root")),
                                           F.struct(F.col("root").alias("node"), F.col("least").alias("root"))))
                         .alias("link"))
                 .select("link.*").where("node != root").distinct())
        stars = written(moved, "links")
