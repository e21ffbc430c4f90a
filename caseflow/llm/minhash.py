"""Near-duplicate documents by SuperMinHash signatures.

Each text becomes its set of word shingles and a SuperMinHash signature. Every
shingle draws one random permutation of the signature's positions and offers
values that grow along it, so the values of a signature are anticorrelated and its
estimate varies less than that of independent hashes. Most texts are done after a
few steps: once every position holds a value below the next step's, no later offer
can win.

Bands of the signature put similar texts in common buckets. Texts of a bucket are
compared on their whole sets and joined by union-find.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.graph import connected_components
from caseflow.llm.storage import written
from caseflow.llm.words import mix, shingle_sets, text_chunks

#: 40 bands of 6 values: a pair at similarity 0.8 shares no band once in 200,000.
BANDS, BAND_ROWS = 40, 6

#: Rounds in which the members of a bucket meet one chosen member each.
PIVOT_ROUNDS = 3

#: After the first round, that many members of a bucket's largest component are chosen.
SLICES = 16

#: Shingles whose permutations are held at once.
ITEMS = 1 << 13


def super_minhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """Signatures of `size` values, one row for each set; an empty set's are all ones.

    A value has the step in its top 16 bits and a random fraction below."""
    out = np.full((len(sets), size), np.iinfo(np.uint64).max, np.uint64)
    ends = np.cumsum([0, *map(len, sets)])
    first = 0
    while first < len(sets):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + ITEMS, "right")) - 1)
        items, owner = np.concatenate(sets[first:last]), np.repeat(np.arange(last - first), np.diff(ends[first:last + 1]))
        for at in range(0, len(items), ITEMS):
            _offer(out[first:last], items[at:at + ITEMS], owner[at:at + ITEMS])
        first = last
    return out


def _offer(out: np.ndarray, items: np.ndarray, owner: np.ndarray) -> None:
    """Lower the signatures `out` to what the items offer. owner: the row of each item's set."""
    size, flat = out.shape[1], out.reshape(-1)
    order = None
    for step in range(size):
        if step:
            open_sets = out.max(axis=1) >= np.uint64(step << 48)
            stay = open_sets[owner]
            if not stay.any():
                break
            if step == 1:
                order = np.tile(np.arange(size, dtype=np.uint16), (int(stay.sum()), 1))
                rows, chosen = np.arange(len(order)), position[stay]
                order[rows, chosen], order[:, 0] = 0, chosen
                items, owner = items[stay], owner[stay]
            elif not stay.all():
                items, owner, rows = items[stay], owner[stay], rows[stay]
        draw = mix(items + np.uint64((step + 1) * 0xD1342543DE82EF95 % (1 << 64)))
        position = step + (((draw & np.uint64(0xFFFF)) * np.uint64(size - step)) >> np.uint64(16)).astype(np.int64)
        slot = position
        if step:
            slot = order[rows, position].astype(np.int64)
            order[rows, position] = order[rows, step]
            order[rows, step] = slot
        np.minimum.at(flat, owner * size + slot, np.uint64(step << 48) | (draw >> np.uint64(16)))


def _sketches(width: int):
    seeds = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("key_a", pa.int64()),
                        ("key_b", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            for first, data, offsets in text_chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                signature = super_minhash(sets, BANDS * BAND_ROWS)
                signature = signature.reshape(len(sets), BANDS, BAND_ROWS)
                bands = np.tile(seeds, (len(sets), 1))
                for i in range(BAND_ROWS):
                    bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, i])
                keys = [np.fromiter((s.sum(dtype=np.uint64) for s in (x if i == 0 else mix(x + np.uint64(i)) for x in sets)),
                                    np.uint64, len(sets)).view(np.int64) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(first, len(sets)), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, keys),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.reshape(-1).view(np.int64))],
                    schema=schema)

    return sketch


def _whole_sets(width: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            for first, data, offsets in text_chunks(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, len(sets)),
                     pa.ListArray.from_arrays(ends, np.concatenate(sets).view(np.int64))], ["node", "items"])

    return whole


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("items_b"))
    common = F.size(F.array_intersect("items_a", "items_b"))
    return (pairs.join(left, "a").join(right, "b")
            .withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("items_a") + F.size("items_b") - F.col("common")))
            .select("a", "b"))


def _similar_size(a: Column | str, b: Column | str, percent: int) -> Column:
    """Whether sets of these sizes can be similar enough at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _pairs_by_differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect whatever similar enough sets of a group leave unconnected.

    members: group, node, n (size of its set) and component. Each set is taken as its
    difference from the group's centre, the shingles that most of a few members hold.
    Two sets differ in the symmetric difference of these differences, so their sizes tell how
    many elements two differences must share. If none, the text nearest the centre links
    both. Otherwise the first elements of both, rare ones first, have one in common."""
    drawn = (members.where(F.col("component") == F.col("group"))
             .groupBy("group", F.pmod(F.xxhash64("node"), F.lit(SLICES))).agg(F.min("node").alias("node")).select("group", "node"))
    held = drawn.join(sets, "node").select("group", F.explode("items").alias("item")).groupBy("group", "item").agg(F.count("*").alias("holders"))
    centres = (held.join(drawn.groupBy("group").agg(F.count("*").alias("drawn")), "group")
               .where(2 * F.col("holders") > F.col("drawn")).groupBy("group").agg(F.collect_list("item").alias("centre")))
    centre = F.coalesce("centre", F.array().cast("array<bigint>"))
    extra, missing = F.array_except("items", centre), F.array_except(centre, "items")
    # Sets of sizes n and m are similar enough if apart * (their difference) <= near * (n + m).
    apart, near = 100 + percent, 100 - percent
    differences = written(
        members.join(centres, "group", "left").join(sets, "node")
        .select("group", "node", "n", "component", F.concat(extra, missing).alias("rest"))
        .withColumn("gap", apart * F.size("rest") - near * F.col("n")), "differences")
    nearest = differences.groupBy("group").agg(F.min(F.struct("gap", "node", "component")).alias("nearest"))
    placed = (differences.join(nearest, "group").withColumn("other", F.col("component") != F.col("nearest.component"))
              .withColumn("far", F.col("other") & (F.col("gap") + F.col("nearest.gap") > 0)))
    linked = placed.where(F.col("other") & ~F.col("far")).select(F.col("node").alias("a"), F.col("nearest.node").alias("b"))

    # Only groups with far texts go on. An element's place is by how many texts of the group have it.
    least_far = placed.where("far").groupBy("group").agg(F.min("gap").alias("least_far"))
    columns = ["group", "node", "n", "component", "gap", "far", "least"]
    elements = (placed.join(least_far, "group")
                .withColumn("least", F.when(F.col("far"), F.col("nearest.gap")).otherwise(F.col("least_far")))
                .select(*columns, F.explode("rest").alias("element")))
    holders = elements.groupBy("group", "element").agg(F.count("*").alias("holders"))
    ordered = written(
        elements.join(holders, ["group", "element"]).groupBy(*columns)
        .agg(F.array_sort(F.collect_list(F.struct("holders", "element"))).alias("rest"))
        .withColumn("rest", F.col("rest.element")), "ordered")

    def first_elements(side: DataFrame, suffix: str) -> DataFrame:
        shared = F.greatest(F.lit(1), F.ceil((F.col("gap") + F.col("least")) / (2 * apart)))
        length = F.greatest(F.lit(0), F.size("rest") - shared + 1).cast("int")
        return side.select("group", F.posexplode(F.slice("rest", F.lit(1), length)).alias(f"at{suffix}", "element"), F.size("rest").alias(f"rest{suffix}"),
                           *(F.col(c).alias(c + suffix) for c in ("node", "n", "component", "gap", "far")))

    # From the first element in common on, both must have as many left as they have to share.
    left = F.least(F.col("rest") - F.col("at"), F.col("rest_b") - F.col("at_b"))

    found = (first_elements(ordered.where("far"), "").join(first_elements(ordered, "_b"), ["group", "element"])
             .where((F.col("component") != F.col("component_b")) & _similar_size("n", "n_b", percent)
                    & (~F.col("far_b") | (F.col("node") < F.col("node_b")))
                    & (2 * apart * left >= F.col("gap") + F.col("gap_b"))
                    & (apart * F.abs(F.col("rest") - F.col("rest_b")) <= near * (F.col("n") + F.col("n_b")))))
    return linked.union(found.select(F.least("node", "node_b"), F.greatest("node", "node_b"))).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicate documents.

    docs: doc_id and text, other columns are ignored. Two documents are linked when
    their sets of `width`-word shingles (A-Z lower-cased; all words of a shorter text
    as one) have a Jaccard similarity of `percent` or more. Returns for every row doc_id,
    n_shingles, component_id (the smallest doc_id reachable by links, itself included)
    and kept (doc_id = component_id). Texts that are null, empty or without words have no
    shingles and no links. A row without doc_id can't be named by a link: its component_id
    is null and it is kept. Rows that repeat a doc_id count as one document.

    Equal sets are collapsed first. In three rounds, the members of a bucket are compared
    with a few randomly chosen members, and buckets whose members are all connected are
    done. What is then still apart in a bucket is compared where the few shingles in which
    texts differ from the rest of the bucket allow them to be similar enough."""
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    sketches = written(docs.mapInArrow(
        _sketches(width), "doc_id bigint, n_shingles bigint, key_a bigint, key_b bigint, bands array<bigint>"),
        "sketches")
    classes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "key_a", "key_b")
               .agg(F.first("bands").alias("bands"), F.min("doc_id").alias("node")))
    classes = written(classes, "classes")
    banded = classes.select(F.explode("bands").alias("bucket"), "node", F.col("n_shingles").alias("n"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket")
    members = written(banded.join(shared, "bucket"), "buckets")

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = written(docs.join(wanted, "doc_id").mapInArrow(_whole_sets(width), "node bigint, items array<bigint>"), "sets")

    groups = None
    for turn in range(PIVOT_ROUNDS + 1):
        placed = members.withColumn("component", F.col("node")) if groups is None else (
            members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
        sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("members"))
        main = (sizes.groupBy("bucket").agg(F.max_by("component", F.struct("members", "component")).alias("main"),
                                            F.sum("members").alias("members"), F.count("*").alias("parts")).where("parts > 1"))
        if turn < PIVOT_ROUNDS:
            slices = SLICES if turn else 1
            pivots = placed.groupBy("bucket", F.pmod(F.xxhash64("node"), F.lit(slices)).alias("slice")).agg(F.min(F.struct(
                F.xxhash64("node", F.lit(turn)).alias("draw"), F.col("node").alias("b"),
                F.col("n").alias("n_b"), F.col("component").alias("component_b"))).alias("pivot"))
            if turn:
                pivots = pivots.join(main.where(F.col("members") > SLICES), "bucket").where(F.col("pivot.component_b") == F.col("main")).select("bucket", "slice", "pivot")
            pairs = (placed.join(pivots, "bucket")
                     .where((F.col("component") != F.col("pivot.component_b")) & _similar_size("n", "pivot.n_b", percent))
                     .groupBy(F.col("node").alias("a"), "slice").agg(F.min("pivot").alias("pivot"))
                     .select("a", "pivot.b").distinct())
        else:
            left = placed.join(main.select("bucket", F.col("main").alias("group")), "bucket")
            pairs = _pairs_by_differences(left.select("group", "node", "n", "component").distinct(), sets, percent)
        found = written(_confirmed(pairs, sets, percent), "links")
        groups = connected_components(found if groups is None else groups.union(found))
    same = (sketches.join(classes.drop("bands"), ["n_shingles", "key_a", "key_b"])
            .where("doc_id != node").select("doc_id", "node"))
    groups = connected_components(groups.union(same))
    return (sketches.select("doc_id", "n_shingles")
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
