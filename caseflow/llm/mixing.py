"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source gets a target in words. The mix is dealt out in blocks of equal size: the
next block always goes to the source with the highest quotient of its target and an odd
number 1, 3, 5, ... for the blocks it has. A source's blocks are apportioned to its
shards in the same way, and each shard fills its quota from its documents in a seeded
order. Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.storage import written
from caseflow.llm.words import WORD

#: Words in a block, and documents in a shard, about.
BLOCK_WORDS, SHARD_DOCS = 16, 2000

#: No source or document is taken more often than this.
MAX_REPEATS = 3


def word_count(text: Column | str) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def apportion(rows: DataFrame, group: list[str], key: str, share: str, blocks: str) -> DataFrame:
    """Sainte-Laguë: (group, key, quota), with the `blocks` of each group dealt to its rows.

    The result equals rounding every share by one common divisor. That divisor leaves
    only a few blocks of each row open, three on average; these alone are ranked by their
    quotients. Ties go to the smaller key."""
    whole = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    fair = F.col(blocks) * F.col(share) / F.col("_total")
    slack = F.col("_rows") / (2 * F.col(blocks))
    open_blocks = (
        rows.withColumn("_total", F.sum(share).over(whole)).withColumn("_rows", F.count("*").over(whole))
        .where(f"`{share}` > 0 and `{blocks}` > 0")
        .withColumn("_low", F.greatest(F.lit(0), F.floor(fair * (1 - slack) - 0.5)).cast("bigint"))
        .withColumn("_high", (F.floor(fair * (1 + slack) + 0.5) + 2).cast("bigint"))
        .withColumn("_open", F.col(blocks) - F.sum("_low").over(whole))
        .withColumn("_block", F.explode(F.sequence(F.col("_low") + 1, F.col("_high")))))
    order = whole.orderBy(F.desc(F.col(share) / (2 * F.col("_block") - 1)), key)
    won = F.row_number().over(order) <= F.col("_open")
    return (open_blocks.withColumn("_won", won.cast("bigint"))
            .groupBy(*group, key).agg((F.first("_low") + F.sum("_won")).alias("quota")))


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds `target` to (size, weight, ...): the sum of all sizes shared out by weight.

    No target exceeds `max_repeats` times its source's size; what is over goes to the
    others by weight until none is above. Sources that reach their limit first are those
    with the least size for their weight, so running sums in that order give the level."""
    weight = F.col("weight").cast("double")
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("size") / weight, "source_key")
    before, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    limit = max_repeats * F.col("size")
    left = F.sum("size").over(all_rows) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    level = left / (F.sum(weight).over(all_rows) - F.coalesce(F.sum(weight).over(before), F.lit(0.0)))
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(all_rows))
            .withColumn("target", F.least(limit.cast("double"), weight * F.col("_level"))).drop("_level"))


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1)) -> DataFrame:
    """Adds `weight`: the given weights in turn, to the sources in code point order, null last."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("source_key")) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def _whole_quotas(sizes: DataFrame, filled: DataFrame) -> DataFrame:
    """The quotas of the shards, moved to the start or the end of the document in which each ends.

    Of a source's documents that are cut, in order of size, one is taken whenever the shares due of
    them add up to another one. What a shard gets too much or too little is so carried to the next,
    and the source stays within the size of its largest such document."""
    order = Window.partitionBy("source_key", "shard").orderBy("_draw", "size")
    passed = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    cut = (sizes.join(filled, ["source_key", "shard"]).withColumn("_part", F.expr("quota % shard_size") - passed)
           .where("_part > 0 and _part < size"))
    line = Window.partitionBy("source_key").orderBy("size", "shard")
    due = F.sum(F.col("_part") / F.col("size")).over(line.rowsBetween(Window.unboundedPreceding, 0))
    cut = cut.withColumn("_due", F.floor(due + 0.5))
    taken = F.col("_due") > F.lag("_due", 1, 0).over(line)
    moved = cut.select("source_key", "shard", (F.when(taken, F.col("size")).otherwise(0) - F.col("_part")).alias("_moved"))
    return (filled.join(moved, ["source_key", "shard"], "left")
            .withColumn("quota", F.col("quota") + F.coalesce("_moved", F.lit(0))).drop("_moved"))


def mix_sources(docs: DataFrame, size: Column, weigh=cyclic_weights, seed: int = 7,
                block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS, whole: bool = False) -> DataFrame:
    """Adds size, source_size, target and taken to every document.

    docs: doc_id, source and any other columns; columns with the four names are replaced.
    size: words of a document. weigh: adds `weight` (above 0) to the table of sources. taken is
    the number of words that the mix takes from the document, repeats counted: a whole multiple
    of its size, but for one document in each shard at which the quota ends; with `whole`, that one is
    taken as a whole or not at all. Words are dealt in blocks of `block_words`, or a thousandth of a smaller corpus. Null is a source of its own. Documents without words give none. The same rows give the same mix."""
    names = ["size", "source_size", "target", "taken"]
    key = F.concat(F.when(F.col("source").isNull(), "1").otherwise("0"), F.coalesce(F.col("source").cast("string"), F.lit("")))
    # The caller's columns stay in a struct of their own, where no name can clash.
    sized = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("doc_id"), key.alias("source_key"), size.alias("size"))
    sized = sized.withColumn("_draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    narrow = written(sized.select("source_key", "size", "_draw"), "sizes")

    sources = narrow.groupBy("source_key").agg(F.sum("size").alias("size"), F.ceil(F.count("*") / SHARD_DOCS).alias("shards"))
    sources = written(source_targets(weigh(sources), max_repeats), "sources")
    total = sources.agg(F.sum("size")).first()[0] or 0
    block_words = max(1, min(block_words, total // 1000))
    quotas = apportion(sources.withColumn("blocks", F.lit(round(total / block_words)).cast("bigint")), [], "source_key", "target", "blocks")
    shard = F.pmod("_draw", "shards").alias("shard")
    shards = (narrow.join(sources.select("source_key", "shards"), "source_key")
              .groupBy("source_key", shard).agg(F.sum("size").alias("shard_size"))
              .join(quotas, "source_key"))
    filled = apportion(shards, ["source_key"], "shard", "shard_size", "quota")
    quota = F.least(F.col("quota") * block_words, max_repeats * F.col("shard_size"))
    filled = (shards.drop("quota").join(filled, ["source_key", "shard"])
              .select("source_key", "shard", "shard_size", quota.alias("quota")))
    if whole:
        sizes = narrow.join(sources.select("source_key", "shards"), "source_key").select("source_key", shard, "_draw", "size")
        filled = _whole_quotas(sizes, filled)

    order = Window.partitionBy("source_key", "shard").orderBy("_draw", "size", "doc_id")
    passed = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rest = F.least(F.greatest(F.expr("quota % shard_size") - passed, F.lit(0)), F.col("size"))
    totals = sources.select("source_key", "shards", F.col("size").alias("source_size"), "target")
    return (sized.join(totals, "source_key").withColumn("shard", F.pmod("_draw", "shards"))
            .join(filled, ["source_key", "shard"], "left")
            .withColumn("taken", F.when(F.col("shard_size") > 0, F.expr("quota div shard_size") * F.col("size") + rest)
                        .otherwise(0).cast("bigint"))
            .select(*(F.col("_row").getField(c).alias(c) for c in docs.columns if c not in names), *names))


def first_words(text: Column | str, count: Column) -> Column:
    """The text up to the end of its word number `count`."""
    pieces = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", count.cast("int") + 1)
    return F.array_join(F.slice(pieces, 1, count.cast("int")), "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of `docs`.

    Where a quota ends within a document, the last copy has its first words only, unless `whole` is set."""
    mixed = mix_sources(docs.select("doc_id", "source", "text", F.struct("*").alias("document")), word_count("text"), **options)
    copies = (mixed.where("taken > 0").withColumn("copy", F.explode(F.expr("sequence(0, (taken - 1) div size)")))
              .withColumn("left", F.expr("taken - copy * size")))
    text = F.when(F.col("left") < F.col("size"), first_words("text", F.col("left"))).otherwise(F.col("text"))
    return copies.select(*(text.alias(c) if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns))
