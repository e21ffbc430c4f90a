"""Secret scans: known forms of credentials, and strings that look random.

Two character Markov models are learned from labelled samples, one of random strings and one
of ordinary identifiers. A part of a long token is reported when the first explains it much better
than the second, whatever name stands before or after it. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms: the pattern, the group that holds the secret, and its least length.
KNOWN_FORMS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}

#: A quick test for texts that hold a known form long enough.
_LONG_ENOUGH = {
    "assign": KNOWN_FORMS["assign"][0].removesuffix("+)") + "{12,})",
    "access": r"AKIA[A-Z0-9]{14}",
    "hex": r"[0-9a-f]{16}",
}

#: Tokens that the models judge, and the characters that they know.
TOKEN = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"

#: A part of a token is reported if the logarithm of the likelihood ratio is at least this.
MIN_LOG_RATIO = 12.0

#: Documents that the samples are drawn from, at most.
SAMPLE_DOCS = 250

_SPAN = "struct<start:int,end:int,place:int,kind:string>"


def labelled_samples(docs: DataFrame, limit: int = SAMPLE_DOCS) -> DataFrame:
    """(value, random): samples of both classes, from the `limit` documents whose ids hash lowest.

    Ordinary identifiers are words of the texts, alone and joined in the usual styles. Random
    strings are digests of the ids in base 64 and in hexadecimal."""
    docs = (docs.select("doc_id", F.col("text").cast("string")).where("doc_id is not null and text is not null")
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    words = F.regexp_extract_all("text", F.lit(r"[A-Za-z]{3,}"), F.lit(0))
    pairs = F.arrays_zip(F.col("words").alias("a"), F.expr("slice(words, 2, size(words))").alias("b"))
    styles = F.transform(F.filter("pairs", lambda p: p["b"].isNotNull()), lambda p: F.array(
        F.lower(p["a"]), F.upper(p["a"]), F.concat(F.lower(p["a"]), F.lit("_"), F.lower(p["b"])),
        F.concat(F.upper(p["a"]), F.lit("_"), F.upper(p["b"])), F.concat(F.lower(p["a"]), F.initcap(p["b"])),
        F.concat(p["a"], F.lit("-"), p["b"], F.lit("-2024"))))
    ordinary = (docs.select(words.alias("words")).where("size(words) > 1").select(pairs.alias("pairs"))
                .select(F.explode(F.flatten(styles)).alias("value"), F.lit(False).alias("random")))
    digest = F.sha2(F.concat_ws(":", "doc_id", "part"), 256)
    random = (docs.select("doc_id", F.explode(F.sequence(F.lit(1), F.lit(20))).alias("part"))
              .select(F.explode(F.array(F.regexp_replace(F.base64(F.unhex(digest)), "=", ""), digest, F.upper(digest))).alias("value"),
                      F.lit(True).alias("random")))
    return ordinary.union(random)


def _pair(value: Column, i: Column) -> Column:
    """The number of the characters i and i + 1 of a token among all pairs, from 1."""
    a, b = (F.instr(F.lit(ALPHABET), F.substring(value, i + k, F.lit(1))) for k in (0, 1))
    return a * (len(ALPHABET) + 1) + b + 1


def learn_models(samples: DataFrame) -> list[float]:
    """The log ratio of the two models for each pair of characters.

    A model gives the next character's probability after the last one, with one half added to every
    count. The counts of all pairs are gathered here; their number is that of the alphabet squared."""
    size = len(ALPHABET) + 1
    pairs = (samples.where("length(value) > 1")
             .withColumn("i", F.explode(F.expr("sequence(1, length(value) - 1)")))
             .select("random", _pair(F.col("value"), F.col("i")).alias("pair")))
    counts = {True: [0.5] * (size * size), False: [0.5] * (size * size)}
    for random, pair, n in pairs.groupBy("random", "pair").count().collect():
        counts[random][pair - 1] += n
    def log_share(table: list[float]) -> list[float]:
        return [math.log(n / sum(table[k - k % size:k - k % size + size])) for k, n in enumerate(table)]
    return [round(a - b, 3) for a, b in zip(log_share(counts[True]), log_share(counts[False]), strict=True)]


def _log_ratios(value: Column, model: list[float]) -> Column:
    """How much better the model of random strings explains each pair of a token's characters, as logarithms.

    An equals sign is no part of a value but its padding, so that no part of a token reaches across one."""
    table = F.split(F.lit(" ".join(map(str, model))), " ").cast("array<double>")
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda i: F.when(
        F.substring(value, i, F.lit(2)).contains("="), F.lit(-math.inf)).otherwise(F.element_at(table, _pair(value, i))))


def random_parts(value: Column, model: list[float], min_log_ratio: float) -> Column:
    """The parts (first, last) of a token that reach `min_log_ratio`, in characters from 0, last exclusive.

    A part begins and ends at a separator or an end of the token. It is the best one until the log
    ratio has fallen by `min_log_ratio`; the next begins after that. Padding belongs to its part."""
    pairs = F.transform(_log_ratios(value, model), lambda ratio, i: F.struct(
        i.alias("at"), ratio.alias("ratio"), F.substring(value, i + 1, F.lit(2)).alias("chars")))

    def state(total: Column, first: Column, best: Column, last: Column, found: Column) -> Column:
        return F.struct(total.alias("total"), first.alias("first"), best.alias("best"), last.alias("last"), found.alias("found"))

    def closed(s: Column) -> Column:
        part = F.struct(s["first"].alias("first"), s["last"].alias("last"))
        return F.when(s["best"] >= min_log_ratio, F.concat(s["found"], F.array(part))).otherwise(s["found"])

    def step(s: Column, pair: Column) -> Column:
        total = s["total"] + pair["ratio"]
        anew = F.when(s["best"] >= min_log_ratio, s["best"] - total >= min_log_ratio).otherwise(total <= 0)
        begins, ends = pair["chars"].rlike("^[+/_=-][^+/_=-]"), pair["chars"].rlike("^[^+/_=-][+/_=-]")
        better = ends & (s["total"] > s["best"])
        return F.when(begins & anew, state(F.lit(0.0), pair["at"] + 1, F.lit(0.0), F.lit(0), closed(s))).otherwise(state(
            total, s["first"], F.when(better, s["total"]).otherwise(s["best"]),
            F.when(better, pair["at"] + 1).otherwise(s["last"]), s["found"]))

    def finish(s: Column) -> Column:
        better = s["total"] > s["best"]
        last = F.struct(s["first"].alias("first"), F.when(better, F.length(value)).otherwise(s["last"]).alias("last"))
        return F.when(F.greatest(s["total"], s["best"]) >= min_log_ratio, F.concat(s["found"], F.array(last))).otherwise(s["found"])

    def padded(part: Column) -> Column:
        padding = F.regexp_extract(F.substring(value, part["last"] + 1, F.length(value)), "^=+$", 0)
        return F.struct(part["first"].alias("first"), (part["last"] + F.length(padding)).alias("last"))

    none = F.array().cast("array<struct<first:int,last:int>>")
    return F.transform(F.aggregate(pairs, state(F.lit(0.0), F.lit(0), F.lit(0.0), F.lit(0), none), step, finish), padded)


def _spans(text: Column, pattern: str, group: int, kind: str, place: int, keep) -> Column:
    """Spans of the pattern's matches whose group passes `keep`. The text between the matches
    and the matches themselves give the positions."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        first = state["at"] + F.length(part["gap"])
        last = first + F.coalesce(F.length(part["whole"]), F.lit(0))
        span = F.struct(first.alias("start"), last.alias("end"), F.lit(place).alias("place"), F.lit(kind).alias("kind"))
        found = F.when(part["whole"].isNotNull() & keep(part["value"]), F.concat(state["found"], F.array(span)))
        return F.struct(last.alias("at"), found.otherwise(state["found"]).alias("found"))

    return F.aggregate(parts, start, step, lambda state: state["found"])


def find_secrets(docs: DataFrame, model: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> DataFrame:
    """(doc_id, known, random): arrays of spans (start, end, place, kind), in code points, end exclusive.

    known: matches of KNOWN_FORMS, by start and then in the order listed. random: parts of tokens that
    look random and don't overlap a known one. A null text counts as empty; both arrays are then empty."""
    none = F.array().cast(f"array<{_SPAN}>")
    text = F.col("text")
    docs = docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    known = [F.when(text.rlike(_LONG_ENOUGH[kind]), _spans(text, pattern, group, kind, i, lambda v, n=least: F.length(v) >= n))
             .otherwise(none) for i, (kind, (pattern, group, least)) in enumerate(KNOWN_FORMS.items())]
    def looks_random(value: Column) -> Column:
        return F.size(random_parts(value, model, min_log_ratio)) > 0

    def parts(token: Column) -> Column:
        value = F.substring(text, token["start"] + 1, token["end"] - token["start"])
        return F.transform(random_parts(value, model, min_log_ratio), lambda part: F.struct(
            (token["start"] + part["first"]).alias("start"), (token["start"] + part["last"]).alias("end"),
            token["place"].alias("place"), token["kind"].alias("kind")))

    any_random = F.exists(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), looks_random)
    tokens = _spans(text, TOKEN, 0, "random", len(KNOWN_FORMS), looks_random)
    random = F.when(any_random, F.flatten(F.transform(tokens, parts))).otherwise(none)
    found = docs.select("doc_id", F.array_sort(F.concat(*known)).alias("known"), random.alias("random"))
    def free(span: Column) -> Column:
        return ~F.exists("known", lambda k: (k["start"] < span["end"]) & (span["start"] < k["end"]))
    return found.select("doc_id", "known", F.filter("random", free).alias("random"))
