"""Language identification by rank-order profiles of letter n-grams.

A language's profile is its most frequent n-grams in order. A document's own most
frequent n-grams are compared with each profile by how far out of place each one is;
the language with the least total distance wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.storage import small_batches

#: N-grams in a profile, and the distance of an n-gram that a profile lacks.
PROFILE_SIZE = 300

#: Characters whose n-grams are counted at once, about.
PORTION = 125_000

#: Rows whose texts are Python strings at the same time.
ROWS = 500

#: The prediction for a text without letters.
UNDETERMINED = "und"

_SPACE = np.uint64(32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's own value if it is a letter, else that of a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[np.fromiter((not chr(i).isalpha() for i in range(len(table))), bool, len(table))] = _SPACE
    return table


def ngrams(text: str) -> np.ndarray:
    """The 1-, 2- and 3-grams of the lower-cased words of a text, each packed into
    an integer of 21 bits a character. Words are runs of letters; a space marks
    their ends. Empty if the text has no letter."""
    points = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = _letters()[points].astype(np.uint64)
    space = points == _SPACE
    keep = ~space
    keep[1:] |= ~space[:-1]
    keep[0] = True
    points = points[keep]
    if len(points) < 2:
        return np.zeros(0, np.uint64)
    pairs = (points[:-1] << np.uint64(21)) | points[1:]
    triples = (pairs[:-1] << np.uint64(21)) | points[2:]
    return np.concatenate([points[points != _SPACE], pairs, triples[points[1:-1] != _SPACE]])


def _portions(texts: Iterable[str], size: int = PORTION) -> Iterator[list[str]]:
    """The texts in lists of about `size` characters."""
    held, length = [], 0
    for text in texts:
        held.append(text)
        length += len(text)
        if length >= size:
            yield held
            held, length = [], 0
    if held:
        yield held


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts of each language in each batch of (lang, text)."""
    for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
        for lang, texts in batch.to_pandas().groupby("lang")["text"]:
            for portion in _portions(texts):
                grams, counts = np.unique(np.concatenate([ngrams(x) for x in portion]), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts, pa.int64())],
                    ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """Profiles as (lang, gram, place), `size` rows at most for a language.

    labelled: text and lang; rows without either are ignored. Ties go to the smaller
    n-gram."""
    counts = (labelled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
              .where("lang is not null and text is not null")
              .mapInArrow(_count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < size)
            .select("lang", "gram", "place"))


class RankProfiles:
    """Profiles of all languages, ready to be compared with a text."""

    def __init__(self, rows: list[tuple[str, int, int]], size: int = PROFILE_SIZE) -> None:
        self.size = size
        self.langs = sorted({lang for lang, _, _ in rows})
        self.grams = np.unique(np.array([gram for _, gram, _ in rows], np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.langs)), -1, np.int64)
        column = {lang: i for i, lang in enumerate(self.langs)}
        for lang, gram, place in rows:
            self.places[np.searchsorted(self.grams, gram), column[lang]] = place

    def closest(self, text: str | None) -> tuple[str, float]:
        """(language, score). The score is 1 for a text ordered as the profile is and
        0 for one that shares no n-gram with it. Ties go to the first language by name."""
        found = ngrams(text or "")
        if not len(found) or not self.langs:
            return UNDETERMINED, 0.0
        grams, counts = np.unique(found.view(np.int64), return_counts=True)
        top = grams[np.argsort(-counts, kind="stable")[:self.size]]
        at = np.searchsorted(self.grams, top)
        at[at == len(self.grams)] = 0
        at[self.grams[at] != top] = len(self.grams)
        places = self.places[at]
        apart = np.where(places < 0, self.size, np.abs(places - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(apart.argmin())
        return self.langs[best], 1 - float(apart[best]) / (self.size * len(top))


def predicted_language(text: Column | str, profiles: DataFrame, size: int = PROFILE_SIZE) -> Column:
    """A struct (lang, score) for each text: `und` and 0 if it is null or has no letter.

    The profiles are gathered here; their size is that of a profile times the number
    of languages, whatever the corpus."""
    with small_batches(profiles.sparkSession):
        model = RankProfiles([tuple(row) for row in profiles.select("lang", "gram", "place").collect()], size)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = zip(*(model.closest(x.as_py()) for x in texts), strict=True) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict.asNondeterministic()(text)
