"""URL filters: many pattern rules, of which each URL meets only a few.

A rule lists literal tokens (runs of letters and digits) that every URL it fits must
contain. It is filed under the one that is rarest in the URLs at hand. The tokens of a URL
fetch the rules filed under them, and only those run their regular expression.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[a-z0-9]+")
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@dataclass(frozen=True)
class Rule:
    """A verdict for the addresses (host and path, as one string) that `pattern` finds.

    tokens: literal tokens in every such address. rank: the highest wins, then the longest name."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def site_rule(site: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains and a path that begins as given: `example.org/en/`."""
    host, slash, path = site.partition("/")
    tokens = _TOKEN.findall(host.translate(_ASCII_LOWER)) + _TOKEN.findall(re.sub(r"[A-Za-z0-9]+$", "", path).translate(_ASCII_LOWER))
    return Rule(site, verdict, rf"^(?:[^/]*\.)?{re.escape(host + slash + path)}", tuple(tokens), rank=1)


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for hosts with this word in a label, set off by hyphens or dots."""
    return Rule(word, verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}(?![a-z0-9])", (word,))


#: Words in host names of advertising, adult, gambling, drug and spam sites.
UNWANTED_WORDS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "tracker", "xxx")


def address(url: str | None) -> tuple[str, str]:
    """(host, path): from the first `://` to the next `/`, `?` or `#`, A-Z lower-cased, and from
    there to the next `?` or `#`. Both are empty for null and for a URL without `://`."""
    found = _PARTS.search(url or "")
    return (found[1].translate(_ASCII_LOWER), found[2]) if found else ("", "")


def tokens(address: str) -> set[str]:
    """The tokens of an address, lower-cased."""
    return set(_TOKEN.findall(address.translate(_ASCII_LOWER)))


class RuleIndex:
    """Rules by their rarest token. Ties go to the first token by name."""

    def __init__(self, rules: Iterable[Rule], frequency: dict[str, int]) -> None:
        self.rules: dict[str, list[tuple[Rule, re.Pattern]]] = defaultdict(list)
        for rule in rules:
            if not rule.tokens:
                raise ValueError(f"rule {rule.name} has no literal token")
            rarest = min(rule.tokens, key=lambda t: (frequency.get(t, 0), t))
            self.rules[rarest].append((rule, re.compile(rule.pattern)))

    def best(self, address: str) -> Rule | None:
        """The rule that decides on an address, if any fits."""
        fitting = [rule for token in tokens(address) for rule, pattern in self.rules.get(token, ()) if pattern.search(address)]
        return max(fitting, key=lambda r: (r.rank, len(r.name), r.name), default=None)


def token_frequency(urls: DataFrame, wanted: set[str]) -> dict[str, int]:
    """In how many URLs of the column `url` each wanted token occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for url in batch.column(0).to_pylist():
                found.update(wanted & tokens("".join(address(url))))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(found.values(), pa.int64())], ["token", "n"])

    rows = urls.select(F.col("url").cast("string")).mapInArrow(count, "token string, n bigint").groupBy("token").agg(F.sum("n"))
    return dict(map(tuple, rows.collect()))


def judge_urls(pages: DataFrame, rules: list[Rule], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page.

    rule is the name of the rule that decides, or null, and verdict is `default` then. The rules
    go to every task: they are a list that people keep, and don't grow with the pages."""
    frequency = token_frequency(pages, {t for rule in rules for t in rule.tokens})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(rules, frequency)
        for batch in batches:
            parts = [address(url) for url in batch.column(1).to_pylist()]
            best = [index.best(host + path) for host, path in parts]
            columns = ([p[0] for p in parts], [p[1] for p in parts], [r and r.name for r in best],
                       [r.verdict if r else default for r in best])
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                             ["page_id", "host", "path", "rule", "verdict"])

    return (pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"))
            .mapInArrow(judge, "page_id bigint, host string, path string, rule string, verdict string"))
