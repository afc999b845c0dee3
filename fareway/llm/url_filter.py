"""URL rules applied with cascades of Bloom filters.

A rule names a host and the beginning of a path, and holds for that host and its subdomains. The keys of
a URL are all host and path beginnings that a rule could name. One cascade per verdict tells exactly
which keys are listed: its first level encodes the listed keys, the second the keys of this corpus
that the first lets through by mistake, the third the listed keys that the second catches, and so on
until no mistakes remain. Because the levels cover every key of the corpus, a lookup needs no join.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its bits as 64-bit words, and how many hashes set them."""

    words: tuple[int, ...]
    hashes: int
    seed: int

    def holds(self, key: Column) -> Column:
        """Whether the filter may hold the key; never false for a key that was encoded."""
        text = ",".join(map(str, self.words))
        bits = F.split(F.lit(text), ",").cast("array<bigint>")  # folded to one constant by the planner
        places = bit_places(key, len(self.words) * 64, self.hashes, self.seed)
        return reduce(Column.__and__, (F.getbit(F.get(bits, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in places))


def bit_places(key: Column, bits: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(hashes)]


def encode_level(keys: DataFrame, count: int, error: float, seed: int) -> Level:
    """Filter of the column ``key`` for ``count`` keys and a share ``error`` of false positives.

    The distinct set bits reach the driver; they are at most the filter's size.
    """
    words = max(1, math.ceil(count * math.log(1 / error) / math.log(2) ** 2 / 64))
    hashes = max(1, round(math.log2(1 / error)))
    places = keys.select(F.explode(F.array(*bit_places(F.col("key"), words * 64, hashes, seed))).alias("bit"))
    filled = places.groupBy(F.floor(F.col("bit") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits"))
    found = {row["word"]: row["bits"] for row in filled.collect()}
    return Level(tuple(found.get(i, 0) for i in range(words)), hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels that tell the keys of ``listed`` from all other keys of ``universe`` without error.

    Both have a column ``key``. The first filter's error rate is chosen so that about as many keys
    pass by mistake as are listed, so later levels stay as small as the list.
    """
    count = listed.count()
    if not count:
        return []
    others = max(universe.agg(F.approx_count_distinct("key")).first()[0], 1)
    levels = [encode_level(listed, count, min(0.5, count / others), seed=1)]
    wrong = universe.where(levels[0].holds(F.col("key"))).distinct().join(listed, "key", "left_anti")
    inside, outside = listed, wrong.checkpoint()
    while mistakes := outside.count():
        levels.append(encode_level(outside, mistakes, 0.5, seed=len(levels) + 1))
        inside, outside = outside, inside.where(levels[-1].holds(F.col("key")))
    return levels


def is_listed(key: Column, levels: list[Level]) -> Column:
    """Whether a key of the universe is listed: the level at which it first fails decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for depth in range(len(levels) - 1, -1, -1):
        answer = F.when(levels[depth].holds(key), answer).otherwise(F.lit(depth % 2 == 1))
    return answer


def url_host(url: Column) -> Column:
    """What stands after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def url_keys(host: Column, path: Column, rules: list[str]) -> Column:
    """Every host and path beginning that could equal a rule: as many labels and characters as rules have."""
    most_labels = max((rule.partition("/")[0].count(".") + 1 for rule in rules), default=0)
    lengths = sorted({len(rule) - len(rule.partition("/")[0]) for rule in rules})
    hosts = F.array_distinct(F.array(*(F.substring_index(host, ".", -n) for n in range(1, most_labels + 1)))) if rules else F.array().cast("array<string>")
    begins = F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)) if rules else F.array().cast("array<string>")
    found = F.filter(begins, lambda p: p.isNotNull())
    return F.flatten(F.transform(hosts, lambda h: F.transform(found, lambda p: F.concat(h, p))))


def filter_urls(pages: DataFrame, rules: dict[str, str], *, id_column: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: its id, host, path, the longest rule that fits (or null) and the verdict.

    ``rules`` maps a rule, such as ``example.org/en/``, to "allow" or "block"; the list must fit in the
    driver's memory. A URL without a rule isn't on any block list and is allowed. A null URL, or one
    without ``://``, has an empty host and path. Other columns are ignored; repeated rows are kept.
    """
    spark = pages.sparkSession
    split = pages.select(F.col(id_column), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    names = list(rules)
    keyed = split.withColumn("keys", url_keys(F.col("host"), F.col("path"), names))
    universe = keyed.select(F.explode("keys").alias("key"))
    cascades = {}
    for verdict in (ALLOW, BLOCK):
        listed = spark.createDataFrame([(rule,) for rule, v in rules.items() if v == verdict], "key string")
        cascades[verdict] = build_cascade(listed, universe)
    verdict_of = lambda key: F.when(is_listed(key, cascades[BLOCK]), BLOCK).when(is_listed(key, cascades[ALLOW]), ALLOW)
    hits = F.filter(F.transform(F.col("keys"), lambda k: F.struct(F.length(k).alias("size"), k.alias("rule"), verdict_of(k).alias("verdict"))), lambda x: x["verdict"].isNotNull())
    best = F.array_max(hits)
    return keyed.withColumn("best", best).select(id_column, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(ALLOW)).alias("verdict"))
