"""Rules for web addresses, looked up in a cascade of Bloom filters instead of a join.

A rule names a host and the beginning of a path. A page's address has a few keys: its host with fewer and fewer labels in front, each with a
beginning of its path. The longest key that is a rule decides.

A Bloom filter over the rules answers most keys, but lets some others through. All keys of the corpus
are known, so those mistakes are too: a second filter holds them, a third one the rules that the second takes for
mistakes, and so on until no mistake is left. The first filter that rejects a key tells whether it is a rule, exactly, for
every key of the corpus.

The filters grow with the list of rules and only with the logarithm of the corpus. They travel inside the query plan as
constants. A long list is split by hash and looked up part by part, so that no plan holds more than a fixed number of rules.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.llm.common import staged
from tarja.sources.tables import read_table

# Rules whose filters one query plan holds, about 500 KB of them.
RULES_AT_ONCE = 200_000
# Hash functions of all filters but the first, which has as many as the corpus needs.
LATER_FUNCTIONS = 4

# The corpus owner's rules: (host, beginning of the path, verdict).
PAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def lowered(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both empty if it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)([^?#]*+)", group), F.lit(""))
    return lowered(part(1)), part(2)


class Filter:
    """A Bloom filter as a constant array of 64-bit words."""

    def __init__(self, keys: DataFrame, number: int, level: int, functions: int):
        self.level, self.functions = level, functions
        self.bits = max(64, math.ceil(number * functions / math.log(2)))
        places = keys.select(F.explode(self._places(F.col("key"))).alias("at"))
        word = places.groupBy(F.floor(F.col("at") / 64).alias("word"))
        set_bits = word.agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("at") % 64).cast("int"))).alias("bits"))
        # At most one row per 64 bits of a filter over a bounded number of keys.
        words = {r["word"]: r["bits"] for r in set_bits.collect()}
        listed = ",".join(str(words.get(i, 0)) for i in range(math.ceil(self.bits / 64)))
        self.words = F.split(F.lit(listed), ",").cast("array<bigint>")

    def _places(self, key: Column) -> Column:
        numbers = F.sequence(F.lit(1), F.lit(self.functions))
        return F.transform(numbers, lambda i: F.pmod(F.xxhash64(key, F.lit(self.level), i), F.lit(self.bits)))

    def may_hold(self, key: Column) -> Column:
        bit = lambda at: F.call_function("getbit", F.get(self.words, F.floor(at / 64).cast("int")), (at % 64).cast("int"))
        return F.forall(self._places(key), lambda at: bit(at) == 1)


def cascade(listed: DataFrame, known: DataFrame, most_known: int) -> list[Filter]:
    """Filters that together tell which keys of ``known`` are ``listed``. Both have a column ``key``; keys of ``listed`` are distinct.

    ``most_known`` is an upper bound of the number of known keys, which only sizes the first filter.
    """
    inside, number, levels = listed, listed.count(), []
    functions = max(1, math.ceil(math.log2(max(2, most_known / max(1, number)))))
    while number:
        levels.append(Filter(inside, number, len(levels), functions))
        outside = known if len(levels) == 1 else before
        mistaken = outside.where(levels[-1].may_hold(F.col("key"))).select("key")
        if len(levels) == 1:
            mistaken = mistaken.distinct().join(listed.select("key"), "key", "left_anti")
        before, inside, functions = inside, staged(mistaken, "urls"), LATER_FUNCTIONS
        number = inside.count()
    return levels


def is_listed(key: Column, levels: list[Filter]) -> Column:
    """Whether a known key is listed: it is if an odd number of filters accept it before one rejects it."""
    answer = F.lit(len(levels) % 2 == 1)
    for number, level in reversed(list(enumerate(levels))):
        answer = F.when(~level.may_hold(key), F.lit(number % 2 == 1)).otherwise(answer)
    return answer


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The address's keys with as many host labels and path characters as some rule has."""
    shape = F.array(*(F.struct(F.lit(labels).alias("labels"), F.lit(length).alias("length")) for labels, length in shapes))
    fits = F.filter(shape, lambda s: (s["labels"] <= F.size(F.split(host, r"\."))) & (s["length"] <= F.length(path)))
    key = lambda s: F.concat(F.call_function("substring_index", host, F.lit("."), -s["labels"]), F.left(path, s["length"]))
    return F.transform(fits, key)


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains, if the page's path starts with the rule's. The
    longest fitting rule gives the verdict, that with the longer host of equally long ones. ``rule`` is its host and path. Pages
    without a rule get a null ``rule`` and the verdict ``otherwise``. Rules without a host are ignored, a null path is empty, and of
    contradicting verdicts on one rule the alphabetically last counts.
    """
    rules = rules.where("host <> ''").select(lowered(F.col("host")).alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    rules = staged(rules.withColumn("key", F.concat("host", "path")), "urls")
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()
    verdicts = [r[0] for r in rules.select("verdict").distinct().collect()]

    host, path = host_and_path(F.col(url_col))
    pages = pages.withColumns({"host": host, "path": path, "rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    if not shapes:
        return pages
    keys = _keys(F.col("host"), F.col("path"), sorted((s["labels"], s["length"]) for s in shapes))
    known = pages.select(F.explode(keys).alias("key"))
    most_known, number = pages.count() * len(shapes), rules.count()
    parts = math.ceil(number / RULES_AT_ONCE)
    part_of = lambda key: F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts))
    for part in range(parts):
        here = staged(rules.where(part_of(F.col("key")) == part), "urls")
        levels = cascade(here, known.where(part_of(F.col("key")) == part), most_known)
        if not levels:
            continue
        hits = F.filter(keys, lambda key: (part_of(key) == part) & is_listed(key, levels))
        rank = lambda key: F.struct(F.length(key), F.length(F.substring_index(key, "/", 1)), key.alias("key"))
        rule = F.array_max(F.transform(F.array_append(hits, F.col("rule")), lambda key: F.when(key.isNotNull(), rank(key))))["key"]
        pages = pages.withColumn("_longest", rule)
        # Which verdict a rule has is looked up the same way, among the rules alone.
        changed = F.when(F.col("_longest").eqNullSafe(F.col("rule")), F.col("verdict"))
        for verdict in verdicts:
            levels = cascade(here.where(F.col("verdict") == verdict), here, number)
            changed = changed.when(is_listed(F.col("_longest"), levels), F.lit(verdict))
        pages = pages.withColumn("verdict", changed).withColumn("rule", F.col("_longest")).drop("_longest")
    return pages


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's address."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    verdicts = judged(read_table(spark, base_dir, "pages").select("page_id", "url"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")
