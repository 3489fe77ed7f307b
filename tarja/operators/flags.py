"""Pattern flags: tag text with the rules whose regular expression occurs in it.

Rules come from a configuration table. They are fetched once and compiled into
literal expressions, so every task evaluates them natively with cached compiled
patterns; nothing pairs rows with rules through a join. Long rule lists are
applied in batches. Patterns are Java regular expressions with Unicode character
classes and LF-only line ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarja.functions.text import invalid_patterns, unicode_pattern

# Rules that one expression or one pass over the texts holds.
BATCH_RULES = 500

# What a pattern without groups and alternatives is made of. A run is plain text that cannot be left out.
PATTERN_PART = re.compile(
    r"""(?P<run>[^\\\[\](){}|?*+^$.]+)(?![?*{])
    | [^\\\[\](){}|?*+^$.]                           # a plain character that may be left out
    | \\(?:[bBdDsSwW]|[^A-Za-z0-9])                   # a class or a quoted character
    | \[(?:[^\\\[\]&]|\\(?:[dDsSwW]|[^A-Za-z0-9]))+\]
    | [?*+^$.] | \{[0-9]+,?[0-9]*\}""",
    re.VERBOSE,
)


@dataclass(frozen=True)
class FlagRule:
    rule_id: int
    pattern: str | None
    topic: str


def enabled_rules(rules: DataFrame) -> list[FlagRule]:
    """The enabled rules, ordered by id."""
    rows = rules.where(F.col("enabled")).select("rule_id", "pattern", "topic").orderBy("rule_id").collect()
    found = [FlagRule(r["rule_id"], r["pattern"], r["topic"]) for r in rows]
    bad = invalid_patterns(rules.sparkSession, [unicode_pattern(r.pattern) for r in found if r.pattern is not None])
    if bad:
        raise ValueError(f"flag rules that are not valid regular expressions: {bad}")
    return found


def rule_match(text: Column, rule: FlagRule) -> Column:
    """True when the rule's pattern occurs in ``text``; false for a null pattern; null for null text."""
    if rule.pattern is None:
        return F.when(text.isNotNull(), F.lit(False))
    return text.rlike(unicode_pattern(rule.pattern))


def needed_text(pattern: str) -> str:
    """The longest plain text known to be in every match of ``pattern``; '' if none is.

    For a pattern that begins with ``(?i)`` it is in the lower-cased match.
    """
    body = pattern.removeprefix("(?i)")
    parts = list(PATTERN_PART.finditer(body))
    if "".join(part[0] for part in parts) != body:
        return ""
    runs = [part["run"] or "" for part in parts]
    if body != pattern:
        # Without case, i, k and s also match letters outside ASCII, not all of which lower-case to them.
        runs = [piece for run in runs for piece in re.split(r"[iks]|[^ -~]", run.lower())]
    return max(runs, key=len, default="")


def rules_by_pattern(rules: list[FlagRule]) -> list[list[FlagRule]]:
    """The rules in groups of equal patterns, so that each pattern is searched for once."""
    groups: dict[str | None, list[FlagRule]] = {}
    for rule in rules:
        groups.setdefault(rule.pattern, []).append(rule)
    return list(groups.values())


def matched_rule_ids(text: Column, rules: list[FlagRule], distinct: bool = False) -> Column:
    """Ascending ids of the rules matching ``text``; empty when none; null for null text.

    An id that several rules share comes once for each that matches. With ``distinct`` it comes once,
    and patterns that give the same ids are searched for only until one is found.
    """
    usable = rules_by_pattern([r for r in rules if r.pattern is not None])
    if not usable:
        return F.when(text.isNotNull(), F.array().cast("array<bigint>"))

    def ids(group: list[FlagRule]) -> Column:
        return F.array(*[F.lit(r.rule_id).cast("bigint") for r in group])

    def alternatives(batch: list[list[FlagRule]]) -> list[list[list[FlagRule]]]:
        if not distinct:
            return [[group] for group in batch]
        same_ids: dict[frozenset[int], list[list[FlagRule]]] = {}
        for group in batch:
            same_ids.setdefault(frozenset(r.rule_id for r in group), []).append(group)
        return list(same_ids.values())

    def hits(batch: list[list[FlagRule]]) -> Callable[[Column], Column]:
        def found(forms: Column) -> Column:
            text, lower = forms["text"], forms["lower"]

            def match(rule: FlagRule) -> Column:
                # Plain text is found much faster than a pattern, and most texts lack what a pattern needs.
                needed = needed_text(rule.pattern)
                form = lower if rule.pattern.startswith("(?i)") else text
                return form.contains(needed) & rule_match(text, rule) if needed else rule_match(text, rule)

            each = [[F.when(match(g[0]), ids(g)) for g in groups] for groups in alternatives(batch)]
            return F.flatten(F.array_compact(F.array(*[F.coalesce(*some) if len(some) > 1 else some[0] for some in each])))

        return found

    # Inside a lambda, the text is lower-cased once for all rules, and generated code stays within what the JVM takes as one method.
    forms = F.array(F.struct(text.alias("text"), F.lower(text).alias("lower")))
    batches = [usable[at : at + BATCH_RULES] for at in range(0, len(usable), BATCH_RULES)]
    found = F.flatten(F.concat(*[F.transform(forms, hits(batch)) for batch in batches]))
    return F.when(text.isNotNull(), F.array_sort(F.array_distinct(found) if distinct else found))


def rule_match_counts(df: DataFrame, rules: list[FlagRule], text: str = "text") -> DataFrame:
    """Per rule: rows whose text the rule matches, and rows with null text.

    One pass per batch of patterns with one conditional count per pattern; the counts are
    then turned into one row per rule.
    """
    spark = df.sparkSession
    groups = rules_by_pattern(rules)
    if not groups:
        return spark.createDataFrame([], "rule_id bigint, topic string, matched_rows bigint, null_text_rows bigint")
    t = F.col(text)

    def counts(first: int) -> DataFrame:
        batch = list(enumerate(groups))[first : first + BATCH_RULES]
        aggs = [F.count(F.when(rule_match(t, group[0]), 1)).alias(f"r{i}") for i, group in batch]
        totals = df.agg(F.count(F.when(t.isNull(), 1)).alias("null_text_rows"), *aggs)
        entries = F.array(*[F.struct(F.lit(i).alias("place"), F.col(f"r{i}").alias("matched_rows")) for i, _ in batch])
        return totals.select("null_text_rows", F.inline(entries))

    per_pattern = reduce(DataFrame.unionByName, [counts(at) for at in range(0, len(groups), BATCH_RULES)])
    listed = [(i, r.rule_id, r.topic) for i, group in enumerate(groups) for r in group]
    listed = spark.createDataFrame(listed, "place int, rule_id bigint, topic string")
    return listed.join(F.broadcast(per_pattern), "place").select("rule_id", "topic", "matched_rows", "null_text_rows")
