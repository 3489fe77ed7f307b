"""Orders in which topics come up within calls."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarja.operators.flags import FlagRule, matched_rule_ids

LEAST_SHARE = 0.1
ANY_LENGTH = 2**31 - 1


def topics_coming_up(lines: DataFrame, rules: list[FlagRule], topics: list[str]) -> DataFrame:
    """Per ``file`` a ``sequence``: for each line at which topics come up, their places in ``topics``.

    ``lines`` has ``file``, ``message_order`` and ``text``; rows with the same ``message_order`` are one line.
    A topic comes up where the line before lacks it. A group is one call, so its size is bounded.
    """
    numbered = [replace(rule, rule_id=topics.index(rule.topic)) for rule in rules]
    found = F.coalesce(matched_rule_ids(F.col("text"), numbered, distinct=True), F.array().cast("array<bigint>"))
    rows = lines.select("file", "message_order", found.alias("found"))
    line = F.array_distinct(F.flatten(F.collect_set("found"))).alias("found")
    calls = rows.groupBy("file", "message_order").agg(line).groupBy("file")
    calls = calls.agg(F.sort_array(F.collect_list(F.struct("message_order", "found"))).alias("said"))
    found = F.col("said.found")
    before = F.concat(F.array(F.array().cast("array<bigint>")), found)
    new = F.zip_with(found, F.slice(before, 1, F.size(found)), F.array_except)
    return calls.select("file", F.filter(new, lambda topics: F.size(topics) > 0).alias("sequence"))


def recurring_sequences(lines: DataFrame, rules: list[FlagRule], least_share: float = LEAST_SHARE) -> DataFrame:
    """``topics``, ``calls`` and ``share`` of every order of topics that at least ``least_share`` of all files follow.

    A file follows an order if its topics come up one after another, each at a later line; others may come up
    in between. Files without any topic count towards the share.
    """
    topics = sorted({rule.topic for rule in rules})
    if not topics:
        return lines.sparkSession.createDataFrame([], "topics array<string>, calls bigint, share double")
    calls = topics_coming_up(lines, rules, topics).cache()
    miner = PrefixSpan(minSupport=least_share, maxPatternLength=ANY_LENGTH, sequenceCol="sequence")
    # Topics of one line have no order, so only sequences of single topics are kept.
    found = miner.findFrequentSequentialPatterns(calls).where(F.forall("sequence", lambda topics: F.size(topics) == 1))
    names = F.array(*map(F.lit, topics))
    return found.select(
        F.transform(F.flatten("sequence"), lambda i: F.get(names, i.cast("int"))).alias("topics"),
        F.col("freq").alias("calls"),
        (F.col("freq") / F.lit(calls.count())).alias("share"),
    )
