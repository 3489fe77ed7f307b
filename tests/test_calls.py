"""Phrase search, topic orders and access answers, against plain models. All texts and people are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
from datetime import date, datetime

from tarja.operators.flags import FlagRule
from tarja.operators.topic_sequences import recurring_sequences


def test_topic_orders_equal_enumeration(spark):
    rng = random.Random(4)
    rules = [FlagRule(1, "a", "price"), FlagRule(2, "b", "fault"), FlagRule(3, "c", "end"), FlagRule(4, "x", "price"), FlagRule(5, None, "end")]
    topic = {"a": "price", "b": "fault", "c": "end", "x": "price"}
    calls = {f"f{i}": ["".join(rng.sample("abcx--", 2)) for _ in range(rng.randrange(1, 6))] for i in range(40)}
    rows = [(f, 2 * i + 1, text) for f, ls in calls.items() for i, text in enumerate(ls)] + [("silent", 1, None)]
    df = spark.createDataFrame(rows + rows[:50], "file string, message_order int, text string")
    got = {tuple(r["topics"]): (r["calls"], r["share"]) for r in recurring_sequences(df, rules).collect()}

    follows: dict = {}
    for ls in calls.values():
        topics = [{topic[ch] for ch in text if ch in topic} for text in ls]
        new = [now - before for before, now in zip([set(), *topics], topics)]
        orders = {o for n in range(1, len(new) + 1) for some in itertools.combinations(new, n) for o in itertools.product(*some)}
        for order in orders:
            follows[order] = follows.get(order, 0) + 1
    assert got == {o: (n, n / 41) for o, n in follows.items() if 10 * n >= 41}
