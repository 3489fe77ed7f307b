"""Flag rules in batches."""

from __future__ import annotations

import re

from tarja.operators import flags


def test_more_rules_than_one_expression_holds(spark):
    # Every rule finds its own number; one in a hundred has no pattern.
    table = spark.range(10_001).selectExpr("id as rule_id", "if(id % 100 = 99, null, concat('\\\\b', id, '\\\\b')) as pattern", "'t' as topic", "true as enabled")
    rules = flags.enabled_rules(table)
    assert len(rules) == 10_001
    texts = spark.createDataFrame([("a 10000 b 3 3",), (None,), ("99 0",)], "text string").coalesce(1)
    found = texts.select("text", flags.matched_rule_ids(texts["text"], rules).alias("ids")).collect()
    assert {r["text"]: r["ids"] for r in found} == {"a 10000 b 3 3": [3, 10_000], None: None, "99 0": [0]}


def test_batches_count_like_one_pass(spark, monkeypatch):
    rules = [flags.FlagRule(i, p, "t") for i, p in enumerate(["a", None, "b", "^c", "a"])]
    texts = spark.createDataFrame([("a b",), (None,), ("c",), ("b",)], "text string")
    once = sorted(map(tuple, flags.rule_match_counts(texts, rules).collect()))
    monkeypatch.setattr(flags, "BATCH_RULES", 2)
    assert sorted(map(tuple, flags.rule_match_counts(texts, rules).collect())) == once
    assert [r[3] for r in once] == [1] * 5 and [r[2] for r in once] == [1, 0, 2, 1, 1]


def test_rules_with_one_pattern_search_it_once(spark):
    rules = [flags.FlagRule(i, ["a", "b", None][i % 3], f"t{i}") for i in range(300)]
    texts = spark.createDataFrame([("a",), (None,), ("a b",)], "text string")
    found = texts.select("text", flags.matched_rule_ids(texts["text"], rules).alias("ids"))
    assert found._jdf.queryExecution().analyzed().toString().count("RLIKE") == 2
    ids = {r["text"]: r["ids"] for r in found.collect()}
    assert ids == {"a": list(range(0, 300, 3)), None: None, "a b": [i for i in range(300) if i % 3 < 2]}
    counts = {tuple(r) for r in flags.rule_match_counts(texts, rules).collect()}
    assert counts == {(i, f"t{i}", [2, 1, 0][i % 3], 1) for i in range(300)}


def test_rules_that_share_an_id_are_alternatives(spark):
    rules = [flags.FlagRule(i, p, "t") for i, p in [(2, "a"), (1, "b"), (2, "c"), (1, "a"), (2, "d"), (3, None), (2, "d")]]
    texts = spark.createDataFrame([("a",), (None,), ("",), ("b",), ("b c",), ("c d",)], "text string")
    each, once = flags.matched_rule_ids(texts["text"], rules), flags.matched_rule_ids(texts["text"], rules, distinct=True)
    found = {r["text"]: (r["each"], r["once"]) for r in texts.select("text", each.alias("each"), once.alias("once")).collect()}
    assert found == {
        "a": ([1, 2], [1, 2]),
        None: (None, None),
        "": ([], []),
        "b": ([1], [1]),
        "b c": ([1, 2], [1, 2]),
        "c d": ([2, 2, 2], [2]),
    }
    # Patterns c and d both stand for the id 2 alone, so one search covers them and ends at the first that is found.
    plan = texts.select(once)._jdf.queryExecution().analyzed().toString()
    assert re.search(r"coalesce\(CASE WHEN [^()]*\([^()]*\([^()]*\) AND RLIKE\([^()]*, \(\?Ud\)c\)\) THEN array\(cast\(2 as bigint\)\) END, CASE", plan)


def test_text_that_a_pattern_needs():
    needed = {
        "mas": "mas", r"\bjás?\b": "já", r"https?://\S+": "http", r"[\w.]+@[\w.]+": "@", r"(?i)\bResto\b": "re", "ab{0}c{2}": "a",
        "": "", "^$": "", r"\d{4,}": "", "a|b": "", "(ab)?": "", r"\Qa+\E": "", r"\x41": "", "[a&&b]c": "", "[a[b]c]d": "", "(?x)a b": "", "(?i)kÉ": "",
    }
    assert {p: flags.needed_text(p) for p in needed} == needed


def test_flags_equal_a_plain_search(spark):
    patterns = ["(?i)disk", r"(?i)\bmisto\b", "(?i)ação", "mas", r"\bjás?\b", r"[\w.]+@[\w.]+", "ab?c", "^$", "", "(?i)x{0}y", "a\U0001f600"]
    # Made-up texts: dotless and dotted i, long s and the Kelvin sign match i, s and k when case is ignored.
    texts = ["DISK", "d\u0131\u017f\u212a", "D\u0130sk", "m\u0130\u017fto", "um MISTO", "mistos", "AÇÃO", "ac\u0327a\u0303o", "Mas", "mas", "já", "jás", "jást", "a.b@c", "@", "ac", "abbc", "", " ", "Y", "a\U0001f600", None]
    rules = [flags.FlagRule(i, p, "t") for i, p in enumerate(patterns)]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    plain = [flags.rule_match(df["text"], rule).alias(str(rule.rule_id)) for rule in rules]
    for row in df.select(flags.matched_rule_ids(df["text"], rules).alias("ids"), "text", *plain).collect():
        assert row["ids"] == (None if row["text"] is None else [r.rule_id for r in rules if row[str(r.rule_id)]]), row["text"]
