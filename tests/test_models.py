"""Jobs checked against plain Python models on the real tables, odd rows included."""

from __future__ import annotations

import os
import re
import unicodedata

import pandas as pd
import pytest
import regex

from tarja.functions import rules
from tarja.plans import dictionary, texts
from tests.test_keywords import scan_model

FOLDERS = ["sf0.01", "odd"]

# A Java regex reads \d, \w and \s as ASCII, '.' as anything but a line
# terminator, and \b as a boundary between Unicode letters or digits and the rest.
_JAVA_CLASSES = {
    "d": "[0-9]",
    "w": "[a-zA-Z0-9_]",
    "s": "[ \\t\\n\\x0B\\f\\r]",
    "b": r"(?:(?<=[\p{L}\p{Nd}_])(?![\p{L}\p{Nd}_])|(?<![\p{L}\p{Nd}_])(?=[\p{L}\p{Nd}_]))",
}


def java_to_python(pattern: str) -> str:
    out, i, in_class = [], 0, False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            nxt = pattern[i + 1]
            out.append(ch + nxt if in_class else _JAVA_CLASSES.get(nxt, ch + nxt))
            i += 2
            continue
        if ch == "[":
            in_class = True
        elif ch == "]":
            in_class = False
        elif ch == "." and not in_class:
            ch = "[^\\n\\r\\u0085\\u2028\\u2029]"
        out.append(ch)
        i += 1
    return "".join(out)


PY_RULES = [(name, regex.compile(java_to_python(p))) for name, p in rules.RULES]


def model_mask_all(text):
    if text is None:
        return None
    for _, rx in PY_RULES:
        text = rx.sub(rules.CONFIDENTIAL, text)
    return text


def fold(text):
    if text is None:
        return ""
    return "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))


def top_dictionary_model(base):
    freq = pd.read_parquet(os.path.join(base, "name_frequencies.parquet"), columns=["first_name", "frequency_total"])
    freq = freq.assign(nulls=freq.frequency_total.isna()).sort_values(
        ["nulls", "frequency_total", "first_name"], ascending=[True, False, True], kind="mergesort"
    )
    names = [fold(n).lower().strip(" \t\n\x0b\f\r") for n in freq.first_name.head(4000)]
    return sorted({n for n in names if n})


def transcripts(base, columns=("id_unico", "text")):
    return pd.read_parquet(os.path.join(base, "transcripts.parquet"), columns=list(columns))


def by_key(df, key, value):
    out = {}
    for k, v in zip(df[key], df[value]):
        out.setdefault(k, []).append(v)
    return {k: sorted(v, key=lambda x: (x is None, x)) for k, v in out.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_mask_all_matches_model(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = texts.masked_all_patterns(spark, base).toPandas()
    src = transcripts(base)
    src = src.assign(text=[model_mask_all(t) for t in src.text])
    assert by_key(got, "id_unico", "text") == by_key(src, "id_unico", "text")


@pytest.mark.parametrize("folder", FOLDERS)
def test_mask_names_matches_scan(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    entries = top_dictionary_model(base)
    got = dictionary.names_masked(spark, base).toPandas()
    src = transcripts(base)
    src = src.assign(text=[scan_model(fold(t), entries) for t in src.text])
    assert by_key(got, "id_unico", "text") == by_key(src, "id_unico", "text")


@pytest.mark.parametrize("folder", FOLDERS)
def test_replace_keywords_matches_scan(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    entries = top_dictionary_model(base)
    got = dictionary.keywords_replaced(spark, base).toPandas()
    src = transcripts(base)
    src = src.assign(text=[scan_model(t, entries) for t in src.text])
    assert by_key(got, "id_unico", "text") == by_key(src, "id_unico", "text")


def scan_matches(text, entries):
    """The entries the plain scan replaces, in order (same walk as the scan model)."""
    word = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    usable = sorted(set(entries), key=len, reverse=True)
    found, i, n = [], 0, len(text)
    while i < n:
        if text[i] not in word or (i > 0 and text[i - 1] in word):
            i += 1
            continue
        for e in usable:
            end = i + len(e)
            if lowered.startswith(e, i) and (end == n or text[end] not in word):
                found.append(e)
                i = end
                break
        else:
            while i < n and text[i] in word:
                i += 1
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_name_hits_match_scan(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    entries = top_dictionary_model(base)
    hits, rows = {}, {}
    for t in transcripts(base).text:
        found = scan_matches(fold(t), entries)
        for name in found:
            hits[name] = hits.get(name, 0) + 1
        for name in set(found):
            rows[name] = rows.get(name, 0) + 1
    got = {r["name"]: (r["hits"], r["rows_with_hit"]) for r in dictionary.name_hits_per_entry(spark, base).collect()}
    assert got == {n: (hits[n], rows[n]) for n in hits}


@pytest.mark.parametrize("folder", FOLDERS)
def test_pattern_flags_match_python_re(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    flag_rules = pd.read_parquet(os.path.join(base, "flag_rules.parquet"))
    active = [(r.rule_id, re.compile(r.pattern)) for r in flag_rules.itertuples() if r.enabled and r.pattern is not None]
    src = transcripts(base, ("id_unico", "message_order", "text"))
    expected = {}
    for uid, order, t in zip(src.id_unico, src.message_order, src.text):
        ids = None if t is None else tuple(sorted(rid for rid, rx in active if rx.search(t)))
        expected.setdefault((uid, order), []).append(ids)
    got = {}
    for r in texts.pattern_flags(spark, base).collect():
        ids = None if r["matched_rule_ids"] is None else tuple(r["matched_rule_ids"])
        got.setdefault((r["id_unico"], r["message_order"]), []).append(ids)
    def norm(d):
        return {k: sorted(v, key=repr) for k, v in d.items()}

    assert norm(got) == norm(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_join_plan_equals_pattern_plan_on_client_names(spark, data_root, folder):
    from pyspark.sql import functions as F

    from tarja.operators import names
    from tarja.sources.tables import read_table

    base = f"{data_root}/{folder}"
    df = read_table(spark, base, "transcripts").select("id_unico", "text", "client_name")
    harvested = df.select(F.col("client_name").alias("name")).where(F.col("name").isNotNull()).distinct()
    dictionary = names.build_name_dictionary(spark, names.top_name_list(df.sparkSession.read.parquet(f"{base}/name_frequencies.parquet"), 4000), harvested)
    by_pattern = names.mask_names(df.select("id_unico", "text"), ["text"], dictionary)
    by_join = names.mask_names(df.select("id_unico", "text"), ["text"], dictionary, max_pattern_entries=0)
    assert by_pattern.exceptAll(by_join).count() == 0
    assert by_join.exceptAll(by_pattern).count() == 0
    assert by_join.count() == df.count()


def test_mask_chain_equals_model_on_generated_text(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    # Digits, separators, letters (ASCII and not), a full-width digit, a no-break space and line breaks.
    pieces = list("0123456789") * 3 + list(".-/() _aXé \n\r") + ["１", "12.345.678-", "(11) 9", "+55 ", "ABC", "_confidential_"]
    cases = []

    @settings(max_examples=400, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(st.sampled_from(pieces), max_size=40).map("".join))
    def collect(value):
        cases.append(value)

    collect()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(cases)], "i int, t string")
    got = {r["i"]: r["t"] for r in df.select("i", rules.mask_all("t").alias("t")).collect()}
    for i, value in enumerate(cases):
        assert got[i] == model_mask_all(value), value
