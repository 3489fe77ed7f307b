"""Dictionary replacement: golden cases, and both plans against a plain scan model."""

from __future__ import annotations

import random

import pytest

from tarja.functions.keywords import keyword_pattern, replace_keywords
from tarja.operators import name_places, names
from tests.conftest import column_values, one_column

WORD = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")


def scan_model(text, entries, placeholder="_name_"):
    """Plain left-to-right longest-match scan, written independently of the engine."""
    if text is None:
        return None
    lowered = "".join(c.lower() if c.isascii() else c for c in text)
    usable = sorted({e for e in entries if e}, key=len, reverse=True)
    out, i, n = [], 0, len(text)
    while i < n:
        starts_word = text[i] in WORD and (i == 0 or text[i - 1] not in WORD)
        if not starts_word:
            out.append(text[i])
            i += 1
            continue
        for e in usable:
            end = i + len(e)
            if lowered.startswith(e, i) and (end == n or text[end] not in WORD):
                out.append(placeholder)
                i = end
                break
        else:
            j = i
            while j < n and text[j] in WORD:
                j += 1
            out.append(text[i:j])
            i = j
    return "".join(out)


GOLDEN = [
    (["ana"], "Ana, banana e ANA.", "_name_, banana e _name_."),
    (["ana"], "ana_1 ana2 ana-lu", "ana_1 ana2 _name_-lu"),
    (["joao", "pedro"], "joao pedro, voce? pedrinho", "_name_ _name_, voce? pedrinho"),
    (["ana", "ana maria"], "ana maria e ana mariana", "_name_ e _name_ mariana"),
    (["ana maria", "maria silva"], "ana maria silva", "_name_ silva"),
    ([], "acao", "acao"),
    (["ze"], "Zé ze", "Zé _name_"),
]


@pytest.mark.parametrize("entries,value,expected", GOLDEN)
def test_pattern_golden(spark, entries, value, expected):
    assert scan_model(value, entries) == expected
    df = one_column(spark, [value, None])
    out = column_values(df.select("i", replace_keywords("t", keyword_pattern(entries)).alias("t")))
    assert out == [expected, None]


def _random_case(rng):
    syll = ["an", "a", "ma", "ri", "jo", "ao", "pe", "dro", "li", "ze"]
    seps = [" ", " ", ", ", "-", ".", "_", "é", "\n", "  "]
    entries = set()
    for _ in range(rng.randint(1, 12)):
        words = ["".join(rng.choice(syll) for _ in range(rng.randint(1, 3))) for _ in range(rng.randint(1, 3))]
        entries.add(" ".join(words))
    entries.add("x.")  # ends with a non-word character
    pieces = []
    for _ in range(rng.randint(0, 25)):
        w = "".join(rng.choice(syll) for _ in range(rng.randint(1, 3)))
        pieces.append(w.upper() if rng.random() < 0.2 else w)
        pieces.append(rng.choice(seps + ["x."]))
    return sorted(entries), "".join(pieces)


def test_both_plans_equal_scan_model(spark):
    rng = random.Random(7)
    cases = [_random_case(rng) for _ in range(60)]
    vocabulary = sorted({e for es, _ in cases for e in es})
    texts = [t for _, t in cases] + ["", None, "ana maria silva"]
    dictionary = spark.createDataFrame([(e,) for e in vocabulary], "name string")
    expected = [scan_model(t, vocabulary) for t in texts]

    df = one_column(spark, texts)
    by_pattern = column_values(names.replace_names(df, ["t"], dictionary, max_pattern_entries=10_000))
    by_join = column_values(names.replace_names(df, ["t"], dictionary, max_pattern_entries=0))
    assert by_pattern == expected
    assert by_join == expected


def test_hits_both_plans(spark):
    dictionary = spark.createDataFrame([("ana",), ("ana maria",), ("rui",)], "name string")
    df = one_column(spark, ["Ana maria e ana", "ANA", "rui rui", None, "ana"])
    for limit in (10, 0):
        got = {
            r["name"]: (r["hits"], r["rows_with_hit"])
            for r in names.name_hits(df, "t", dictionary, fold=False, max_pattern_entries=limit).collect()
        }
        assert got == {"ana maria": (1, 1), "ana": (3, 3), "rui": (2, 1)}


def test_top_names_and_dictionary(spark):
    freq = spark.createDataFrame(
        [("MARIA", 900), ("JOSE", 800), ("ANA", 700), ("JOAO", 700), ("PEDRO", 500), ("ENEAS", 10), ("NULO", None)],
        "first_name string, frequency_total bigint",
    )
    top3 = [(r["rank"], r["first_name"]) for r in names.top_names(freq, 3).collect()]
    assert sorted(top3) == [(1, "MARIA"), (2, "JOSE"), (3, "ANA")]
    assert names.top_names(freq, 0).count() == 0
    every = [r["first_name"] for r in names.top_names(freq, None).orderBy("rank").collect()]
    assert every == ["MARIA", "JOSE", "ANA", "JOAO", "PEDRO", "ENEAS", "NULO"]
    with pytest.raises(ValueError):
        names.top_names(freq, -1)

    harvested = names.distinct_names(
        spark.createDataFrame([("Ana Lima",), ("ANA LIMA",), ("Rui",), (None,)], "c string"), "c"
    )
    assert sorted(r[0] for r in harvested.collect()) == ["ana lima", "rui"]
    d = names.build_name_dictionary(spark, names.top_name_list(freq, 1), harvested, ["Zé", " dona ANA ", "", None])
    assert sorted(r[0] for r in d.collect()) == ["ana lima", "dona ana", "maria", "rui", "ze"]


def test_mask_names_folds_and_nulls(spark):
    dictionary = spark.createDataFrame([("joao",), ("pedro",)], "name string")
    df = one_column(spark, ["joão pedro, você? pedrinho", None, "ação"])
    out = column_values(names.mask_names(df, ["t"], dictionary))
    assert out == ["_name_ _name_, voce? pedrinho", "", "acao"]


def test_pattern_equals_scan_model_on_generated_cases(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("abAB01_ -.,'\n\té日ß(") + ["x.", "ana", " maria"])
    entry = st.lists(st.sampled_from(list("ab01_ -.'é")), min_size=1, max_size=6).map("".join)
    cases = []

    @settings(max_examples=150, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(entry, min_size=0, max_size=6), st.lists(alphabet, max_size=25).map("".join))
    def collect(entries, value):
        lowered = sorted({e.lower() for e in entries})
        cases.append((lowered, value))

    collect()
    rows = [(i, v, keyword_pattern(e)) for i, (e, v) in enumerate(cases)]
    df = spark.createDataFrame(rows, "i int, t string, p string")
    got = {}
    for pattern in {p for _, _, p in rows}:
        part = df.where(df.p.eqNullSafe(pattern)).select("i", replace_keywords("t", pattern).alias("t"))
        got.update({r["i"]: r["t"] for r in part.collect()})
    for i, (entries, value) in enumerate(cases):
        assert got[i] == scan_model(value, entries), (entries, value)


def test_bitmap_leaves_few_places_and_misses_none(spark):
    entries = [f"nome{i} silva{i}" for i in range(3_000)]
    bitmap = name_places.entry_bitmap(spark.createDataFrame([(e,) for e in entries], "key string"))
    assert all((2, e, ", ") in name_places.places_in(f"o {e}, sim", bitmap, {}) for e in entries)
    others = " ".join(f"outro{i} nome{i} silva" for i in range(3_000))
    assert len(name_places.places_in(others, bitmap, {})) < 300


def test_join_plan_masks_several_columns_and_long_texts(spark):
    long = "ana lima, " * 20_000
    df = spark.createDataFrame([(1, "Ana Lima e Rui", long), (2, None, "rui"), (3, "nada", "nada"), (4, "Rui", None)], "i int, a string, b string")
    dictionary = spark.createDataFrame([("ana lima",), ("rui",)], "name string")
    masked = names.replace_names(df, ["a", "b"], dictionary, max_pattern_entries=0)
    expected = {(1, "_name_ e _name_", "_name_, " * 20_000), (2, None, "_name_"), (3, "nada", "nada"), (4, "_name_", None)}
    assert set(map(tuple, masked.collect())) == expected


def test_each_spelling_of_a_name_is_folded_once(spark):
    harvested = spark.createDataFrame([("José",), ("José",), ("JOSÉ",), ("",)], "name string")
    dictionary = names.build_name_dictionary(spark, harvested=harvested)
    assert [r[0] for r in dictionary.collect()] == ["jose"]
    plan = dictionary._jdf.queryExecution().executedPlan().toString()
    # Nodes stand above what they read, so the names are grouped before Python folds them.
    assert plan.rindex("HashAggregate") > plan.rindex("ArrowEvalPython")
