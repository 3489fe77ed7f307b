"""Golden cases for the identifier masks, hashing and text helpers."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from tarja.functions import hashing, rules, text
from tests.conftest import column_values, one_column

C = rules.CONFIDENTIAL

MASK_CASES = [
    (rules.mask_documents, "123.456.789-09", C),
    (rules.mask_documents, "12345678909", C),
    (rules.mask_documents, "123x456y789-09", C),
    (rules.mask_documents, "12.345.678/0001-95", C),
    (rules.mask_documents, "12345678000195", C),
    (rules.mask_documents, "12.345.678-9", C),
    (rules.mask_documents, "12.345.678-X", "12.345.678-X"),
    (rules.mask_documents, "cpf12345678909", "cpf12345678909"),
    (rules.mask_phones, "(11) 91234-5678", C),
    (rules.mask_phones, "(11)3123-4567", C),
    (rules.mask_phones, "+55 11 91234-5678", f"+55 {C}"),
    (rules.mask_phones, "2020-2021", C),
    (rules.mask_postal_codes, "01310-100", C),
    (rules.mask_postal_codes, "10.000.000", C),
    (rules.mask_postal_codes, "1.234.567", "1.234.567"),
    (rules.mask_plates, "ABC-1234", C),
    (rules.mask_plates, "ABC1D23", C),
    (rules.mask_plates, "ano 2020", C),
    (rules.mask_plates, "ABCD-1234", "ABCD-1234"),
    (rules.mask_all, "12.345.678-X", f"{C}-X"),
    (rules.mask_all, "cpf12345678909", f"cpf{C}"),
    (rules.mask_all, "1234567890123456", f"{C}23456"),
    (rules.mask_all, "+1 (555) 123-4567", f"+1 (555) {C}"),
    (rules.mask_all, "192.168.100.200", f"{C}.200"),
    # A Unicode letter next to the digits is a word character, so no boundary.
    (rules.mask_documents, "é12345678909", "é12345678909"),
    (rules.mask_documents, "ação 12345678909.", f"ação {C}."),
]


@pytest.mark.parametrize("fn,value,expected", MASK_CASES)
def test_mask_golden(spark, fn, value, expected):
    df = one_column(spark, [value, None])
    assert column_values(df.select("i", fn("t").alias("t"))) == [expected, None]


def test_landline_rule_alone(spark):
    df = one_column(spark, ["(11)3123-4567", "3123-4567", "x3123-4567"])
    out = column_values(df.select("i", rules.mask_rule("t", "landline").alias("t")))
    assert out == [C, C, "x3123-4567"]


def test_boundary_rewrite_keeps_other_escapes():
    assert rules.with_unicode_boundaries(r"\)\b") == r"\)" + rules.UNICODE_BOUNDARY
    assert rules.with_unicode_boundaries(r"\b\d?") == rules.UNICODE_BOUNDARY + r"\d?"
    assert rules.with_unicode_boundaries(r"\b\d{2}\b") == rf"(?<!{rules.WORD_CHAR})\d{{2}}(?!{rules.WORD_CHAR})"
    assert rules.with_unicode_boundaries(r"\\b") == r"\\b"


def test_boundaries_next_to_spaces_and_accents_equal_full_ones(spark):
    df = one_column(spark, ["é éé né nee xn[ x é. éa", " aham, aham  aham ahama", "pois né", "ção ç ão", "", None])
    for word in (" é+", "n[ée]", " aham", "é+", "ção", " n[ée]", "é?"):
        full = rf"(?i){rules.UNICODE_BOUNDARY}(?:{word}){rules.UNICODE_BOUNDARY}"
        short = rules.with_unicode_boundaries(rf"(?i)\b{word}\b")
        assert column_values(text.delete_patterns(df, "t", [short])) == column_values(text.delete_patterns(df, "t", [full]))


def test_hash_golden(spark):
    df = spark.createDataFrame([(1, "1", ""), (None, None, None)], "n bigint, s string, e string")
    row, nul = df.select(hashing.sha_hex("n"), hashing.sha_hex("s"), hashing.sha_hex("e")).collect()
    one = "6b86b273ff34fce19d6b804eff5a3f5747ada4eaa22f1d49c01e52ddb7875b4b"
    assert row[0] == one and row[1] == one
    assert row[2] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert list(nul) == [None, None, None]


def test_hash_salted_truncated(spark):
    import hashlib

    df = spark.createDataFrame([("abc",)], "s string")
    got = df.select(hashing.sha_hex("s", salt="pepper", length=12)).first()[0]
    assert got == hashlib.sha256(b"pepperabc").hexdigest()[:12]
    with pytest.raises(ValueError):
        hashing.sha_hex("s", bits=100)


FOLD_CASES = ["ação", "nº ﬁm²", "Łß ø", "１２３", "a b", "João", "", "plain"]


def test_fold_matches_unicodedata(spark):
    df = one_column(spark, FOLD_CASES + [None])
    out = column_values(df.select("i", text.fold_accents("t").alias("t")))
    expected = [
        "".join(c for c in unicodedata.normalize("NFKD", v) if not unicodedata.combining(c)) for v in FOLD_CASES
    ]
    assert out == expected + [""]
    assert out[:4] == ["acao", "no fim2", "Łß ø", "123"]


def test_filter_empty(spark):
    df = one_column(spark, [None, "", " ", "  ", "\t", "x"])
    kept = column_values(df.where(text.filter_empty("t")))
    assert kept == ["  ", "\t", "x"]


def test_remove_words_golden(spark):
    df = one_column(spark, ["De onde de vez", "_confidential_", "cpf CPF", "endereço", "https://x.com", "http://x.com", "wwwxcom", None])
    first, rest = df.where("i = 0"), df.where("i > 0")
    out = column_values(text.remove_words(first, "t", ["de"]).union(text.remove_words(rest, "t", [])))
    assert out == [" onde  vez", "__", " CPF", "endereço", "://x.com", "http://x.com", "", None]


def test_remove_words_takes_long_lists_in_order(spark):
    # Deleting w999 joins the rest into "de", which an earlier word no longer deletes but the last one does.
    words = ["de", *[f"w{i}" for i in range(1000)], "d  e"]
    df = one_column(spark, ["w3 de w150 x", "d w999 e", None])
    assert column_values(text.remove_words(df, "t", words)) == ["   x", "", None]


def test_plain_words_together_equal_one_after_another(spark):
    words = ["de", "DA", "é", "casa", "cas", "a", "x1", "1", "são"]
    lines = ["De casa da Casa-cas a_a a.a", "é É éa x1 x11 1,1", "São são SãO casas", "", None, "de", "a de a"]
    df = one_column(spark, lines)
    apart = text.delete_patterns(df, "t", [p for w in words for p in text.word_patterns([w])[:1]])
    together = text.delete_patterns(df, "t", text.word_patterns(words)[:1])
    assert column_values(together) == column_values(apart)


def test_contains_pattern(spark):
    df = spark.createDataFrame(
        [(0, "caa", "a+"), (1, "a", "z"), (2, None, "a"), (3, "é", r"^\w+$"), (4, "x", None)],
        "i int, t string, p string",
    )
    out = [r[0] for r in df.orderBy("i").select(text.contains_pattern("t", F.col("p"))).collect()]
    assert out == [1, 0, None, 1, None]
    lit = [r[0] for r in df.orderBy("i").select(text.contains_pattern("t", r"^\w+$")).collect()]
    assert lit == [1, 1, None, 1, 1]


def test_cli_validates_recipes(tmp_path, capsys):
    import json

    from tarja.cli import main

    good = tmp_path / "good.json"
    good.write_text(json.dumps({"path": "x", "export": {"columns": ["text"]}}))
    bad = tmp_path / "bad.json"
    bad.write_text('{"path": "x", "export": {"columns": []}}')
    assert main(["validate", "--recipe", str(good)]) == 0
    assert main(["validate", "--recipe", str(bad)]) == 1
    assert '"is_valid": false' in capsys.readouterr().out


def test_full_width_digits_escape_masks_then_fold(spark):
    from tarja.operators.names import mask_names

    # Invented identifiers in full-width digits and with a no-break space.
    df = one_column(spark, ["cpf １２３.４５６.７８９-０９", "fone 1234 5678", "cpf 123.456.789-09"])
    masked = df.select("i", rules.mask_all("t").alias("t"))
    dictionary = spark.createDataFrame([], "name string")
    out = column_values(mask_names(masked, ["t"], dictionary))
    assert out == ["cpf 123.456.789-09", "fone 1234 5678", f"cpf {C}"]


def test_postal_rule_on_a_long_digit_run(spark):
    import time

    df = one_column(spark, ["1" * 3000 + "a", "12345678"])
    start = time.perf_counter()
    out = column_values(df.select("i", rules.mask_postal_codes("t").alias("t")))
    assert out == ["1" * 3000 + "a", C]
    assert time.perf_counter() - start < 60


def test_rules_do_not_cross_line_breaks_with_dots(spark):
    # The unescaped '.' of the CPF rule takes any character but a line terminator.
    df = one_column(spark, ["123\n456\n789-09", "123x456y789-09"])
    assert column_values(df.select("i", rules.mask_documents("t").alias("t"))) == ["123\n456\n789-09", C]


@pytest.mark.parametrize("name", [name for name, _ in rules.RULES])
def test_rules_look_for_their_beginning_first_and_find_the_same(spark, name):
    # Numbers made up for the test, each also in the middle of other characters.
    numbers = ["123.456.789-09", "12345678909", "12.345.678/0001-95", "12.345.678-9", "(11) 98765-4321", "(11)3456-7890", "11 3456 7890", "01310-100", "ABC-1234", "abc1d23", "١٢٣-1234", "((12"]
    texts = [before + number + after for number in numbers for before in ("", "a", "é", "(", "1", "_ ") for after in ("", "x", "é", ")", "2", " _")]
    whole = rules.with_unicode_boundaries(dict(rules.RULES)[name])
    pattern = rules.rule_pattern(name)
    assert pattern == f"(?={rules.BEGINNINGS[name]})(?:{whole})"
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = df.select(F.regexp_replace("t", F.lit(whole), F.lit("#")).alias("plain"), F.regexp_replace("t", F.lit(pattern), F.lit("#")).alias("quick"))
    assert found.where("plain like '%#%'").count() > 0
    assert found.where("plain <> quick").count() == 0


def test_folding_any_character_equals_plain_decomposition():
    marked = ["a" + chr(c) + "b" for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for value in [*marked, "".join(marked)]:
        assert text.fold_text(value) == "".join(ch for ch in unicodedata.normalize("NFKD", value) if not unicodedata.combining(ch))
