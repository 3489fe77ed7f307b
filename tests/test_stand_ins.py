"""Stand-ins for CPFs and phones: their laws, and the way back."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tarja.functions import stand_ins


def valid(digits: str) -> bool:
    check = lambda part: sum((len(part) + 1 - i) * int(d) for i, d in enumerate(part)) * 10 % 11 % 10
    return check(digits[:9]) == int(digits[9]) and check(digits[:10]) == int(digits[10])


def bare(text):
    return re.sub("[^0-9]", "", text)


def test_small_spaces_are_permuted(spark):
    for digits in (2, 3):
        numbers = spark.range(10**digits)
        there = stand_ins.permuted(F.col("id"), digits, "k", "x")
        rows = numbers.select("id", there.alias("to")).withColumn("again", stand_ins.permuted(F.col("to"), digits, "k", "x", back=True))
        rows = rows.collect()
        assert sorted(r["to"] for r in rows) == list(range(10**digits)) and all(r["again"] == r["id"] for r in rows)


def test_laws_of_stand_ins(spark):
    # Made-up numbers: all check digits of two bases, so one in a hundred is valid.
    cpfs = [f"{base}{last:02d}" for base in ("123456789", "000000001") for last in range(100)]
    texts = cpfs + [f"{c[:3]}.{c[3:6]}.{c[6:9]}-{c[9:]} é" for c in cpfs] + ["1234567890", "", None, "１2345678901"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    new = df.select("t", stand_ins.stand_in_cpf(F.col("t"), "secret").alias("new"))
    rows = new.select("t", "new", stand_ins.stand_in_cpf(F.col("new"), "secret", back=True).alias("old"), stand_ins.stand_in_cpf(F.col("t"), "other").alias("other")).collect()
    given = [r for r in rows if r["t"] and len(bare(r["t"])) == 11]
    assert len(given) == 400 and all(r["new"] is None for r in rows if r not in given)
    assert all(valid(bare(r["t"])) == valid(bare(r["new"])) for r in given) and sum(valid(bare(r["t"])) for r in given) == 4
    assert all(re.sub("[0-9]", "0", r["t"]) == re.sub("[0-9]", "0", r["new"]) for r in given)
    assert all(r["old"] == r["t"] != r["new"] != r["other"] for r in given)
    pairs = {(bare(r["t"]), bare(r["new"])) for r in given}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) == 200


def test_phones_keep_their_beginning(spark):
    # Made-up numbers.
    texts = ["(11) 98765-4321", "11 8765-4321", "87654321", "8765-432", None, "+55 (21) 8765 4321 r. 2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", stand_ins.stand_in_phone(F.col("t"), "k").alias("new"))
    rows = rows.withColumn("old", stand_ins.stand_in_phone(F.col("new"), "k", back=True)).collect()
    new = {r["t"]: r["new"] for r in rows}
    assert new["8765-432"] is None and new[None] is None
    assert all(r["old"] == r["t"] for r in rows if r["new"])
    assert bare(new["(11) 98765-4321"])[:3] == "119"
    assert len({bare(new[t])[-8:] for t in texts[:3]}) == 1
