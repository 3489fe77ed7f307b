"""Second registrations planted without CPF and e-mail are found again."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarja.operators import linkage
from tarja.sources.tables import read_table


def test_planted_registrations_are_linked(spark, data_root):
    callers = read_table(spark, os.path.join(data_root, "sf0.1"), "callers")
    # Made up for the test: one caller in twenty registers again, moves, and types the name in capitals.
    again = callers.where("caller_id % 20 = 7").withColumns(
        {
            "caller_id": F.col("caller_id") + 10_000_000,
            "cpf": F.lit(None).cast("string"),
            "email": F.lit(None).cast("string"),
            "full_name": F.concat(F.lit(" "), F.upper("full_name")),
            "street": F.lit("Rua Nova 1"),
            "cep": F.lit("01001-000"),
        }
    )
    # Enough other details must be there to tell one person from another.
    again = again.where("birth_date is not null and (phone is not null or rg is not null)")
    planted = {(r[0] - 10_000_000, r[0]) for r in again.select("caller_id").collect()}
    found = linkage.link_callers(callers.unionByName(again)).collect()
    pairs = {(r["caller_a"], r["caller_b"]) for r in found}
    assert len(planted) > 80 and len(planted & pairs) >= 0.95 * len(planted)
    assert all(a < b for a, b in pairs) and len(pairs) == len(found)
    names = {r["caller_id"]: r["name"] for r in linkage.comparable_details(callers.unionByName(again)).collect()}
    assert sum(names[a] == names[b] for a, b in pairs) >= 0.95 * len(pairs)


def test_placeholders_and_small_tables(spark, monkeypatch):
    monkeypatch.setattr(linkage, "PLACEHOLDER_USES", 3)
    columns = "caller_id long, full_name string, cpf string, email string, rg string, phone string, cep string, plate string, street string, birth_date date"
    rows = [(i, f"n{i}", None, None, None, "(11) 0000-0000", None, None, None, None) for i in range(5)] + [(9, None, *[None] * 8)]
    df = spark.createDataFrame(rows, columns)
    assert {r["phone"] for r in linkage.comparable_details(df).collect()} == {None}
    assert linkage.link_callers(df).count() == 0
    assert linkage.link_callers(df.limit(0)).count() == 0
