"""Golden cases for column operators, preview, snapshot and accented dictionary entries."""

from __future__ import annotations

import os

import pytest

from tarja.functions.rules import RULES, mask_all
from tarja.functions.text import filter_empty
from tarja.operators.columns import computed_once, lowercase_columns, preview, select_export_columns
from tarja.operators.names import build_name_dictionary, mask_names
from tarja.plans.dictionary import unmasked_client_names
from tests.conftest import column_values, one_column


def _sentences(spark):
    # Survey questions in the shape of the usage example, made up for the test.
    return spark.createDataFrame(
        [
            ("2", "qual a nota?", "mesma"),
            ("0", "eneas, como avalia?", "rodrigues"),
            ("3", "qual a nota?", "mesma"),
            ("1", "joão pedro, de 0 a 10?", "pedrinho"),
        ],
        "indices_id string, `Frase original` string, `Frases comparativas` string",
    )


def test_lowercase_columns_keeps_values_and_spaces(spark):
    df = _sentences(spark).withColumnRenamed("indices_id", "P_DATE")
    out = lowercase_columns(df)
    assert out.columns == ["p_date", "frase original", "frases comparativas"]
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))


def test_lowercase_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "A int, a int")
    with pytest.raises(ValueError, match="collide"):
        lowercase_columns(df)


def test_export_projection_skips_absent_names(spark):
    df = spark.createDataFrame([(1, 2, 2025)], "a int, b int, P_YEAR int")
    out = select_export_columns(df, ["b", "missing"])
    assert out.columns == ["b", "P_YEAR"]
    assert select_export_columns(df, ["B", "a", "b"]).columns == ["b", "a", "P_YEAR"]


def test_masks_run_once_before_a_filter_on_their_result(spark):
    df = one_column(spark, ["meu cpf 123.456.789-09", " ", None])  # a made-up number
    masked = computed_once(df.withColumn("t", mask_all("t")), "t").where(filter_empty("t"))
    plan = masked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == len(RULES)
    assert column_values(masked) == ["meu cpf _confidential_"]


@pytest.mark.parametrize("job", [unmasked_client_names])
def test_jobs_do_not_mask_again_to_filter(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "regexp_replace" in line]


def test_preview_in_a_defined_order(spark):
    rows = preview(_sentences(spark), ["indices_id"], 2).collect()
    assert [r["indices_id"] for r in rows] == ["0", "1"]


def test_accented_dictionary_entries_are_folded_too(spark):
    dictionary = build_name_dictionary(spark, extra_names=["joão", "Pedro"])
    df = one_column(spark, ["João, documento", "PEDRO e pedrinho"])
    assert column_values(mask_names(df, ["t"], dictionary)) == ["_name_, documento", "_name_ e pedrinho"]
