"""Recipe validation, step planning and the anonymizer's fixed step order."""

from __future__ import annotations

import hashlib
import json
import os

import pytest
from pyspark.sql import functions as F

from tarja.operators.anonymize import anonymize
from tarja.plans.export import example_recipe, run_recipe


def _body(**steps):
    return {"path": "out", "export": {"columns": ["text"]}, "anonymizer": {"steps": steps}}


VALID = [
    example_recipe(),
    {"path_file": "x", "export": {"columns": ["a"]}},
    _body(remove_names={"columns": ["text"], "most_frequent": None, "extra_names": [], "client_name_column": ""}),
    _body(hash_columns={"columns": []}),
]
INVALID = [
    "{not json",
    "[1, 2]",
    {"export": {"columns": ["a"]}},
    {"path": 3, "export": {"columns": ["a"]}},
    {"path": "x", "export": {"columns": []}},
    {"path": "x", "export": {"columns": ["a", 1]}},
    {"path": "x", "export": {"columns": ["a"]}, "extra": 1},
    {"rawing": {"path": "x", "export": {"columns": ["a"]}}, "path": "y"},
    {"path": "x", "export": {"columns": ["a"]}, "anonymizer": {}},
    {"path": "x", "export": {"columns": ["a"]}, "anonymizer": {"steps": {}, "other": 1}},
    _body(remove_telefone_number={"columns": ["text"]}),
    _body(remove_car_info={"columns": "text"}),
    _body(remove_names={"columns": ["text"], "most_frequent": -5}),
    _body(remove_names={"columns": ["text"], "most_frequent": True}),
    _body(remove_names={"columns": ["text"], "most_frequent": 4.5}),
    _body(remove_names={"columns": ["text"], "extra_names": ["a", None]}),
    _body(remove_names={"columns": ["text"], "client_name_column": None}),
]


def _rows(spark):
    # Invented identifiers and names, made up for the test.
    return spark.createDataFrame(
        [
            ("1", "João, documento 123.456.789-09", "Ana Lima", "2025-01-01"),
            ("2", "ana lima ligou de (11) 91234-5678", "ANA LIMA", "2025-01-02"),
            ("3", None, None, "2025-01-03"),
        ],
        "id_unico string, text string, client_name string, P_DATE string",
    ).withColumn("P_DATE", F.to_date("P_DATE"))


def test_no_table_gives_no_result(scratch_dir):
    assert run_recipe(None, example_recipe(), None, output_path=os.path.join(scratch_dir, "none")) is None


def test_example_recipe_end_to_end(spark, scratch_dir):
    freq = spark.createDataFrame([("JOAO", 10)], "first_name string, frequency_total bigint")
    df = _rows(spark).withColumn("P_YEAR", F.lit(2025)).drop("client_name")
    out = os.path.join(scratch_dir, "export")
    result = run_recipe(df, example_recipe(), freq, output_path=out)
    assert result.rows_written == 3
    back = spark.read.options(sep=";", header=True, multiLine=True, escape='"').csv(out)
    assert back.columns == ["id_unico", "text", "p_date", "p_year"]
    texts = {r["id_unico"]: r["text"] for r in back.collect()}
    assert texts["1"] == "_name_, documento _confidential_"


def test_cli_runs_a_recipe_and_a_job(spark, sf0001, scratch_dir, capsys):
    from tarja.cli import main

    recipe = os.path.join(scratch_dir, "recipe.json")
    with open(recipe, "w", encoding="utf-8") as fh:
        json.dump(example_recipe(), fh)
    out = os.path.join(scratch_dir, "export")
    assert main(["run", "--recipe", recipe, "--tables", sf0001, "--output", out]) == 0
    assert '"rows_written": 614' in capsys.readouterr().out
    report = os.path.join(scratch_dir, "late")
    assert main(["job", "late_rows_report", "--tables", sf0001, "--output", report]) == 0
    assert spark.read.parquet(report).columns == ["p_date", "late_rows", "max_lag_days"]
