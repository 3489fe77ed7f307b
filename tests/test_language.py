"""Language labels: golden lines and held-out accuracy on labelled documents."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarja.functions.language import FUNCTION_WORDS, UNDETERMINED, detect_language
from tarja.plans.texts import detect_text_language
from tests.conftest import column_values, one_column


def test_lists_do_not_overlap():
    seen = {}
    for lang, words in FUNCTION_WORDS.items():
        for w in words:
            assert w not in seen, (w, lang, seen.get(w))
            seen[w] = lang


def test_golden_lines(spark):
    df = one_column(
        spark,
        [
            "o cliente não pagou a fatura do mês",
            "the customer did not pay the bill",
            "el cliente no pagó la factura",
            "le client n'a pas payé la facture",
            "der Kunde hat die Rechnung nicht bezahlt",
            "12345 ???",
            None,
        ],
    )
    assert column_values(df.select("i", detect_language("t").alias("t"))) == [
        "pt",
        "en",
        "es",
        "fr",
        "de",
        UNDETERMINED,
        None,
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_held_out_accuracy_on_documents(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    labelled = docs.where(F.col("lang").isin(*FUNCTION_WORDS)).select("lang", detect_language("text").alias("got"))
    accuracy = labelled.select(F.avg((F.col("lang") == F.col("got")).cast("double"))).first()[0]
    assert accuracy >= 0.95


def test_transcripts_are_mostly_portuguese(spark, data_root):
    out = detect_text_language(spark, os.path.join(data_root, "sf0.01"))
    counts = {r["lang"]: r["count"] for r in out.groupBy("lang").count().collect()}
    labelled = sum(v for k, v in counts.items() if k not in (None, UNDETERMINED))
    assert counts["pt"] >= 0.95 * labelled
    assert out.count() == spark.read.parquet(os.path.join(data_root, "sf0.01", "transcripts.parquet")).count()
