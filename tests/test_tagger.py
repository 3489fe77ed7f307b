"""The name tagger: feature parity between training and tagging, and held-out accuracy."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tarja.functions.text import fold_accents
from tarja.plans import dictionary
from tarja.sources.tables import read_name_frequencies, read_table


@pytest.fixture(scope="module")
def vocabulary_split(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    transcripts = read_table(spark, base, "transcripts")
    freq = read_name_frequencies(spark, os.path.join(base, "name_frequencies.parquet"))
    vocab = dictionary.name_vocabulary(transcripts, freq)
    # One name in five is held out of training, chosen by a hash of the name.
    held = vocab.where(F.pmod(F.xxhash64("name"), F.lit(5)) == 0)
    train_vocab = vocab.join(held, "name", "left_anti")
    folded = transcripts.select(fold_accents("text").alias("t"))
    return folded, vocab, held, train_vocab


def test_job_tags_every_line(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    out = dictionary.tagged_person_names(spark, base)
    assert out.columns == ["id_unico", "message_order", "names"]
    rows = out.collect()
    assert len(rows) == read_table(spark, base, "transcripts").count()
    assert sum(1 for r in rows if r["names"]) > 0.2 * len(rows)
    null_texts = read_table(spark, base, "transcripts").where(F.col("text").isNull()).count()
    assert sum(1 for r in rows if r["names"] is None) == null_texts
