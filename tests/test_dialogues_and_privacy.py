"""Dialogues, word clouds, erasure and the recording join, against plain models."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pandas as pd
import pytest
from tarja.plans import dictionary, export, privacy
from tarja.sources.tables import read_table
from tarja.streaming import jobs as streaming
from tests.test_keywords import scan_model
from tests.test_models import by_key, fold, model_mask_all, scan_matches, top_dictionary_model

FOLDERS = ["sf0.001", "odd"]


def read(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def masked(values, entries):
    return [scan_model(fold(model_mask_all(t)), entries) for t in values]


def caller_hashes(recordings):
    return [None if pd.isna(c) else hashlib.sha256(str(int(c)).encode()).hexdigest() for c in recordings.caller_id]


def test_erasure_empties_whole_dates(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export")
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("a", 2), ("c", 3)], "file string, load_date int")
    privacy.sinks.write_partitioned(rows, path, ["load_date"])
    files = spark.createDataFrame([("a",)], "file string")
    assert privacy.erase_files(spark, path, files) == 2
    assert privacy.erase_files(spark, path, files) == 0
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("b", 1), ("c", 3)]


def test_recording_join_survives_restarts_in_any_order(spark, data_root, scratch_dir):
    base = f"{data_root}/sf0.001"
    sources = {name: os.path.join(scratch_dir, name) for name in ("transcripts", "recordings")}
    halves = {name: read_table(spark, base, name).randomSplit([0.5, 0.5], 7) for name in sources}
    sink, checkpoint = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "checkpoint")
    # Lines come before half of their recordings, and the other half before its lines.
    for transcripts, recordings in ((halves["transcripts"][0], halves["recordings"][0]), (halves["transcripts"][1], halves["recordings"][1])):
        transcripts.write.mode("append").parquet(sources["transcripts"])
        recordings.write.mode("append").parquet(sources["recordings"])
        lines = streaming.transcript_stream(spark, sources["transcripts"])
        calls = streaming.recording_stream(spark, sources["recordings"])
        streaming.start_recording_join(lines, calls, None, sink, checkpoint).awaitTermination()
    whole = streaming.lines_with_recordings(read_table(spark, base, "transcripts"), read_table(spark, base, "recordings"), None)
    got = spark.read.schema(whole.schema).parquet(sink)
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0


def test_directory_names_are_all_masked(spark, data_root):
    base = f"{data_root}/sf0.001"
    noted = {fold(n).lower().strip(" \t\n\x0b\f\r") for n in read(base, "client_directory").full_name.dropna()} - {""}
    assert len(noted) > 50_000
    src = read(base, "transcripts")
    # Only entries that occur in some text can match, so the slow model needs no others.
    everything = "\n".join(fold(t).lower() for t in src.text)
    present = [n for n in noted if n in everything]
    src = src.assign(text=[scan_model(fold(t), present) for t in src.text])
    got = dictionary.directory_names_masked(spark, base).toPandas()
    assert by_key(got, "id_unico", "text") == by_key(src, "id_unico", "text")


@pytest.mark.parametrize("folder", FOLDERS)
def test_anonymized_table_matches_model(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    src = read(base, "transcripts")
    clients = {fold(n).lower().strip(" \t\n\x0b\f\r") for n in src.client_name.dropna()} - {""}
    entries = sorted(clients | set(top_dictionary_model(base)))
    digest = lambda v: None if v is None else hashlib.sha256(v.encode()).hexdigest()
    expected = Counter(zip(map(digest, src.id_unico), src.file, masked(src.text, entries), map(digest, src.client_name)))
    got = export.anonymize_table(spark, base)
    assert got.columns == list(src.columns)
    assert Counter(map(tuple, got.select("id_unico", "file", "text", "client_name").collect())) == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_text_names_stay_within_bounds(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    entries = top_dictionary_model(base)
    exact = Counter(name for t in read(base, "transcripts").text for name in scan_matches(fold(t), entries))
    least = sorted(exact.values(), reverse=True)[:100][-1]
    got = {r["name"]: r["approx_hits"] for r in dictionary.top_text_names(spark, base).collect()}
    assert len(got) == min(100, len(exact))
    for name, hits in got.items():
        assert abs(hits - exact[name]) <= 0.01 * exact[name] and exact[name] >= 0.98 * least
