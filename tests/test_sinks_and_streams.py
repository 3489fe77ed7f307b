"""Sinks, keyed merges, incremental runs and stream restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarja.plans import export, incremental
from tarja.streaming import jobs as streaming


def test_roundtrip_report_flags_changes(spark):
    src = spark.createDataFrame([("a;b", 1), ('q"', 2), ("", 3)], "t string, n int")
    same = spark.createDataFrame([("a;b", "1"), ('q"', "2"), (None, "3")], "t string, n string")
    report = export.roundtrip_report(src, same, 3).first()
    assert (report["rows_written"], report["rows_read"], report["mismatched_rows"]) == (3, 3, 0)
    changed = spark.createDataFrame([("a;b", "1"), ("q", "2")], "t string, n string")
    assert export.roundtrip_report(src, changed, 3).first()["mismatched_rows"] == 2


def test_latest_per_key_order(spark):
    df = spark.createDataFrame(
        [
            ("k", dt.datetime(2025, 1, 1), 1, "b"),
            ("k", dt.datetime(2025, 1, 2), 1, "a"),
            ("k", dt.datetime(2025, 1, 2), 3, "a"),
            ("k", dt.datetime(2025, 1, 2), 3, "c"),
            ("j", dt.datetime(2025, 1, 1), 1, None),
        ],
        "id_unico string, date_time timestamp, message_order int, text string",
    )
    got = {r["id_unico"]: r["text"] for r in incremental.latest_per_key(df, "id_unico", incremental.UPSERT_ORDER).collect()}
    assert got == {"k": "c", "j": None}


def _split_transcripts(spark, base, folder, parts=4):
    """Copy the transcripts table into several files, so a stream sees them arrive one by one."""
    table = pq.read_table(os.path.join(base, "transcripts.parquet"))
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        f = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), f)
        files.append(f)
    return files


def test_stream_anonymizer_restarts_exactly_once(spark, sf0001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    files = _split_transcripts(spark, sf0001, staged)
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    sink, ckpt = os.path.join(scratch_dir, "sink"), os.path.join(scratch_dir, "ckpt")
    freq = spark.read.parquet(os.path.join(sf0001, "name_frequencies.parquet"))
    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    streaming.start_anonymizer(spark, source, freq, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    # Restart over the same checkpoint after more files arrived.
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    streaming.start_anonymizer(spark, source, freq, sink, ckpt, max_files_per_trigger=1).awaitTermination()
    streaming.start_anonymizer(spark, source, freq, sink, ckpt).awaitTermination()
    got = spark.read.parquet(sink)
    expected = export.anonymized_rows(spark, sf0001)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0
    assert expected.exceptAll(got.select(*expected.columns)).count() == 0


def test_stream_counters_restart_without_double_counting(spark, sf0001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    files = _split_transcripts(spark, sf0001, staged)
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    os.link(files[0], os.path.join(source, "a.parquet"))
    counts = streaming.rows_by_date_counts(streaming.transcript_stream(spark, source))
    streaming.start_table_publisher(counts, out, ckpt).awaitTermination()
    for i, f in enumerate(files[1:]):
        os.link(f, os.path.join(source, f"b{i}.parquet"))
    counts = streaming.rows_by_date_counts(streaming.transcript_stream(spark, source))
    streaming.start_table_publisher(counts, out, ckpt).awaitTermination()
    got = {r["p_date"]: (r["rows"], r["null_text"]) for r in streaming.latest_published(spark, out).collect()}
    batch = spark.read.parquet(os.path.join(sf0001, "transcripts.parquet"))
    expected = {
        r["P_DATE"]: (r["rows"], r["null_text"])
        for r in batch.groupBy("P_DATE")
        .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("text").isNull(), 1)).alias("null_text"))
        .collect()
    }
    assert got == expected


def test_incremental_runs_add_each_row_once(spark, sf0001, scratch_dir):
    transcripts = spark.read.parquet(os.path.join(sf0001, "transcripts.parquet"))
    recordings = spark.read.parquet(os.path.join(sf0001, "recordings.parquet"))
    export_path = os.path.join(scratch_dir, "export")
    mark = incremental.HighWaterMark(spark, os.path.join(scratch_dir, "state"))
    ends = incremental.upload_run_ends(recordings, 3)

    def anonymize(df):
        return export.anonymized_rows(spark, sf0001, transcripts=df)

    incremental.run_increment(transcripts, recordings, anonymize, export_path, mark, ends[0])

    # The second run writes its rows, then stops before committing its mark; its repeat ends later.
    commit = mark.commit

    def stop(_):
        raise RuntimeError("stopped before the commit")

    mark.commit = stop
    with pytest.raises(RuntimeError):
        incremental.run_increment(transcripts, recordings, anonymize, export_path, mark, ends[1])
    mark.commit = commit
    assert mark.current() == ends[0]
    # Rerunning it replaces its partial output, then the last run follows.
    later = ends[1] + (ends[2] - ends[1]) / 2
    incremental.run_increment(transcripts, recordings, anonymize, export_path, mark, later)
    incremental.run_increment(transcripts, recordings, anonymize, export_path, mark, ends[2])
    assert mark.current() == ends[2]
    got = spark.read.parquet(export_path).drop("run_start")
    linked = transcripts.join(recordings.select("file"), "file", "left_semi")
    expected = export.anonymized_rows(spark, sf0001, transcripts=linked)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


def test_stream_rule_counts_restart_and_equal_batch_counts(spark, sf0001, scratch_dir):
    from tarja.operators import flags
    from tarja.sources.tables import read_table

    files = _split_transcripts(spark, sf0001, os.path.join(scratch_dir, "staged"))
    source = os.path.join(scratch_dir, "incoming")
    os.makedirs(source)
    out, ckpt = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ckpt")
    rule_list = flags.enabled_rules(read_table(spark, sf0001, "flag_rules"))

    def run():
        totals = streaming.rule_flag_totals(streaming.transcript_stream(spark, source), rule_list)
        streaming.start_table_publisher(
            totals, out, ckpt, shape=lambda b: streaming.rule_totals_as_rows(b, rule_list)
        ).awaitTermination()

    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    run()
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    run()
    got = sorted(tuple(r) for r in streaming.latest_published(spark, out).collect())
    batch = flags.rule_match_counts(read_table(spark, sf0001, "transcripts"), rule_list)
    assert got == sorted(tuple(r) for r in batch.collect())


def test_nothing_published_yet_is_a_clear_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="no batch"):
        streaming.latest_published(spark, os.path.join(scratch_dir, "never"))
