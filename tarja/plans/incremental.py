"""Incremental exports: keyed merges, partition-replacing writes and high-water-mark runs."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.plans.export import anonymized_rows
from tarja.session import fresh_dir
from tarja.sources import sinks
from tarja.sources.tables import read_table

EXPORT_PARTITIONS = ["p_year", "p_month", "p_day"]


def latest_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the row with the largest ``order`` values, compared in turn.

    A max over a struct is a combinable aggregate, so even a key holding a large
    share of the rows is reduced inside each task before the shuffle.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"best.{c}").alias(c) for c in df.columns if c != key]).select(
        *df.columns
    )


UPSERT_ORDER = ["date_time", "message_order", "text"]


def upsert_batches(target: sinks.KeyedTable, batches: list[DataFrame]) -> DataFrame:
    """Merge each batch, reduced to one row per key, into ``target``; return the result."""
    for batch in batches:
        target.merge(latest_per_key(batch, target.key, UPSERT_ORDER))
    return target.read()


def upsert_anonymized_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anonymized rows merged by id_unico in two batches split at a load date."""
    rows = anonymized_rows(spark, base_dir)
    cut = F.lit(dt.date(2025, 10, 1))
    first = rows.where(F.col("p_date") < cut)
    second = rows.where(F.coalesce(F.col("p_date") >= cut, F.lit(True)))
    target = sinks.KeyedTable(spark, fresh_dir(spark, "upsert_anonymized_transcripts"), "id_unico")
    return upsert_batches(target, [first, second])


def export_partitioned_parquet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Anonymized rows written as Parquet folders by p_year, p_month, p_day, read back."""
    path = fresh_dir(spark, "export_partitioned_parquet")
    sinks.write_partitioned(anonymized_rows(spark, base_dir), path, EXPORT_PARTITIONS)
    back = spark.read.parquet(path)
    return back.select(*anonymized_rows_columns(back))


def anonymized_rows_columns(df: DataFrame) -> list[str]:
    order = [
        "id_unico",
        "file",
        "prob_1",
        "time_speaker",
        "locutor",
        "text",
        "p_date",
        "time_speaker_hour",
        "interlocutor",
        "date_time",
        "message_order",
        "p_year",
        "p_month",
        "p_day",
    ]
    return [c for c in order if c in df.columns]


EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)


def microseconds(moment: dt.datetime) -> int:
    """Microseconds since 1970 in UTC; a moment without a zone is local time, as collected rows have it."""
    return (moment.astimezone(dt.UTC) - EPOCH) // dt.timedelta(microseconds=1)


class HighWaterMark:
    """The last committed upload time of an incremental export, kept in small marker files.

    Each commit adds a new marker named by its sequence number; the current
    mark is the one with the highest number, so committing never rewrites or
    removes a file.
    """

    PREFIX = "_mark_"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def _fs(self):
        conf = self.spark._jsc.hadoopConfiguration()
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.folder).getFileSystem(conf)

    def _marks(self) -> list[tuple[int, str]]:
        fs = self._fs()
        root = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if name.startswith(self.PREFIX):
                out.append((int(name[len(self.PREFIX):]), st.getPath().toString()))
        return sorted(out)

    def current(self) -> dt.datetime | None:
        marks = self._marks()
        if not marks:
            return None
        stream = self._fs().open(self.spark._jvm.org.apache.hadoop.fs.Path(marks[-1][1]))
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            value = json.loads(reader.readLine())["uploaded_at_us"]
        finally:
            stream.close()
        return (EPOCH + dt.timedelta(microseconds=value)).astimezone().replace(tzinfo=None)

    def commit(self, mark: dt.datetime) -> None:
        seq = (self._marks()[-1][0] + 1) if self._marks() else 1
        path = self.spark._jvm.org.apache.hadoop.fs.Path(os.path.join(self.folder, f"{self.PREFIX}{seq:08d}"))
        out = self._fs().create(path, False)
        try:
            out.write(bytearray(json.dumps({"uploaded_at_us": microseconds(mark)}).encode("utf-8")))
        finally:
            out.close()


def run_increment(
    transcripts: DataFrame,
    recordings: DataFrame,
    anonymize,
    export_path: str,
    mark: HighWaterMark,
    end: dt.datetime,
) -> int:
    """Anonymize the transcripts of recordings uploaded in (mark, end] and append them.

    The rows of one run land in a ``run_start=...`` partition named by the mark
    they start from, written with dynamic overwrite. Every repeat of a run that stopped before
    its commit starts from the same mark, so it replaces the partial output even
    if it now ends later. The mark is committed only after the write.
    """
    start = mark.current()
    window = recordings.where(F.col("uploaded_at") <= F.lit(end))
    if start is not None:
        window = window.where(F.col("uploaded_at") > F.lit(start))
    new_rows = transcripts.join(window.select("file").distinct(), "file", "left_semi")
    out = anonymize(new_rows).withColumn("run_start", F.lit("first" if start is None else f"us{microseconds(start)}"))
    written = sinks.write_partitioned(out, export_path, ["run_start"])
    mark.commit(end)
    return written


def upload_run_ends(recordings: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs`` evenly spaced run end points covering the whole upload span."""
    bounds = recordings.agg(F.min("uploaded_at").alias("lo"), F.max("uploaded_at").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    step = (hi - lo) / runs
    ends = [lo + step * (i + 1) for i in range(runs - 1)]
    return ends + [hi]


def incremental_anonymize_new_recordings(spark: SparkSession, base_dir: str, runs: int = 4) -> DataFrame:
    """Several incremental runs over the upload span, appending to one export; read back."""
    root = fresh_dir(spark, "incremental_anonymize_new_recordings")
    export_path = os.path.join(root, "export")
    mark = HighWaterMark(spark, os.path.join(root, "state"))
    transcripts = read_table(spark, base_dir, "transcripts")
    recordings = read_table(spark, base_dir, "recordings")
    for end in upload_run_ends(recordings, runs):
        run_increment(
            transcripts,
            recordings,
            lambda df: anonymized_rows(spark, base_dir, transcripts=df),
            export_path,
            mark,
            end,
        )
    back = spark.read.parquet(export_path)
    return back.select(*anonymized_rows_columns(back))
