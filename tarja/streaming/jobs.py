"""Structured Streaming versions of the anonymizer and its counters.

Sources are folders of Parquet files read with a declared schema; progress and
aggregation state live in a checkpoint folder, so a stopped query restarts
where it left off. The anonymizer appends to a Parquet file sink, whose commit
log makes the output exactly-once across restarts. Counters keep their running
totals in the state store and publish the whole table after each batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarja.functions import rules
from tarja.functions.hashing import sha_hex
from tarja.functions.keywords import keyword_pattern, replace_keywords
from tarja.functions.text import fold_accents
from tarja.operators import flags
from tarja.operators.columns import lowercase_columns, select_export_columns
from tarja.operators.names import build_name_dictionary, top_name_list
from tarja.plans.export import EXAMPLE_EXPORT_COLUMNS
from tarja.session import fresh_dir
from tarja.sources.tables import RECORDINGS, TRANSCRIPTS, read_name_frequencies, read_table, table_path

MAX_STREAM_DICTIONARY = 50_000
# Files in one micro-batch; a backlog of more becomes several batches.
FILES_PER_BATCH = 1_000


def transcript_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Transcript files arriving under ``source``, read with the declared schema."""
    return spark.readStream.schema(TRANSCRIPTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def fixed_name_pattern(dictionary: DataFrame, max_entries: int = MAX_STREAM_DICTIONARY) -> str | None:
    """Compile a dictionary fixed at stream start; it must fit a pattern."""
    names = [r[0] for r in dictionary.limit(max_entries + 1).collect()]
    if len(names) > max_entries:
        raise ValueError("a streaming dictionary must fit in one pattern")
    return keyword_pattern(names)


def masked_text(stream: DataFrame, name_pattern: str | None) -> DataFrame:
    """Mask identifiers, then names, in ``text``; null becomes ''.

    Each step is a column of its own: folding names its input several times, and in one
    expression every mask would run again for each.
    """
    masked = stream.withColumn("text", rules.mask_all("text")).withColumn("text", fold_accents("text"))
    return masked.withColumn("text", replace_keywords("text", name_pattern))


def anonymize_stream(stream: DataFrame, name_pattern: str | None) -> DataFrame:
    """Export rows of the example recipe: masks, then names, on ``text``."""
    return select_export_columns(masked_text(lowercase_columns(stream), name_pattern), EXAMPLE_EXPORT_COLUMNS)


def start_anonymizer(
    spark: SparkSession,
    source: str,
    frequencies: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int = FILES_PER_BATCH,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start the streaming anonymizer appending Parquet files to ``sink``.

    ``partitions`` spreads each micro-batch over that many tasks before the
    masking, for sources whose files are few and large; many small files need
    no redistribution.
    """
    pattern = fixed_name_pattern(build_name_dictionary(spark, top_name_list(frequencies, 4000)))
    stream = transcript_stream(spark, source, max_files_per_trigger)
    if partitions:
        stream = stream.repartition(partitions)
    out = anonymize_stream(stream, pattern)
    writer = out.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def recording_stream(spark: SparkSession, source: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Recording metadata files arriving under ``source``, read with the declared schema."""
    return spark.readStream.schema(RECORDINGS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)


def lines_with_recordings(transcripts: DataFrame, recordings: DataFrame, name_pattern: str | None) -> DataFrame:
    """Masked transcript lines with the queue, channel and hashed caller of their recording.

    Both sides may be streams. Either may come first by any delay, so waiting rows stay in
    the checkpointed state without an end; text is masked before it gets there.
    """
    lines = masked_text(transcripts.select("id_unico", "file", "message_order", "text"), name_pattern)
    calls = recordings.select(F.col("file").alias("_file"), "queue", "channel", sha_hex("caller_id").alias("caller_hash"))
    return lines.join(calls, F.col("file") == F.col("_file")).drop("_file")


def start_recording_join(
    transcripts: DataFrame, recordings: DataFrame, name_pattern: str | None, sink: str, checkpoint: str
) -> StreamingQuery:
    """Append joined lines to the Parquet files of ``sink`` until both sources are read."""
    joined = lines_with_recordings(transcripts, recordings, name_pattern)
    writer = joined.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return writer.trigger(availableNow=True).start(sink)


def rows_by_date_counts(stream: DataFrame) -> DataFrame:
    """Running rows, null texts and latest spoken time per load date; no row is dropped as late."""
    return stream.groupBy(F.col("P_DATE").alias("p_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("text").isNull(), 1)).alias("null_text"),
        F.max("date_time").alias("last_spoken"),
    )


def rule_flag_totals(stream: DataFrame, rule_list: list[flags.FlagRule]) -> DataFrame:
    """Running per-rule match totals, as one row of counters."""
    t = F.col("text")
    aggs = [F.count(F.when(t.isNull(), 1)).alias("null_text")]
    aggs += [F.count(F.when(flags.rule_match(t, group[0]), 1)).alias(f"r{i}") for i, group in enumerate(flags.rules_by_pattern(rule_list))]
    return stream.agg(*aggs)


def rule_totals_as_rows(totals: DataFrame, rule_list: list[flags.FlagRule]) -> DataFrame:
    entries = F.array(
        *[
            F.struct(
                F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                F.lit(r.topic).cast("string").alias("topic"),
                F.col(f"r{i}").cast("bigint").alias("matched_rows"),
                F.col("null_text").cast("bigint").alias("null_text_rows"),
            )
            for i, group in enumerate(flags.rules_by_pattern(rule_list))
            for r in group
        ]
    )
    return totals.select(F.inline(entries))


def start_table_publisher(
    counts: DataFrame, target: str, checkpoint: str, shape=None, available_now: bool = True
) -> StreamingQuery:
    """Keep aggregated counts in checkpointed state and publish the whole table after each batch.

    Each batch writes a complete copy into a folder named by its batch id, so a
    batch replayed after a restart rewrites its own folder and readers take the
    highest one.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(os.path.join(target, f"batch={batch_id:010d}"))

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def latest_published(spark: SparkSession, target: str) -> DataFrame:
    """The most recent complete table written by :func:`start_table_publisher`."""
    conf = spark._jsc.hadoopConfiguration()
    root = spark._jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(conf)
    batches = []
    if fs.exists(root):
        batches = sorted(st.getPath().getName() for st in fs.listStatus(root) if st.getPath().getName().startswith("batch="))
    if not batches:
        raise FileNotFoundError(f"no batch has been published under {target} yet")
    return spark.read.parquet(os.path.join(target, batches[-1]))


# --- jobs over the given tables ------------------------------------------------


def file_stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a glob matching only it.

    A file source lists a folder for new files; a table stored as one file is
    turned into a one-file glob (its last character bracketed) so it can be
    replayed as a stream too.
    """
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def _source(spark: SparkSession, base_dir: str) -> str:
    return file_stream_path(spark, table_path(base_dir, "transcripts"))


def _work(spark: SparkSession, name: str) -> str:
    return fresh_dir(spark, name)


def stream_anonymize_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the transcripts files through the anonymizer into a Parquet sink; read the sink."""
    root = _work(spark, "stream_anonymize_transcripts")
    sink = os.path.join(root, "sink")
    freq = read_name_frequencies(spark, table_path(base_dir, "name_frequencies"))
    # Only a source that reads as fewer tasks than there are cores is spread out.
    cores = spark.sparkContext.defaultParallelism
    small = read_table(spark, base_dir, "transcripts").rdd.getNumPartitions() < cores
    q = start_anonymizer(
        spark,
        _source(spark, base_dir),
        freq,
        sink,
        os.path.join(root, "checkpoint"),
        partitions=cores if small else None,
    )
    q.awaitTermination()
    return spark.read.schema(
        anonymize_stream(transcript_stream(spark, _source(spark, base_dir)), None).schema
    ).parquet(sink)


def stream_join_recordings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Join the transcripts and recordings streams into a Parquet sink; read the sink."""
    root = _work(spark, "stream_join_recordings")
    frequencies = read_name_frequencies(spark, table_path(base_dir, "name_frequencies"))
    calls = recording_stream(spark, file_stream_path(spark, table_path(base_dir, "recordings")))
    lines = transcript_stream(spark, _source(spark, base_dir))
    pattern = fixed_name_pattern(build_name_dictionary(spark, top_name_list(frequencies, 4000)))
    sink = os.path.join(root, "sink")
    start_recording_join(lines, calls, pattern, sink, os.path.join(root, "checkpoint")).awaitTermination()
    return spark.read.schema(lines_with_recordings(lines, calls, None).schema).parquet(sink)


def stream_rows_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running row and null-text counts per load date over the transcripts stream."""
    root = _work(spark, "stream_rows_by_date")
    counts = rows_by_date_counts(transcript_stream(spark, _source(spark, base_dir)))
    q = start_table_publisher(counts, os.path.join(root, "out"), os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return latest_published(spark, os.path.join(root, "out"))


def stream_rule_flag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running per-rule match counts over the transcripts stream, rules fixed at start."""
    root = _work(spark, "stream_rule_flag_counts")
    rule_list = flags.enabled_rules(read_table(spark, base_dir, "flag_rules"))
    if not rule_list:
        return spark.createDataFrame([], "rule_id bigint, topic string, matched_rows bigint, null_text_rows bigint")
    totals = rule_flag_totals(transcript_stream(spark, _source(spark, base_dir)), rule_list)
    q = start_table_publisher(
        totals,
        os.path.join(root, "out"),
        os.path.join(root, "checkpoint"),
        shape=lambda b: rule_totals_as_rows(b, rule_list),
    )
    q.awaitTermination()
    return latest_published(spark, os.path.join(root, "out"))


# Reference SQL (DuckDB, tables as views): the stream's counts equal these over the whole table.
ROWS_BY_DATE_SQL = """
SELECT P_DATE AS p_date, count(*)::BIGINT AS rows, count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_text,
       max(date_time) AS last_spoken
FROM transcripts GROUP BY P_DATE
"""
