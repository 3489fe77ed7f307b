"""Audit and validation jobs: integrity, references, quality and privacy review."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.functions.hashing import sha_hex
from tarja.operators import quality
from tarja.plans.export import anonymized_rows
from tarja.session import fresh_dir
from tarja.sources.tables import read_table


def _transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "transcripts")


def hash_collision_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct id_unico values whose 12-digit truncated SHA-256 collide."""
    return quality.hash_collisions(_transcripts(spark, base_dir), "id_unico", length=12)


def hashed_join_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recordings per caller, joined on hashed caller_id on both sides.

    Recordings are counted per caller before the join, so a caller with a
    huge share of the recordings is pre-aggregated inside each task.
    """
    recordings = read_table(spark, base_dir, "recordings").where(F.col("caller_id").isNotNull())
    per_caller = recordings.groupBy(sha_hex("caller_id").alias("caller_hash")).agg(
        F.count(F.lit(1)).alias("recordings")
    )
    callers = read_table(spark, base_dir, "callers").select(sha_hex("caller_id").alias("caller_hash")).distinct()
    return per_caller.join(callers, "caller_hash", "left_semi")


def late_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load date, rows loaded after the UTC date they were spoken."""
    return quality.late_rows_report(_transcripts(spark, base_dir))


def message_order_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recording, missing and repeated message positions."""
    return quality.message_order_gaps(_transcripts(spark, base_dir))


def orphan_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files named by transcripts but missing from recordings, with their line counts."""
    return quality.orphan_references(_transcripts(spark, base_dir), read_table(spark, base_dir, "recordings"))


def quarantine_transcripts(
    transcripts: DataFrame, valid_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows onward and failing rows, with their reason, to a quarantine table.

    Both outputs are Parquet folders replaced on every run; they are returned read back.
    """
    valid, failing = quality.split_quarantine(transcripts)
    valid.write.mode("overwrite").parquet(valid_path)
    failing.write.mode("overwrite").parquet(quarantine_path)
    spark = transcripts.sparkSession
    return spark.read.parquet(valid_path), spark.read.parquet(quarantine_path)


def quarantine_invalid_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transcript rows breaking a field rule: id_unico, file and the first failing rule."""
    root = fresh_dir(spark, "quarantine_invalid_transcripts")
    _, failing = quarantine_transcripts(
        _transcripts(spark, base_dir), os.path.join(root, "valid"), os.path.join(root, "quarantine")
    )
    return failing.select("id_unico", "file", "reason")


def text_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load date: rows and null, blank, whitespace-only and very long texts."""
    return quality.text_quality_summary(_transcripts(spark, base_dir))


def text_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 text length per load year and month."""
    return quality.text_length_quantiles(_transcripts(spark, base_dir))


def privacy_review_sample(
    spark: SparkSession, base_dir: str, fraction: float = 0.001, seed: int = 20260101
) -> DataFrame:
    """A Bernoulli sample of anonymized export rows for manual review.

    Rows are drawn from the scan before anonymizing: masking is row-local and
    uses no data-derived dictionary, so sampling first gives the same rows for
    a thousandth of the masking work. A row is drawn by a hash of the seed and its
    place in its file, so the same seed gives the same sample on any cluster.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    sampled = _transcripts(spark, base_dir).where(F.pmod(place, F.lit(10**9)) < int(fraction * 10**9))
    return anonymized_rows(spark, base_dir, transcripts=sampled)


# What a privacy reviewer looks for in anonymized text that the masks do not cover.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
IPV4_PATTERN = r"(?<![0-9.])\d{1,3}(\.\d{1,3}){3}(?![0-9.])"
DIGIT_RUN_PATTERN = r"[0-9]{8,}"
OTHER_DIGIT_PATTERN = r"[\p{Nd}&&[^0-9]]"


def residue_counts(anonymized: DataFrame, key: str = "file", text: str = "text") -> DataFrame:
    """Per ``key``: rows, and rows whose anonymized text still holds each kind of residue."""
    t = F.col(text)
    return anonymized.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(t.rlike(EMAIL_PATTERN), 1)).alias("with_email"),
        F.count(F.when(t.rlike(IPV4_PATTERN), 1)).alias("with_ipv4"),
        F.count(F.when(t.rlike(DIGIT_RUN_PATTERN), 1)).alias("with_digit_run"),
        F.count(F.when(t.rlike(OTHER_DIGIT_PATTERN), 1)).alias("with_other_digits"),
    )


def pii_residue_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per recording, anonymized lines still holding e-mails, IPv4 addresses or long digit runs."""
    return residue_counts(anonymized_rows(spark, base_dir).select("file", "text"))


# Reference SQL (DuckDB, tables as views) for the audits that SQL can state exactly.
HASH_COLLISIONS_SQL = """
WITH d AS (SELECT DISTINCT id_unico AS v FROM transcripts WHERE id_unico IS NOT NULL),
     h AS (SELECT substr(sha256(v), 1, 12) AS h, v FROM d)
SELECT h, list_sort(list(v)) AS id_values FROM h GROUP BY h HAVING count(*) >= 2
"""

RECORDINGS_PER_HASHED_CALLER_SQL = """
WITH c AS (SELECT DISTINCT sha256(CAST(caller_id AS VARCHAR)) AS caller_hash FROM callers)
SELECT sha256(CAST(r.caller_id AS VARCHAR)) AS caller_hash, count(*)::BIGINT AS recordings
FROM recordings r JOIN c ON sha256(CAST(r.caller_id AS VARCHAR)) = c.caller_hash
WHERE r.caller_id IS NOT NULL
GROUP BY 1
"""

LATE_ROWS_SQL = """
WITH t AS (SELECT P_DATE, CAST(timezone('UTC', date_time) AS DATE) AS spoken FROM transcripts)
SELECT P_DATE AS p_date, count(*)::BIGINT AS late_rows, max(date_diff('day', spoken, P_DATE))::INTEGER AS max_lag_days
FROM t WHERE P_DATE > spoken GROUP BY P_DATE
"""

MESSAGE_ORDER_GAPS_SQL = """
WITH p AS (SELECT file, message_order, count(*) AS n FROM transcripts GROUP BY file, message_order),
     f AS (SELECT file, max(message_order) AS max_order, count(*) AS positions,
                  count(*) FILTER (WHERE message_order >= 1) AS in_range,
                  count(*) FILTER (WHERE n >= 2) AS repeated
           FROM p GROUP BY file)
SELECT file, max_order::INTEGER AS max_order, positions::BIGINT AS positions,
       greatest(max_order - in_range, 0)::BIGINT AS missing, repeated::BIGINT AS repeated
FROM f WHERE greatest(max_order - in_range, 0) > 0 OR repeated > 0
"""

ORPHAN_TRANSCRIPTS_SQL = """
SELECT t.file, count(*)::BIGINT AS rows FROM transcripts t
WHERE NOT EXISTS (SELECT 1 FROM recordings r WHERE r.file = t.file)
GROUP BY t.file
"""

QUARANTINE_SQL = """
SELECT id_unico, file, reason FROM (
  SELECT id_unico, file, CASE
    WHEN prob_1 IS NOT NULL AND (isnan(prob_1) OR prob_1 < 0 OR prob_1 > 1) THEN 'bad_confidence'
    WHEN time_speaker IS NOT NULL AND (isnan(time_speaker) OR time_speaker < 0) THEN 'bad_offset'
    WHEN time_speaker_hour IS NULL OR NOT regexp_full_match(time_speaker_hour, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN 'bad_offset_format'
    WHEN year(P_DATE) <> P_YEAR OR month(P_DATE) <> P_MONTH OR day(P_DATE) <> P_DAY THEN 'date_parts_mismatch'
    WHEN message_order < 1 THEN 'bad_order'
  END AS reason
  FROM transcripts
) WHERE reason IS NOT NULL
"""

TEXT_QUALITY_SQL = """
SELECT P_DATE AS p_date, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE text IS NULL)::BIGINT AS null_text,
       count(*) FILTER (WHERE text = '' OR text = ' ')::BIGINT AS blank_text,
       count(*) FILTER (WHERE text <> '' AND text <> ' ' AND regexp_full_match(text, '[ \\t\\r\\n]+'))::BIGINT
         AS whitespace_only,
       count(*) FILTER (WHERE length(text) > 5000)::BIGINT AS long_text
FROM transcripts GROUP BY P_DATE
"""
