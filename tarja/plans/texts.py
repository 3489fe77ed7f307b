"""Text jobs over transcripts: single masks, folding, cleaning, flags and mask statistics.

Each job takes the folder holding the tables and returns a lazy DataFrame.
Row-local work (regular expressions, folding) runs inside each task; only the
reports shuffle, after pre-aggregating per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.functions import rules
from tarja.functions.language import detect_language, detection_confidence
from tarja.functions.text import filter_empty, fold_accents, remove_words
from tarja.operators import flags, noise
from tarja.operators.columns import computed_once, lowercase_columns, preview, select_export_columns, table_shape
from tarja.operators.quality import dedupe_rows
from tarja.session import spread
from tarja.sources.tables import read_table

SHAPE_TABLES = (
    "transcripts",
    "recordings",
    "callers",
    "sentences",
    "name_frequencies",
    "noise_words",
    "flag_rules",
    "recipes",
)


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "transcripts").select("id_unico", "text"))


def _masked_text(spark: SparkSession, base_dir: str, names: tuple[str, ...]) -> DataFrame:
    df = _texts(spark, base_dir)
    return df.select("id_unico", rules.mask_rules(F.col("text"), names).alias("text"))


def masked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """id_unico and text with CPF, CNPJ and RG numbers masked."""
    return _masked_text(spark, base_dir, rules.DOCUMENT_RULES)


def masked_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """id_unico and text with mobile and landline numbers masked."""
    return _masked_text(spark, base_dir, rules.PHONE_RULES)


def masked_postal_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """id_unico and text with CEP postal codes masked."""
    return _masked_text(spark, base_dir, rules.POSTAL_RULES)


def masked_plates(spark: SparkSession, base_dir: str) -> DataFrame:
    """id_unico and text with licence plates masked."""
    return _masked_text(spark, base_dir, rules.PLATE_RULES)


def masked_all_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """id_unico and text with all seven identifier rules applied in order."""
    return _masked_text(spark, base_dir, tuple(n for n, _ in rules.RULES))


def folded_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """id_unico and text folded to accent-free form; null becomes ''."""
    df = _texts(spark, base_dir)
    return df.select("id_unico", fold_accents("text").alias("text"))


def _noise_words(spark: SparkSession, base_dir: str) -> list[str]:
    return noise.noise_word_list(read_table(spark, base_dir, "noise_words"))


def text_without_noise_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """id_unico and text with the Portuguese noise words and fixed noise patterns deleted."""
    words = _noise_words(spark, base_dir)
    df = _texts(spark, base_dir)
    return remove_words(df, "text", words)


def clean_transcript_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded text without noise words; rows left '' or one space are dropped."""
    words = _noise_words(spark, base_dir)
    df = _texts(spark, base_dir)
    cleaned = remove_words(df.withColumn("text", fold_accents("text")), "text", words)
    return computed_once(cleaned, "text").where(filter_empty("text"))


def effective_noise_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Portuguese noise words a cleaning run deletes, with first addition and position."""
    return noise.effective_noise_words(read_table(spark, base_dir, "noise_words"))


def non_empty_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """id_unico and text of rows whose text is not null, '' or one space."""
    return read_table(spark, base_dir, "transcripts").where(filter_empty("text")).select("id_unico", "text")


def lowercased_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transcripts with every column name lower-cased."""
    return lowercase_columns(read_table(spark, base_dir, "transcripts"))


def export_projection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The example export list (one name absent from the table) projected onto transcripts."""
    cols = [
        "id_unico",
        "file",
        "prob_1",
        "time_speaker",
        "locutor",
        "text",
        "P_DATE",
        "time_speaker_hour",
        "interlocutor",
        "date_time",
        "message_order",
        "missing_col",
    ]
    return select_export_columns(read_table(spark, base_dir, "transcripts"), cols)


def transcripts_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 transcript rows by id_unico, date_time and message_order."""
    return preview(read_table(spark, base_dir, "transcripts"), ["id_unico", "date_time", "message_order"], 20)


def distinct_transcript_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transcripts without exact re-delivered copies."""
    return dedupe_rows(read_table(spark, base_dir, "transcripts"))


def table_shapes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count, column count and column names of each input table, as stored."""
    shapes = None
    for name in SHAPE_TABLES:
        df = spark.read.parquet(f"{base_dir}/{name}.parquet")
        one = table_shape(df, name)
        shapes = one if shapes is None else shapes.unionByName(one)
    return shapes


def pattern_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transcript line with the ascending ids of the enabled rules matching its text."""
    rule_list = flags.enabled_rules(read_table(spark, base_dir, "flag_rules"))
    df = spread(read_table(spark, base_dir, "transcripts").select("id_unico", "message_order", "text"))
    return df.select("id_unico", "message_order", flags.matched_rule_ids(F.col("text"), rule_list).alias("matched_rule_ids"))


def rule_match_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per enabled rule, lines its pattern matches and lines with null text."""
    rule_list = flags.enabled_rules(read_table(spark, base_dir, "flag_rules"))
    df = spread(read_table(spark, base_dir, "transcripts").select("text"))
    return flags.rule_match_counts(df, rule_list)


# --- mask statistics -----------------------------------------------------------


def mask_counts_per_rule(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replacements and changed rows per identifier rule, rules applied in sequence."""
    df = _texts(spark, base_dir).select("text")
    # One column per stage, so each rule runs once and both counts read it.
    staged = df.select(F.col("text").alias("s0"))
    for i, (name, _) in enumerate(rules.RULES, start=1):
        staged = staged.withColumn(f"s{i}", rules.mask_rule(F.col(f"s{i - 1}"), name))
    aggs = []
    for i, (name, _) in enumerate(rules.RULES, start=1):
        before, after = F.col(f"s{i - 1}"), F.col(f"s{i}")
        aggs.append(F.sum(F.regexp_count(before, F.lit(rules.rule_pattern(name)))).alias(f"rep{i}"))
        aggs.append(F.count(F.when(before != after, 1)).alias(f"chg{i}"))
    totals = staged.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("rule_order"),
                F.lit(name).alias("rule"),
                F.coalesce(F.col(f"rep{i}"), F.lit(0)).cast("bigint").alias("replacements"),
                F.col(f"chg{i}").cast("bigint").alias("rows_changed"),
            )
            for i, (name, _) in enumerate(rules.RULES, start=1)
        ]
    )
    return totals.select(F.inline(entries))


def confidential_mentions_by_speaker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per speaker: rows, rows the masks newly marked, and placeholders the masks added."""
    df = spread(read_table(spark, base_dir, "transcripts").select("locutor", "text"))
    raw = F.coalesce(F.col("text"), F.lit(""))
    masked = F.coalesce(rules.mask_all("text"), F.lit(""))
    placeholder = F.lit(rules.CONFIDENTIAL)
    per_row = df.select(
        "locutor",
        F.regexp_count(raw, placeholder).alias("before"),
        F.regexp_count(masked, placeholder).alias("after"),
    )
    return per_row.groupBy("locutor").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when((F.col("after") > 0) & (F.col("before") == 0), 1)).alias("rows_masked"),
        F.sum(F.col("after") - F.col("before")).cast("bigint").alias("placeholders"),
    )


def pii_density_by_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per queue and month, the share of lines in which the identifier masks changed something.

    Lines are counted per (file, year, month) before joining recordings, so
    the join carries one row per recording and month, not one per line.
    """
    t = spread(read_table(spark, base_dir, "transcripts").select("file", "P_YEAR", "P_MONTH", "text"))
    changed = F.coalesce(rules.mask_all("text") != F.col("text"), F.lit(False))
    per_file = t.groupBy("file", "P_YEAR", "P_MONTH").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(changed, 1)).alias("masked_rows")
    )
    recordings = read_table(spark, base_dir, "recordings").select("file", "queue")
    joined = per_file.join(recordings, "file")
    return (
        joined.groupBy("queue", F.col("P_YEAR").alias("p_year"), F.col("P_MONTH").alias("p_month"))
        .agg(F.sum("rows").cast("bigint").alias("rows"), F.sum("masked_rows").cast("bigint").alias("masked_rows"))
        .withColumn("share", F.col("masked_rows") / F.col("rows"))
    )


# Reference SQL (DuckDB, tables as views) for the jobs that SQL can state exactly.
NON_EMPTY_TEXT_SQL = """
SELECT id_unico, text FROM transcripts WHERE text IS NOT NULL AND text <> '' AND text <> ' '
"""

LOWERCASED_TRANSCRIPTS_SQL = """
SELECT id_unico, file, prob_1, time_speaker, locutor, text, P_DATE AS p_date, time_speaker_hour, interlocutor,
       date_time, message_order, P_YEAR AS p_year, P_MONTH AS p_month, P_DAY AS p_day, client_name
FROM transcripts
"""

EXPORT_PROJECTION_SQL = """
SELECT id_unico, file, prob_1, time_speaker, locutor, text, P_DATE, time_speaker_hour, interlocutor, date_time,
       message_order, P_YEAR, P_MONTH, P_DAY
FROM transcripts
"""

DISTINCT_TRANSCRIPTS_SQL = """
SELECT DISTINCT * FROM transcripts
"""

PREVIEW_SQL = """
SELECT * FROM transcripts ORDER BY id_unico, date_time, message_order LIMIT 20
"""

EFFECTIVE_NOISE_WORDS_SQL = """
WITH f AS (SELECT word, min(added_at) AS first_added FROM noise_words
           WHERE lang = 'pt' AND word IS NOT NULL AND word <> '' GROUP BY word)
SELECT word, first_added, CAST(row_number() OVER (ORDER BY first_added, word) AS INTEGER) AS position FROM f
"""


def detect_text_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transcript line with a language label and the share of function words behind it."""
    df = spread(read_table(spark, base_dir, "transcripts").select("id_unico", "message_order", "text"))
    return df.select(
        "id_unico",
        "message_order",
        detect_language("text").alias("lang"),
        detection_confidence("text").alias("confidence"),
    )

TABLE_SHAPES_SQL = """
WITH cols AS (
  SELECT table_name, count(*)::INTEGER AS column_count, list(column_name ORDER BY ordinal_position) AS column_names
  FROM information_schema.columns
  WHERE table_name IN ('transcripts', 'recordings', 'callers', 'sentences', 'name_frequencies', 'noise_words',
                       'flag_rules', 'recipes')
  GROUP BY table_name
), counts AS (
  SELECT 'transcripts' AS table_name, count(*)::BIGINT AS row_count FROM transcripts
  UNION ALL SELECT 'recordings', count(*) FROM recordings
  UNION ALL SELECT 'callers', count(*) FROM callers
  UNION ALL SELECT 'sentences', count(*) FROM sentences
  UNION ALL SELECT 'name_frequencies', count(*) FROM name_frequencies
  UNION ALL SELECT 'noise_words', count(*) FROM noise_words
  UNION ALL SELECT 'flag_rules', count(*) FROM flag_rules
  UNION ALL SELECT 'recipes', count(*) FROM recipes
)
SELECT counts.table_name, counts.row_count, cols.column_count, cols.column_names
FROM counts JOIN cols USING (table_name)
"""
