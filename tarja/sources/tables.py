"""Declared schemas and readers for the engine's input tables.

Reading with a declared schema avoids inference, fails fast when a producer
changes a type, and lets Spark prune every column a job does not use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, D, DT, TS, I, L, B = (
    StringType(),
    DoubleType(),
    DateType(),
    TimestampType(),
    IntegerType(),
    LongType(),
    BooleanType(),
)


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRANSCRIPTS = _schema(
    ("id_unico", S),
    ("file", S),
    ("prob_1", D),
    ("time_speaker", D),
    ("locutor", S),
    ("text", S),
    ("P_DATE", DT),
    ("time_speaker_hour", S),
    ("interlocutor", S),
    ("date_time", TS),
    ("message_order", I),
    ("P_YEAR", I),
    ("P_MONTH", I),
    ("P_DAY", I),
    ("client_name", S),
)
RECORDINGS = _schema(
    ("file", S),
    ("caller_id", L),
    ("agent", S),
    ("queue", S),
    ("channel", S),
    ("started_at", TS),
    ("duration_s", D),
    ("uploaded_at", TS),
)
CALLERS = _schema(
    ("caller_id", L),
    ("full_name", S),
    ("cpf", S),
    ("rg", S),
    ("phone", S),
    ("email", S),
    ("cep", S),
    ("street", S),
    ("plate", S),
    ("birth_date", DT),
    ("notes", S),
    ("updated_at", TS),
)
CLIENT_DIRECTORY = _schema(
    ("entry_id", L),
    ("full_name", S),
    ("relation", S),
    ("noted_at", TS),
)
SENTENCES = _schema(
    ("indices_id", S),
    ("frase_original", S),
    ("frases_comparativas", S),
)
NAME_FREQUENCIES = _schema(
    ("first_name", S),
    ("frequency_total", L),
)
NOISE_WORDS = _schema(
    ("word_id", L),
    ("word", S),
    ("lang", S),
    ("list_name", S),
    ("added_at", TS),
)
FLAG_RULES = _schema(
    ("rule_id", L),
    ("pattern", S),
    ("topic", S),
    ("enabled", B),
)
RECIPES = _schema(
    ("recipe_id", L),
    ("name", S),
    ("body", S),
    ("created_at", TS),
    ("author", S),
)
DOCUMENTS = _schema(
    ("doc_id", L),
    ("text", S),
    ("lang", S),
    ("source", S),
    ("n_chars", L),
)
CONVERSATIONS = _schema(
    ("conv_id", L),
    ("turn", L),
    ("role", S),
    ("text", S),
)
CUSTOMER = _schema(
    ("c_custkey", L),
    ("c_name", S),
    ("c_nationkey", I),
    ("c_acctbal", D),
    ("c_mktsegment", S),
)
LABELS = _schema(
    ("doc_id", L),
    ("quality", I),
    ("toxic", I),
)
PAGES = _schema(
    ("page_id", L),
    ("url", S),
    ("html", S),
)

SCHEMAS: dict[str, StructType] = {
    "transcripts": TRANSCRIPTS,
    "recordings": RECORDINGS,
    "callers": CALLERS,
    "client_directory": CLIENT_DIRECTORY,
    "sentences": SENTENCES,
    "name_frequencies": NAME_FREQUENCIES,
    "noise_words": NOISE_WORDS,
    "flag_rules": FLAG_RULES,
    "recipes": RECIPES,
    "documents": DOCUMENTS,
    "labels": LABELS,
    "conversations": CONVERSATIONS,
    "customer": CUSTOMER,
    "pages": PAGES,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``: ``<base_dir>/<name>.parquet``."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; columns outside the schema are ignored."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_name_frequencies(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a first-name frequency list, keeping ``first_name`` and ``frequency_total`` by name.

    Any other column, wherever it sits, is ignored. CSV lists need a header line.
    """
    if fmt == "csv":
        # Header names decide the columns; every field arrives as a string.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return raw.select(
            raw["first_name"].cast("string").alias("first_name"),
            raw["frequency_total"].cast("bigint").alias("frequency_total"),
        )
    return spark.read.schema(NAME_FREQUENCIES).parquet(path).select("first_name", "frequency_total")
