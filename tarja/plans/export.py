"""The whole anonymization job and the export-shaped jobs built on it.

``run_recipe`` is the engine's main entry point: validate the recipe, lower-case
column names, record the table's shape, anonymize, keep the export columns and
write them as semicolon CSV, all as one lazy plan ending in a distributed write.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarja.operators import anonymize as anon
from tarja.operators.columns import lowercase_columns, select_export_columns
from tarja.plans.recipe import Recipe, parse_recipe
from tarja.session import fresh_dir, spread
from tarja.sources import sinks
from tarja.sources.tables import read_name_frequencies, read_table, table_path

log = logging.getLogger(__name__)

# The export columns of the usage example, in export order; P_YEAR, P_MONTH and
# P_DAY are appended by the export projection.
EXAMPLE_EXPORT_COLUMNS = [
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
]


def example_recipe(
    hash_columns: list[str] | None = None,
    client_name_column: str = "",
    most_frequent: int | None = 4000,
    extra_names: list[str] | None = None,
) -> dict:
    """The usage example's recipe: the four masks and name removal on ``text``."""
    steps: dict = {
        "remove_personal_document": {"columns": ["text"]},
        "remove_telephone_number": {"columns": ["text"]},
        "remove_address_info": {"columns": ["text"]},
        "remove_car_info": {"columns": ["text"]},
        "remove_names": {
            "columns": ["text"],
            "most_frequent": most_frequent,
            "extra_names": list(extra_names or []),
            "client_name_column": client_name_column,
        },
    }
    if hash_columns:
        steps["hash_columns"] = {"columns": list(hash_columns)}
    return {
        "rawing": {
            "path": "rawing",
            "unique_identifier_columns": ["id_unico"],
            "export": {"columns": list(EXAMPLE_EXPORT_COLUMNS)},
            "anonymizer": {"steps": steps},
        }
    }


@dataclass(frozen=True)
class RunResult:
    path: str
    rows_written: int
    column_count: int
    schema: StructType
    never_null: tuple[str, ...]


def prepare_export(
    df: DataFrame,
    recipe: Recipe,
    frequencies: DataFrame | None,
    barrier_dir: str | None = None,
) -> DataFrame:
    """Lower-case names, anonymize and project the export columns, lazily."""
    table = lowercase_columns(df)
    log.info("input table: %d columns: %s", len(table.columns), ", ".join(table.columns))
    anonymized = anon.anonymize(table, recipe, frequencies, barrier_dir=barrier_dir)
    return select_export_columns(anonymized, list(recipe.export_columns))


def run_recipe(
    df: DataFrame | None,
    recipe_body: str | dict,
    frequencies: DataFrame | None,
    output_path: str | None = None,
    barrier_dir: str | None = None,
) -> RunResult | None:
    """Validate ``recipe_body``, anonymize ``df`` and write the export CSV.

    The recipe is checked before any data is read; no table (``None``) gives
    no result. The output goes to ``output_path`` when given, else to
    ``<path>/rawing_tratado.csv`` of the recipe; earlier output there is
    replaced, and a run stopped half-way leaves nothing that the next run does
    not replace.
    """
    recipe = parse_recipe(recipe_body)
    if df is None:
        return None
    path = output_path or os.path.join(recipe.path, "rawing_tratado.csv")
    exported = prepare_export(df, recipe, frequencies, barrier_dir)
    rows = sinks.write_csv(exported, path)
    log.info("exported %d rows and %d columns to %s", rows, len(exported.columns), path)
    masked = tuple(c.lower() for c in (recipe.names.columns if recipe.names else ()))
    never_null = tuple(c for c in exported.columns if c in masked)
    return RunResult(path, rows, len(exported.columns), exported.schema, never_null)


def read_export(spark: SparkSession, result: RunResult) -> DataFrame:
    """Read an export back with its schema; name-masked columns are never null, so '' is restored."""
    df = sinks.read_csv(spark, result.path, result.schema)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in result.never_null})


# --- jobs over the given tables ------------------------------------------------


def _transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "transcripts"))


def _frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_name_frequencies(spark, table_path(base_dir, "name_frequencies"))


def anonymized_rows(spark: SparkSession, base_dir: str, client_names: bool = False, transcripts: DataFrame | None = None) -> DataFrame:
    """Lazy export rows of the example recipe (14 lower-case columns), optionally with client names."""
    recipe = parse_recipe(
        example_recipe(hash_columns=["id_unico"], client_name_column="client_name") if client_names else example_recipe()
    )
    df = transcripts if transcripts is not None else _transcripts(spark, base_dir)
    return prepare_export(df, recipe, _frequencies(spark, base_dir))


def anonymize_transcripts_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The example recipe over transcripts, exported as semicolon CSV and read back."""
    result = run_recipe(
        _transcripts(spark, base_dir),
        example_recipe(),
        _frequencies(spark, base_dir),
        output_path=fresh_dir(spark, "anonymize_transcripts_export"),
    )
    return read_export(spark, result)


def anonymize_transcripts_with_client_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The export job with id_unico hashed and harvested client names added to the dictionary."""
    result = run_recipe(
        _transcripts(spark, base_dir),
        example_recipe(hash_columns=["id_unico"], client_name_column="client_name"),
        _frequencies(spark, base_dir),
        output_path=fresh_dir(spark, "anonymize_transcripts_with_client_names"),
    )
    return read_export(spark, result)


def anonymize_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The anonymizer step alone: every column kept, names as stored."""
    recipe = parse_recipe(
        {
            "path": "anonymize_table",
            "export": {"columns": ["id_unico"]},
            "anonymizer": {
                "steps": {
                    "remove_names": {
                        "columns": ["text"],
                        "most_frequent": 4000,
                        "extra_names": [],
                        "client_name_column": "client_name",
                    },
                    "remove_car_info": {"columns": ["text"]},
                    "remove_address_info": {"columns": ["text"]},
                    "remove_telephone_number": {"columns": ["text"]},
                    "remove_personal_document": {"columns": ["text"]},
                    "hash_columns": {"columns": ["id_unico", "client_name"]},
                }
            },
        }
    )
    return anon.anonymize(
        _transcripts(spark, base_dir),
        recipe,
        _frequencies(spark, base_dir),
    )


def write_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """All transcripts columns written as semicolon CSV; returns the rows written."""
    path = fresh_dir(spark, "write_csv_export")
    rows = sinks.write_csv(read_table(spark, base_dir, "transcripts"), path)
    return spark.createDataFrame([(rows,)], "rows_written bigint")


def snapshot_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Parquet snapshot of the whole transcripts table, read back."""
    return sinks.snapshot(read_table(spark, base_dir, "transcripts"), fresh_dir(spark, "snapshot_table"))


def csv_roundtrip_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the export as CSV, read it back as text and compare the row multisets."""
    rows = anonymized_rows(spark, base_dir)
    path = fresh_dir(spark, "csv_roundtrip_check")
    written = sinks.write_csv(rows, path)
    as_text = StructType.fromDDL(", ".join(f"`{c}` string" for c in rows.columns))
    back = sinks.read_csv(spark, path, as_text)
    return roundtrip_report(rows, back, written)


def written_form(df: DataFrame) -> DataFrame:
    """Each field as the CSV writer renders it, with null and '' both ''."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = f.dataType.simpleString()
        if t == "timestamp":
            s = F.date_format(c, sinks.CSV_WRITE_OPTIONS["timestampFormat"])
        elif t == "date":
            s = F.date_format(c, sinks.CSV_WRITE_OPTIONS["dateFormat"])
        else:
            s = c.cast("string")
        out.append(F.coalesce(s, F.lit("")).alias(f.name))
    return df.select(*out)


def roundtrip_report(source: DataFrame, back: DataFrame, rows_written: int) -> DataFrame:
    """rows_written, rows_read and mismatched_rows (written rows without an equal read row)."""
    cols = source.columns
    left = written_form(source).groupBy(*cols).agg(F.count(F.lit(1)).alias("w"))
    right = back.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in cols])
    right = right.groupBy(*cols).agg(F.count(F.lit(1)).alias("r"))
    joined = left.join(right, cols, "full_outer")
    return joined.agg(
        F.lit(rows_written).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.greatest(F.coalesce("w", F.lit(0)) - F.coalesce("r", F.lit(0)), F.lit(0))), F.lit(0))
        .cast("bigint")
        .alias("mismatched_rows"),
    )


# Reference SQL (DuckDB, tables as views) for the sinks' row-level results.
ROWS_WRITTEN_SQL = """
SELECT count(*)::BIGINT AS rows_written FROM transcripts
"""

SNAPSHOT_SQL = """
SELECT * FROM transcripts
"""

# A correct round trip reads back every written row unchanged.
ROUNDTRIP_SQL = """
SELECT count(*)::BIGINT AS rows_written, count(*)::BIGINT AS rows_read, 0::BIGINT AS mismatched_rows FROM transcripts
"""
