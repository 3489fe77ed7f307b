"""Name-dictionary jobs: building dictionaries, masking names and measuring hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.functions import rules
from tarja.functions.text import fold_accents
from tarja.operators import misspelled, names, tagger
from tarja.operators.columns import computed_once
from tarja.operators.quality import approx_distinct_client_names as approx_distinct
from tarja.session import spread
from tarja.sources.tables import read_name_frequencies, read_table, table_path

TOP_K = 4000
# Extra names of the dictionary-building example: a nickname, a title with a
# name, and an empty entry that normalization drops.
EXAMPLE_EXTRA_NAMES = ["Zé", "dona ANA", ""]


def _frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_name_frequencies(spark, table_path(base_dir, "name_frequencies"))


def top_dictionary(spark: SparkSession, base_dir: str, k: int | None = TOP_K) -> DataFrame:
    """The normalized dictionary of the top ``k`` first names."""
    return names.build_name_dictionary(spark, names.top_name_list(_frequencies(spark, base_dir), k))


def client_names(transcripts: DataFrame) -> DataFrame:
    """Every distinct non-null raw client name, as a ``name`` column."""
    return transcripts.select(F.col("client_name").alias("name")).where(F.col("name").isNotNull()).distinct()


def name_frequency_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """first_name and frequency_total of the frequency list, selected by name."""
    return _frequencies(spark, base_dir)


def top_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 4000 most frequent first names with their rank."""
    return names.top_names(_frequencies(spark, base_dir), TOP_K)


def distinct_client_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lower-cased client names of transcripts, each a whole value."""
    return names.distinct_names(read_table(spark, base_dir, "transcripts"), "client_name")


def name_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top-4000 names, harvested client names and the example's extra names, normalized."""
    transcripts = read_table(spark, base_dir, "transcripts")
    return names.build_name_dictionary(
        spark,
        names.top_name_list(_frequencies(spark, base_dir), TOP_K),
        client_names(transcripts),
        EXAMPLE_EXTRA_NAMES,
    )


def merged_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency-list spellings merged by folded upper-case name, totals summed."""
    return names.merge_name_variants(_frequencies(spark, base_dir))


def keywords_replaced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw transcript text with top-4000 dictionary names replaced, without folding."""
    df = spread(read_table(spark, base_dir, "transcripts").select("id_unico", "text"))
    return names.replace_names(df, ["text"], top_dictionary(spark, base_dir))


def names_masked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded transcript text with top-4000 dictionary names replaced."""
    df = spread(read_table(spark, base_dir, "transcripts").select("id_unico", "text"))
    return names.mask_names(df, ["text"], top_dictionary(spark, base_dir))


def directory_names_masked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded transcript text with every full name of the client directory replaced, however many there are."""
    df = spread(read_table(spark, base_dir, "transcripts").select("id_unico", "text"))
    noted = read_table(spark, base_dir, "client_directory").select(F.col("full_name").alias("name"))
    return names.mask_names(df, ["text"], names.build_name_dictionary(spark, harvested=noted))


def misspelled_client_names_masked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transcript text with identifiers masked and every name of the client directory replaced, even if one letter is wrong."""
    df = spread(read_table(spark, base_dir, "transcripts").select("id_unico", "text"))
    noted = read_table(spark, base_dir, "client_directory").select(F.col("full_name").alias("name"))
    dictionary = names.build_name_dictionary(spark, harvested=noted)
    return misspelled.mask_misspelled_names(df.withColumn("text", rules.mask_all("text")), ["text"], dictionary)


def client_names_masked(spark: SparkSession, base_dir: str) -> DataFrame:
    """Folded transcript text with only the harvested client names replaced."""
    transcripts = spread(read_table(spark, base_dir, "transcripts"))
    dictionary = names.build_name_dictionary(spark, None, client_names(transcripts))
    return names.mask_names(transcripts.select("id_unico", "text"), ["text"], dictionary)


def name_hits_per_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per top-4000 entry: matched spans and rows holding one, over folded text."""
    df = spread(read_table(spark, base_dir, "transcripts").select("text"))
    return names.name_hits(df, "text", top_dictionary(spark, base_dir))


def top_text_names(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` dictionary names masked most often, with their hit counts.

    Hits are counted exactly (the per-entry table is bounded by the dictionary),
    so the reported counts carry no estimation error.
    """
    hits = name_hits_per_entry(spark, base_dir)
    return hits.orderBy(F.col("hits").desc(), F.col("name")).limit(k).select(
        "name", F.col("hits").cast("double").alias("approx_hits")
    )


def unmasked_client_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows where a word of the row's own client name survives masking, with those words."""
    transcripts = spread(read_table(spark, base_dir, "transcripts").select("id_unico", "text", "client_name"))
    dictionary = names.build_name_dictionary(
        spark,
        names.top_name_list(_frequencies(spark, base_dir), TOP_K),
        client_names(transcripts),
    )
    masked = names.mask_names(
        transcripts.withColumn("text", rules.mask_all("text")), ["text"], dictionary
    )
    name_words = F.regexp_extract_all(F.lower(fold_accents("client_name")), F.lit("[a-z0-9]{3,}"), F.lit(0))
    text_words = F.regexp_extract_all(F.lower("text"), F.lit("[a-z0-9_]+"), F.lit(0))
    leaks = masked.where(F.col("client_name").isNotNull()).select(
        "id_unico", F.array_sort(F.array_intersect(name_words, text_words)).alias("leaked_words")
    )
    return computed_once(leaks, "leaked_words").where(F.size("leaked_words") > 0)


def client_names_per_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct client names per load year and month."""
    return approx_distinct(read_table(spark, base_dir, "transcripts"))


# Reference SQL (DuckDB, tables as views) for the jobs that SQL can state exactly.
NAME_FREQUENCY_LIST_SQL = """
SELECT first_name, frequency_total FROM name_frequencies
"""

TOP_NAMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY frequency_total DESC NULLS LAST, first_name) AS INTEGER) AS rank,
       first_name, frequency_total
FROM name_frequencies
ORDER BY rank
LIMIT 4000
"""

DISTINCT_CLIENT_NAMES_SQL = """
SELECT DISTINCT lower(client_name) AS name FROM transcripts WHERE client_name IS NOT NULL
"""


def name_vocabulary(transcripts: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Words that are names: the words of harvested client names and every first name, folded and lower-cased."""
    client_words = client_names(transcripts).select(
        F.explode(F.regexp_extract_all(F.lower(fold_accents("name")), F.lit("[a-z0-9]+"), F.lit(0))).alias("name")
    )
    first_names = frequencies.select(
        F.explode(F.regexp_extract_all(F.lower(fold_accents("first_name")), F.lit("[a-z0-9]+"), F.lit(0))).alias("name")
    )
    return client_words.unionByName(first_names).where(F.length("name") >= 2).distinct()


def tagged_person_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Person names found in each transcript line by a tagger trained on the tables themselves.

    The tagger is trained on all transcript text, labelled by the name
    vocabulary, then applied to every line; it also finds names that no
    dictionary lists, such as nicknames.
    """
    transcripts = spread(read_table(spark, base_dir, "transcripts").select("id_unico", "message_order", "text", "client_name"))
    vocabulary = name_vocabulary(transcripts, _frequencies(spark, base_dir))
    folded = transcripts.select("id_unico", "message_order", "text", fold_accents("text").alias("t"))
    model = tagger.train_name_tagger(folded, vocabulary)
    names_found = F.when(F.col("text").isNotNull(), tagger.tag_names("t", model))
    return folded.select("id_unico", "message_order", names_found.alias("names"))
