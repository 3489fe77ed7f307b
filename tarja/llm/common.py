"""Column expressions and staging shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.session import fresh_dir

# ASCII white space; every other character belongs to a word.
SPACES = r"[\x20\x09-\x0D]+"


def whole(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a non-null text, in order."""
    return F.array_remove(F.split(text, SPACES), "")


_staged_folders: list[str] = []


def staged(df: DataFrame, *parts: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and read it back.

    What follows reads the files, so a lost executor never replays what came before.
    They stay until ``remove_staged`` is called.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, *parts)
    _staged_folders.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def remove_staged(spark: SparkSession) -> int:
    """Remove every folder that ``staged`` made in this process; returns how many.

    Call it when all results that were built on them have been written or fetched.
    """
    removed = 0
    while _staged_folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(_staged_folders[-1])
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _staged_folders.pop()
        removed += 1
    return removed
