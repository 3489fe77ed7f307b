"""Exact de-duplication through an extendible-hash index on shared storage.

The index holds one entry per distinct text. Entries live in buckets chosen by
the leading bits of a 64-bit key. A directory maps every slot (key prefix) to
its bucket. It starts with one bucket and doubles while some bucket is overfull,
so only crowded parts of the key space are split. One task owns a bucket's key
range. Different texts with the same key form a chain, told apart by comparing
their bytes.

Copies are counted inside each task before anything is shuffled, so a text that
makes up a third of all rows crosses the network once per task.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarja.llm.common import SPACES, whole
from tarja.session import fresh_dir
from tarja.sources.tables import read_table

BUCKET_CAPACITY = 65_536
# The directory has at most 2**MAX_DEPTH slots; buckets at that depth grow instead of splitting.
MAX_DEPTH = 16


def normalised(text: Column | str) -> Column:
    """The text with each run of ASCII white space replaced by one space; null gives ''."""
    return F.regexp_replace(whole(text), SPACES, " ")


def split_overfull(slots: dict[int, int], capacity: int, max_depth: int) -> list[tuple[int, int, int]]:
    """Double the directory until no bucket that can still split is overfull.

    ``slots`` counts entries per ``max_depth``-bit key prefix. Returns one
    (slot, bucket, depth) row per slot in use; a bucket is named by its first slot.
    """
    directory = []
    crowded = {0: sorted(slots)}
    for depth in range(max_depth + 1):
        split: dict[int, list[int]] = {}
        for members in crowded.values():
            if depth == max_depth or sum(slots[s] for s in members) <= capacity:
                directory += [(s, members[0], depth) for s in members]
            else:
                for s in members:
                    split.setdefault(s >> (max_depth - depth - 1), []).append(s)
        crowded = split
    return directory


def _keyed(documents: DataFrame, id_col: str, text_col: str, key_bits: int) -> DataFrame:
    text = documents.select(F.col(id_col).alias("id"), normalised(text_col).alias("body"))
    return text.select("id", "body", F.shiftrightunsigned(F.xxhash64("body"), 64 - key_bits).alias("key"))


def build_index(
    documents: DataFrame,
    path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_capacity: int = BUCKET_CAPACITY,
    key_bits: int = 64,
) -> DataFrame:
    """Index the distinct texts of ``documents`` under ``path`` and return the entries.

    An entry has ``key``, ``link`` (its place in the chain of texts with that
    key), ``digest`` (SHA-256), ``keep_id`` (smallest id among the copies),
    ``copies`` and ``bucket``. Buckets are folders, so a later lookup reads only
    those it needs. ``path`` must be a new folder. Null texts count as empty,
    null ids are kept only if all copies have none, and an empty table gives an
    empty index.
    """
    spark = documents.sparkSession
    texts = _keyed(documents, id_col, text_col, key_bits).groupBy("key", "body")
    entries = texts.agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies")).select(
        "key", F.sha2("body", 256).alias("digest"), "keep_id", "copies"
    )
    loose = os.path.join(path, "loose")
    entries.write.parquet(loose)
    entries = spark.read.schema(entries.schema).parquet(loose)

    depth = min(MAX_DEPTH, key_bits)
    entries = entries.withColumn("slot", F.shiftrightunsigned("key", key_bits - depth))
    slots = {r["slot"]: r["count"] for r in entries.groupBy("slot").count().collect()}
    directory = spark.createDataFrame(
        split_overfull(slots, bucket_capacity, depth), "slot long, bucket long, depth int"
    )
    directory.write.parquet(os.path.join(path, "directory"))

    chain = Window.partitionBy("bucket", "key").orderBy("digest")
    owned = entries.join(F.broadcast(directory), "slot").repartition("bucket")
    buckets = os.path.join(path, "buckets")
    owned.withColumn("link", F.row_number().over(chain)).drop("slot").write.partitionBy("bucket").parquet(buckets)
    schema = "key long, digest string, keep_id long, copies long, depth int, link int, bucket long"
    return spark.read.schema(schema).parquet(buckets)


def find_copies(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", key_bits: int = 64
) -> DataFrame:
    """For every document, which document with the same text stays.

    Texts are the same when they agree after white-space runs become one space.
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``,
    one row per input row. Rows that repeat an id with the same text share their
    verdict. Other columns are ignored.
    """
    spark = documents.sparkSession
    index = build_index(documents, fresh_dir(spark, "exact_dedup"), id_col, text_col, key_bits=key_bits)
    probes = _keyed(documents, id_col, text_col, key_bits).select("id", "key", F.sha2("body", 256).alias("digest"))
    return probes.join(index, ["key", "digest"]).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """One document of each text, that with the smallest id; all columns stay. Of repeated rows, one stays."""
    spark = documents.sparkSession
    index = build_index(documents, fresh_dir(spark, "exact_dedup"))
    first = index.select(F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep_id"))
    rows = documents.select(F.struct("*").alias("_row"), F.sha2(normalised("text"), 256).alias("_digest"))
    matched = F.col("_row.doc_id").eqNullSafe(F.col("_keep_id"))
    # The join leaves equal texts side by side, so numbering them moves nothing.
    place = F.row_number().over(Window.partitionBy("_digest").orderBy("_digest"))
    return rows.join(first, "_digest").where(matched).withColumn("_place", place).where("_place = 1").select("_row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among the documents."""
    return find_copies(read_table(spark, base_dir, "documents"))
