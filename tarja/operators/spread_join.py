"""A join in which no task receives all rows of a frequent key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# So many of the most frequent keys are divided, each into so many parts. Any other key
# holds less than one in FREQUENT_KEYS of the rows.
FREQUENT_KEYS = 1_000
PARTS = 64


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str | Column, how: str = "inner", counted: DataFrame | None = None) -> DataFrame:
    """``rows`` joined with ``lookup``, which has at most one row per ``key``; ``how`` is inner or left.

    Rows of the most frequent keys, and rows without a key, are divided by a hash of
    ``spread_by``, which should differ between rows of one key. Only the lookup rows of those keys are
    repeated, once per part. The list of frequent keys is the one thing broadcast. Keys are counted in ``counted``
    if given: a stored table with the keys of ``rows``, for rows that would be computed once more to be counted.
    """
    counts = (rows if counted is None else counted).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    frequent = counts.orderBy(F.desc("_rows"), key).limit(FREQUENT_KEYS)
    frequent = F.broadcast(frequent.select(key, F.lit(True).alias("_frequent")))
    own = F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int")
    part = F.when(F.col("_frequent") | F.col(key).isNull(), own).otherwise(F.lit(0))
    parts = F.when(F.col("_frequent"), F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    left = rows.join(frequent, key, "left").withColumn("_part", part).drop("_frequent")
    right = lookup.join(frequent, key, "left").withColumn("_part", F.explode(parts)).drop("_frequent")
    return left.join(right, [key, "_part"], how).drop("_part")
