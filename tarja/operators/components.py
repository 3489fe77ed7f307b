"""Connected components of a graph given as a table of edges.

Two steps alternate. A large star links each node's larger neighbours to the smallest
node around it, a small star links its smaller neighbours there. Chains shorten by
more than half each round, so the rounds grow with the logarithm of the longest chain.
Every step reduces neighbourhoods with a combinable minimum, so a node with a huge
number of neighbours is pre-aggregated within each task.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tarja.session import fresh_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for the nodes of ``edges``.

    ``edges`` has two columns of one orderable type. Edges with a null end are left out, and
    a node linked only to itself is its own component. Each round writes its edges to shared
    storage, so a lost executor never replays the loop.
    """
    spark = edges.sparkSession
    work = fresh_dir(spark, "components")
    edges = edges.toDF("u", "v").where("u is not null and v is not null")
    alone = edges.where("u = v").select("u", "v")
    edges, before, number = edges.where("u <> v"), None, 0
    while True:
        stars = _small_star(_large_star(edges)).where("u <> v").distinct()
        seen = Observation(f"components_{uuid.uuid4().hex}")
        # The edges have settled when neither their number nor their summed ends change.
        counted = stars.observe(
            seen, F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("hash")
        )
        path = os.path.join(work, f"round_{number:04d}")
        counted.write.parquet(path)
        edges, number = spark.read.schema(stars.schema).parquet(path), number + 1
        after = seen.get
        if after == before:
            break
        before = after
    centres = edges.select("v", "v").toDF("u", "v")
    found = edges.union(centres).union(alone).groupBy("u").agg(F.min("v").alias("component"))
    return found.withColumnRenamed("u", "node")
