"""Session-level helpers: the shared work folder and input parallelism."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "tarja.work.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and job outputs.

    ``tarja.work.dir`` wins when set; otherwise the folder the cluster names in
    ``spark.checkpoint.dir``, or else the warehouse, which every executor reaches too.
    Executors may be lost at any time, so intermediate tables must live on shared
    storage, never on one machine's disk.
    """
    settings = (WORK_DIR_CONF, "spark.checkpoint.dir", "spark.sql.warehouse.dir")
    return next(folder for s in settings if (folder := spark.conf.get(s, None)))


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the shared folder, one per run."""
    return os.path.join(shared_dir(spark), "tarja", *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a shared folder to write to and return it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    target = os.path.join(shared_dir(spark), "tarja", "checkpoints")
    sc.setCheckpointDir(target)
    return target


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over enough tasks for row-local work that is heavy per row.

    A small file stored as one row group reads as one task. Only then is the
    input redistributed; a scan that already has many splits, as at scale, is
    left alone and pays no shuffle.
    """
    spark = df.sparkSession
    try:
        target = min_partitions or spark.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (such as Spark Connect) keep the scan as it is.
        return df
    if current < target:
        return df.repartition(target)
    return df

