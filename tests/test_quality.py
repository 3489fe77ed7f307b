"""Quality operators on small rows built by the tests, odd rows included."""

from __future__ import annotations

import collections
import hashlib


def test_joins_survive_hashing(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from tarja.functions.hashing import sha_hex
    from tarja.plans import audits

    base = os.path.join(data_root, "odd")
    recordings = spark.read.parquet(os.path.join(base, "recordings.parquet"))
    callers = spark.read.parquet(os.path.join(base, "callers.parquet"))
    before = (
        recordings.join(callers.select("caller_id").distinct(), "caller_id")
        .groupBy("caller_id")
        .agg(F.count(F.lit(1)).alias("recordings"))
        .select(sha_hex("caller_id").alias("caller_hash"), "recordings")
    )
    after = audits.hashed_join_check(spark, base)
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))


def test_review_sample_ignores_how_files_are_split(spark, data_root):
    import os

    from tarja.plans.audits import privacy_review_sample

    def drawn(split_bytes):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        rows = privacy_review_sample(spark, os.path.join(data_root, "sf0.01"), fraction=0.02).collect()
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        return sorted(r["id_unico"] for r in rows)

    assert drawn("128m") == drawn("64k") != []
