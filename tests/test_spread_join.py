"""The join that divides frequent keys, and the native global rank."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarja.operators.columns import global_rank
from tarja.operators.spread_join import join_spread


def test_join_equals_plain_join_and_divides_hot_keys(spark):
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.concat(F.lit("k"), F.col("id") % 1500))
    rows = spark.range(9_000).withColumn("k", key)
    lookup = rows.where("id % 2 = 0 and k is not null").groupBy("k").agg(F.min("id").alias("v"))
    for how in ("inner", "left"):
        got = join_spread(rows, lookup, "k", "id", how).select("id", "k", "v")
        expected = rows.join(lookup, "k", how).select("id", "k", "v")
        assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str)

    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = join_spread(rows, lookup, "k", "id", "left").withColumn("task", F.spark_partition_id())
        largest = joined.groupBy("k", "task").count().groupBy("k").agg(F.max("count").alias("n"))
        sizes = {r["k"]: r["n"] for r in largest.collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sizes["hot"] < 1_500 and sizes[None] < 1_500


def test_global_rank_numbers_every_row_in_order(spark):
    rows = spark.range(5_000).select((F.col("id") * 7919 % 5_000).alias("v"), F.lit("x").alias("w")).repartition(7)
    ranked = global_rank(rows, [F.col("v").desc()], "rank")
    assert ranked.columns == ["v", "w", "rank"]
    assert {r["v"]: r["rank"] for r in ranked.collect()} == {v: 5_000 - v for v in range(5_000)}
    assert global_rank(rows.where("v < 0"), [F.col("v")], "rank").collect() == []
