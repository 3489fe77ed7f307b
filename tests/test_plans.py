"""Physical plans: native evaluation, column pruning, pushed filters, partition pruning, no extra shuffles."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarja.functions import hashing, keywords, rules, text
from tarja.operators.anonymize import mask_all_columns
from tarja.plans import audits, export, texts
from tarja.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_masks_hash_keywords_and_words_stay_on_the_jvm(spark, sf001):
    df = text.remove_words(read_table(spark, sf001, "transcripts"), "text", ["tipo", "n[ée]"])
    pattern = keywords.keyword_pattern(["ana", "ana maria", "joao"])
    out = df.select(
        rules.mask_all("text").alias("a"),
        hashing.sha_hex("id_unico").alias("b"),
        keywords.replace_keywords("text", pattern).alias("c"),
        F.col("text").alias("d"),
        text.contains_pattern("text", r"\d{4,}").alias("e"),
        text.filter_empty("text").alias("f"),
    )
    plan = plan_of(out)
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "Exchange" not in plan


def test_folding_is_the_only_python_step_of_the_anonymizer(spark, sf001):
    rows = export.anonymized_rows(spark, sf001)
    plan = plan_of(rows)
    assert plan.count("ArrowEvalPython") == 1
    assert "BatchEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, sf001):
    masked = mask_all_columns(read_table(spark, sf001, "transcripts"), ["text"]).select("id_unico", "text")
    plan = plan_of(masked)
    assert "ReadSchema: struct<id_unico:string,text:string>" in plan


def test_blank_filter_reaches_the_parquet_reader(spark, sf001):
    plan = plan_of(texts.non_empty_text(spark, sf001))
    assert "PushedFilters: [IsNotNull(text)" in plan


def test_reports_aggregate_before_joining(spark, sf001):
    plan = plan_of(texts.pii_density_by_queue(spark, sf001))
    # Per-file partial and final aggregation come before the join with recordings.
    join_at = min(i for i in (plan.find("BroadcastHashJoin"), plan.find("SortMergeJoin")) if i >= 0)
    assert plan.count("HashAggregate") >= 4
    assert plan.find("HashAggregate", join_at) > join_at


def test_orphan_report_counts_before_the_anti_join(spark, sf001):
    plan = plan_of(audits.orphan_transcripts(spark, sf001))
    assert "LeftAnti" in plan
    assert plan.count("HashAggregate") >= 2


def test_top_names_use_a_top_k_not_a_full_sort(spark, sf001):
    from tarja.operators.names import top_name_list

    freq = spark.read.parquet(os.path.join(sf001, "name_frequencies.parquet"))
    plan = plan_of(top_name_list(freq, 10))
    assert "TakeOrderedAndProject" in plan
