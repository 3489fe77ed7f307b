"""Mixing a corpus to target weights by iterative proportional fitting.

Tokens are summed per cell, a combination of the mixing dimensions such as source,
language and topic. The cells' weights are raked: scaled to meet the target shares
of one dimension, then the next, over and over, until all hold at once. The weights
share out a budget of tokens. Cells with fewer tokens than their part are kept whole, and
the others are raked to the rest of the budget, so a tiny source never thins out the corpus. Each
document is then kept with its cell's probability, the tokens to keep over those there are.

Only sums per cell are shuffled, so a source holding a third of all rows costs no more
than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarja.llm.common import staged, whole, words_of
from tarja.sources.tables import read_table

DIMENSIONS = ("source", "lang", "topic")
# Shares raised to this power and rescaled: below 1 it lifts small sources, languages and topics.
FLATTEN = 0.9
TOLERANCE = 1e-4
# Share of all tokens that is kept where no budget is given.
KEPT = 0.9


def topic_of(text: Column | str) -> Column:
    """A coarse topic from a text's form: table, code or markup, list, or prose."""
    body = whole(text)
    share = lambda chars: F.length(F.regexp_replace(body, f"[^{chars}]+", "")) * 100 / F.greatest(F.length(body), F.lit(1))
    return (
        F.when(share("|\\t") >= 2, "table")
        .when(share("{}<>=;#$%&*") >= 2, "markup")
        .when(share("\\n") >= 2, "list")
        .otherwise("prose")
    )


def _as_shares(sums: DataFrame) -> DataFrame:
    """``share`` rescaled to a sum of 1."""
    total = sums.agg(F.sum("share").alias("_total"))
    return sums.join(F.broadcast(total)).withColumn("share", F.try_divide("share", "_total")).drop("_total")


def flattened_targets(cells: DataFrame, dimension: str, flatten: float = FLATTEN) -> DataFrame:
    """Target shares of one dimension: its present token shares raised to ``flatten`` and rescaled."""
    return _as_shares(cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(flatten)).alias("share")))


def stated_targets(cells: DataFrame, dimension: str, shares: Mapping[str | None, float]) -> DataFrame:
    """Target shares of one dimension as given per value, rescaled over the values there are."""
    rows = [(value, float(share)) for value, share in shares.items()]
    stated = cells.sparkSession.createDataFrame(rows, "_value string, share double")
    present = cells.select(dimension).distinct().join(F.broadcast(stated), F.col(dimension).eqNullSafe(F.col("_value")))
    return _as_shares(present.select(dimension, "share"))


def raked(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE, max_sweeps: int = 100) -> DataFrame:
    """Adds ``weight``, the share of tokens each cell should have; one that is there already is the start.

    ``targets`` gives per dimension a table of its values and their ``share``; a
    value without a target gets none. A sweep scales the weights to each dimension in turn and
    is written to shared storage. Sweeps end when the largest relative error is within
    ``tolerance``, or where the targets contradict one another: when five sweeps have hardly
    lowered it, or after ``max_sweeps``.
    """
    rows = cells if "weight" in cells.columns else cells.withColumn("weight", F.col("tokens").cast("double"))
    errors = []
    for dimension, shares in targets.items():
        value = F.col(dimension).eqNullSafe(F.col("_value"))
        shares = shares.select(F.col(dimension).alias("_value"), F.col("share").alias(f"_{dimension}"))
        rows = rows.join(shares, value, "left").drop("_value").na.fill(0.0, [f"_{dimension}"])
    for _ in range(max_sweeps):
        error = F.lit(0.0)
        for dimension in targets:
            now = F.sum("weight").over(Window.partitionBy(dimension))
            target = F.col(f"_{dimension}")
            rows = rows.withColumn("_now", now)
            error = F.greatest("_error" if "_error" in rows.columns else F.lit(0.0), F.abs(F.col("_now") - target) / F.greatest(target, F.lit(1e-12)))
            scaled = F.when(F.col("_now") > 0, F.col("weight") * target / F.col("_now")).otherwise(0.0)
            rows = rows.withColumn("_error", F.when(target > 0, error).otherwise(0.0)).withColumn("weight", scaled)
        rows = staged(rows.drop("_now"), "mixing")
        errors.append(rows.agg(F.max("_error")).first()[0] or 0.0)
        if errors[-1] <= tolerance or len(errors) > 5 and errors[-1] > 0.99 * errors[-6]:
            break
        rows = rows.drop("_error")
    return rows.drop("_error", *[f"_{d}" for d in targets])


def shared_out(cells: DataFrame, targets: dict[str, DataFrame], budget: float) -> DataFrame:
    """Adds ``weight``, the tokens to keep of each cell: about ``budget`` in all, and never more than it has.

    What a cell kept whole leaves of its part goes to others of the same source, language or topic,
    and to all where there are none.
    """
    settled = []
    while True:
        cells = staged(raked(cells, targets).withColumn("weight", F.col("weight") * F.lit(float(budget))), "mixing")
        small = F.col("weight") >= F.col("tokens")
        used = cells.where(small).agg(F.sum("tokens")).first()[0]
        if not used:
            return reduce(DataFrame.unionByName, settled, cells)
        settled.append(cells.where(small).withColumn("weight", F.col("tokens").cast("double")))
        left = F.sum(F.col("weight") - F.when(small, F.col("tokens")).otherwise(0)).alias("share")
        sums = {d: cells.groupBy(d).agg(left, F.max(~small).alias("_more")).where("_more").drop("_more") for d in targets}
        targets = {d: _as_shares(sums[d]) for d in targets}
        cells, budget = cells.where(~small), max(budget - used, 0.0)


def uniform(id_col: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends on the id and the seed alone, so a rerun samples the same rows."""
    return F.shiftrightunsigned(F.xxhash64(id_col, F.lit(seed)), 11) / F.lit(float(2**53))


def sampling_rates(
    documents: DataFrame,
    tokens: Column,
    dimensions: Sequence[str] = DIMENSIONS,
    flatten: float = FLATTEN,
    targets: Mapping[str, Mapping[str | None, float]] | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Per cell: ``tokens``, ``weight``, those to keep, and ``probability`` of keeping a document."""
    cells = documents.groupBy(*dimensions).agg(F.sum(tokens).alias("tokens")).where("tokens > 0")
    cells = staged(cells, "mixing")
    if budget is None:
        budget = KEPT * (cells.agg(F.sum("tokens")).first()[0] or 0)
    stated = targets or {}
    shares = {d: stated_targets(cells, d, stated[d]) if d in stated else flattened_targets(cells, d, flatten) for d in dimensions}
    return shared_out(cells, shares, budget).withColumn("probability", F.col("weight") / F.col("tokens"))


def sampled(
    documents: DataFrame,
    flatten: float = FLATTEN,
    seed: int = 0,
    targets: Mapping[str, Mapping[str | None, float]] | None = None,
    budget: float | None = None,
) -> DataFrame:
    """Every document as struct ``row`` with ``topic``, ``n_tokens``, ``probability`` and ``sampled``.

    ``targets`` gives shares per value of a dimension, such as ``{"lang": {"es": 0.7, "en": 0.3}}``; values it
    leaves out are not kept. Other dimensions get their present shares, flattened. ``budget`` is the number of
    tokens to keep, by default ``KEPT`` of all.
    Tokens are counted as words. Null sources and languages are values of their own.
    Documents without words weigh nothing and are kept. Rows that repeat an id share their fate.
    """
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col("source").alias("source"),
        F.col("lang").alias("lang"),
        topic_of("text").alias("topic"),
        F.size(words_of(whole("text"))).cast("long").alias("n_tokens"),
    )
    cells = sampling_rates(rows, F.col("n_tokens"), DIMENSIONS, flatten, targets, budget)
    cells = cells.select(*[F.col(d).alias(f"_{d}") for d in DIMENSIONS], "weight", "probability")
    same = [F.col(d).eqNullSafe(F.col(f"_{d}")) for d in DIMENSIONS]
    rows = rows.join(cells, same, "left").withColumn("probability", F.coalesce("probability", F.lit(1.0)))
    return rows.withColumn("sampled", uniform("row.doc_id", seed) < F.col("probability"))


def mixed_documents(
    documents: DataFrame,
    flatten: float = FLATTEN,
    seed: int = 0,
    targets: Mapping[str, Mapping[str | None, float]] | None = None,
    budget: float | None = None,
) -> DataFrame:
    """The documents that ``sampled`` keeps, with their columns."""
    return sampled(documents, flatten, seed, targets, budget).where("sampled").select("row.*")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampling probability and outcome of every document."""
    rows = sampled(read_table(spark, base_dir, "documents"))
    return rows.select("row.doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled")
