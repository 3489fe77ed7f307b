"""Classes of people who cannot be told apart by two coarsened values.

Everyone starts in one class. A class is cut in two at a value as long as both sides keep enough people, each
time near the middle of the value that spreads it most. What remains is published as ranges that
are no wider than they must be.

Large classes are cut by aggregates, one level at a time for all of them at once. Classes that fit in a task
are then finished there, each by itself, with the same rule.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarja.session import fresh_dir
from tarja.sources.sinks import snapshot

# Rows of a class that one task finishes.
LOCAL_ROWS = 50_000
VALUES = ("first", "second")


def _cut(values: np.ndarray, person: np.ndarray, least: int) -> int | None:
    """The last value of the lower side, nearest to the middle, so that both sides hold ``least`` people; None if there is none."""
    order = np.lexsort((values, person))
    starts = np.flatnonzero(np.diff(person[order], prepend=-1))
    if len(starts) < least:
        return None
    ends = np.append(starts[1:], len(order)) - 1
    lowest = np.partition(values[order][starts], least - 1)[least - 1]
    highest = np.partition(values[order][ends], len(starts) - least)[len(starts) - least]
    if lowest >= highest:
        return None
    middle = np.partition(values, (len(values) - 1) // 2)[(len(values) - 1) // 2]
    return int(max(lowest, min(middle, highest - 1)))


def _finish(least: int, spans: dict[str, int]):
    """A function that cuts one class as often as possible and numbers the resulting ones."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        _, person = np.unique(rows["person"].to_numpy(), return_inverse=True)
        columns = {c: rows[c].to_numpy(np.int64) for c in VALUES if rows[c].notna().all()}
        number, found, open_classes = np.zeros(len(rows), np.int64), 0, [np.arange(len(rows))]
        while open_classes:
            here = open_classes.pop()
            widest = sorted(columns, key=lambda c: -np.ptp(columns[c][here]) / spans[c])
            for column in widest:
                values = columns[column][here]
                at = _cut(values, person[here], least)
                if at is not None:
                    open_classes += [here[values <= at], here[values > at]]
                    break
            else:
                number[here], found = found, found + 1
        return rows.assign(part=rows["part"] + "." + pd.Series(number, index=rows.index).astype(str))

    return run


def _cuts(rows: DataFrame, least: int, spans: dict[str, int]) -> DataFrame:
    """``part``, ``column`` and ``at``: where each class is cut. Classes that cannot be cut are missing."""
    pairs = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("value"), F.lit(spans[c]).alias("span")) for c in VALUES))
    values = rows.select("part", "person", F.inline(pairs)).where("value is not null")
    by = ["part", "column"]
    people = values.groupBy(*by, "person").agg(F.min("value").alias("low"), F.max("value").alias("high"))

    def bound(column, name: str) -> DataFrame:
        # A limited rank is cut off within each task first, so a class of any size leaves few rows.
        ranked = people.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(column)))
        return ranked.where(F.col("rank") <= least).where(F.col("rank") == least).select(*by, F.col(name).alias(f"{name}est"))

    middle = values.groupBy(*by).agg(
        F.percentile_approx("value", 0.5).alias("middle"), ((F.max("value") - F.min("value")) / F.first("span")).alias("width")
    )
    found = middle.join(bound(F.col("low").asc(), "low"), by).join(bound(F.col("high").desc(), "high"), by).where("lowest < highest")
    at = F.greatest("lowest", F.least("middle", F.col("highest") - 1)).alias("at")
    return found.groupBy("part").agg(F.max_by(F.struct("column", at), F.struct("width", "column")).alias("cut")).select("part", "cut.*")


def indistinct_classes(rows: DataFrame, least_people: int = 5, local_rows: int = LOCAL_ROWS) -> DataFrame:
    """``rows`` with ``part``, the class of each; those of classes with too few people are left out.

    ``rows`` has ``person`` and the integers ``first`` and ``second``, which may be null. Rows that lack the same values
    are divided among themselves. Every class holds at least ``least_people`` people, and none could be cut in two that do.
    """
    spark = rows.sparkSession
    lacks = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in VALUES))
    rows = rows.withColumns({"part": lacks, "done": F.lit(False)})
    widths = rows.agg(*((F.max(c) - F.min(c)).alias(c) for c in VALUES)).first()
    spans = {c: max(1, widths[c] or 1) for c in VALUES}
    while True:
        large = rows.where("not done").groupBy("part").count().where(F.col("count") > local_rows).select("part")
        if large.isEmpty():
            break
        cuts = _cuts(rows.join(large, "part", "left_semi"), least_people, spans)
        cuts = large.join(cuts, "part", "left").withColumn("large", F.lit(True))
        value = F.when(F.col("column") == VALUES[0], F.col(VALUES[0])).otherwise(F.col(VALUES[1]))
        side = F.when(F.col("at").isNull(), "").when(value <= F.col("at"), "0").otherwise("1")
        divided = rows.join(cuts, "part", "left").withColumns(
            {"part": F.concat("part", side), "done": F.col("done") | (F.col("large").isNotNull() & F.col("at").isNull())}
        )
        rows = snapshot(divided.select(*rows.columns), fresh_dir(spark, "anonymity"))
    finished = rows.where("not done").groupBy("part").applyInPandas(_finish(least_people, spans), rows.schema)
    rows = finished.unionByName(rows.where("done")).drop("done")
    people = rows.groupBy("part").agg(F.countDistinct("person").alias("people")).where(F.col("people") >= least_people)
    return rows.join(people.select("part"), "part", "left_semi")
