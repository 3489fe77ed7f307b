"""Column-level operators: renaming, export projection, table shape and preview."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DATE_PART_COLUMNS = ("P_YEAR", "P_MONTH", "P_DAY")


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every top-level column name in one projection; values are untouched."""
    lowered = [c.lower() for c in df.columns]
    seen: dict[str, str] = {}
    for original, low in zip(df.columns, lowered):
        if low in seen:
            raise ValueError(f"columns {seen[low]!r} and {original!r} collide once lower-cased")
        seen[low] = original
    return df.toDF(*lowered)


def computed_once(df: DataFrame, column: str) -> DataFrame:
    """``df`` with ``column`` computed before any filter looks at it.

    Spark moves filters towards the source and repeats in them, several times over, the expressions they look at.
    What comes out of an explode stays where it is, so costly masks run once per row, on all the tasks meant for them.
    """
    return df.withColumn(column, F.explode(F.array(column)))


def select_export_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep ``columns`` in list order, then ``P_YEAR``, ``P_MONTH``, ``P_DAY``.

    Names match without regard to case and keep the table's spelling; names the
    table lacks are skipped, and a name listed twice is kept once.
    """
    by_lower = {c.lower(): c for c in df.columns}
    chosen: list[str] = []
    for name in list(columns) + list(DATE_PART_COLUMNS):
        actual = by_lower.get(str(name).lower())
        if actual is not None and actual not in chosen:
            chosen.append(actual)
    return df.select(*[F.col(f"`{c}`") for c in chosen])


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: ``table_name``, ``row_count``, ``column_count``, ``column_names``."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).cast("array<string>").alias("column_names"),
    )


def preview(df: DataFrame, order_by: list[str] | None = None, limit: int = 20) -> DataFrame:
    """The first ``limit`` rows, in a defined order when ``order_by`` is given.

    With an order this plans as a distributed top-k, never a full sort.
    """
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(limit)


def global_rank(df: DataFrame, order: list, name: str) -> DataFrame:
    """``df`` with a 1-based position column ``name`` in the total order ``order``.

    The rows are range-partitioned and sorted by Spark. A row's place within its
    partition is then raised by the sizes of the partitions before it, so nothing but
    one count per partition is brought together. The order should be total (break
    ties) for positions to be repeatable.
    """
    # The high bits of the id are the partition, the low 33 bits the place in it.
    placed = df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).persist(StorageLevel.DISK_ONLY)
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")
    starts = F.broadcast(sizes.select("_part", before.alias("_before")))
    place = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_before") + 1
    return placed.withColumn("_part", part).join(starts, "_part").select(*[F.col(f"`{c}`") for c in df.columns], place.alias(name))
