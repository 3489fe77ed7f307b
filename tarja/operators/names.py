"""Name dictionaries and dictionary-based name masking.

A dictionary is a one-column DataFrame ``name``: folded, lower-cased, trimmed,
distinct. It is built from the most frequent first names of a frequency list,
from names harvested out of the data (client names) and from extra names.

Masking has two plans, chosen by a bounded size check on the dictionary:

* up to ``max_pattern_entries`` entries, the dictionary is compiled into one
  regular expression that every task evaluates natively on its own rows, with
  no shuffle;
* beyond that (harvested dictionaries grow with the data), a bitmap of bounded size tells
  each task where in its texts an entry may stand (``name_places``). Only these stretches
  are joined with the dictionary, once per distinct text, and only rows that hold one
  are shuffled. The leftmost-longest non-overlapping hits are put back into the rows.
  Common names and repeated texts are divided over many tasks.

Both plans give identical results.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarja.functions.keywords import NAME_PLACEHOLDER, keyword_matches, keyword_pattern, replace_keywords
from tarja.functions.text import ascii_lower, fold_accents, trim_white_space
from tarja.operators.columns import global_rank
from tarja.operators.name_places import entry_bitmap, possible_places, put_over
from tarja.operators.spread_join import join_spread

DEFAULT_MAX_PATTERN_ENTRIES = 50_000

# An entry up to its last word character.
_WORDS = r"(?s)^[A-Za-z0-9_](?:.*[A-Za-z0-9_])?"
_SPANS = "array<struct<pos:int,len:int,name:string>>"


# --- frequency list -----------------------------------------------------------


def _check_k(k: int | None) -> None:
    if k is not None and k < 0:
        raise ValueError("the number of names must be non-negative or None")


def _by_frequency() -> list[Column]:
    return [F.col("frequency_total").desc_nulls_last(), F.col("first_name").asc()]


def top_names(frequencies: DataFrame, k: int | None = None) -> DataFrame:
    """The ``k`` most frequent names with their 1-based rank.

    Order: ``frequency_total`` descending with nulls last, then ``first_name``
    by code point, so ties are repeatable. ``None`` keeps every row, 0 none.
    Repeated names stay separate rows.
    """
    _check_k(k)
    ordered = frequencies.select("first_name", "frequency_total")
    if k is not None:
        # The limit runs as a distributed top-k; ranking k rows in one task is bounded by k.
        limited = ordered.orderBy(*_by_frequency()).limit(k)
        return limited.select(
            F.row_number().over(Window.orderBy(*_by_frequency())).cast("int").alias("rank"),
            "first_name",
            "frequency_total",
        )
    # Whole list: a distributed global rank, never a single-task window.
    ranked = global_rank(ordered, _by_frequency(), "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "first_name", "frequency_total")


def top_name_list(frequencies: DataFrame, k: int | None = None) -> DataFrame:
    """First names of the top ``k`` rows, as a one-column ``name`` DataFrame (no rank)."""
    _check_k(k)
    ordered = frequencies.select("first_name", "frequency_total")
    if k is not None:
        ordered = ordered.orderBy(*_by_frequency()).limit(k)
    return ordered.select(F.col("first_name").alias("name"))


def normalize_name(col: Column | str) -> Column:
    """Dictionary form of a name: folded, lower-cased, trimmed of outer white space."""
    return trim_white_space(F.lower(fold_accents(col)))


def distinct_names(df: DataFrame, column: str | None) -> DataFrame:
    """Distinct lower-cased whole values of ``column``; no rows when no column is named."""
    spark = df.sparkSession
    if not column:
        return spark.createDataFrame([], "name string")
    return df.select(F.lower(F.col(column)).alias("name")).where(F.col("name").isNotNull()).distinct()


def build_name_dictionary(
    spark,
    top: DataFrame | None = None,
    harvested: DataFrame | None = None,
    extra_names: list[str] | None = None,
) -> DataFrame:
    """Union of the top names, harvested names and extra names, normalized and distinct.

    Each input is a DataFrame with a ``name`` column. Raw values are deduplicated
    before folding so the Python folding sees each spelling once.
    """
    parts = []
    for part in (top, harvested):
        if part is not None:
            parts.append(part.select(F.col("name").cast("string")))
    extras = [e for e in (extra_names or [])]
    if extras:
        parts.append(spark.createDataFrame([(e,) for e in extras], "name string"))
    if not parts:
        return spark.createDataFrame([], "name string")
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p)
    raw = raw.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    # The count keeps the optimizer from folding every row first, to drop empty names early.
    spelling = F.when(F.col("n") > 0, F.col("name"))
    return (
        raw.select(normalize_name(spelling).alias("name"))
        .where(F.col("name") != "")
        .distinct()
    )


def merge_name_variants(frequencies: DataFrame) -> DataFrame:
    """Merge spellings that fold to the same upper-case name, summing their totals."""
    keyed = frequencies.select(
        trim_white_space(F.upper(fold_accents("first_name"))).alias("name"),
        "first_name",
        "frequency_total",
    )
    return keyed.groupBy("name").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("frequency_total").alias("frequency_total"),
        F.array_sort(F.collect_set("first_name")).alias("spellings"),
    )


# --- masking ------------------------------------------------------------------


class ResolvedDictionary:
    """A dictionary after its size check: either a compiled pattern or a DataFrame to join."""

    def __init__(self, pattern: str | None, table: DataFrame | None, size: int | None):
        self.pattern = pattern
        self.table = table
        self.size = size

    @property
    def is_pattern(self) -> bool:
        return self.table is None


def resolve_dictionary(
    dictionary: DataFrame, max_pattern_entries: int = DEFAULT_MAX_PATTERN_ENTRIES
) -> ResolvedDictionary:
    """Fetch at most ``max_pattern_entries + 1`` names; compile them if they all fit."""
    table = _kept(dictionary.select("name").distinct())
    names = [r[0] for r in table.limit(max_pattern_entries + 1).collect()]
    if len(names) <= max_pattern_entries:
        table.unpersist()
        return ResolvedDictionary(keyword_pattern(names), None, len(names))
    return ResolvedDictionary(None, table, None)


def _kept(df: DataFrame) -> DataFrame:
    """Keep ``df`` on the executors' disks, as the join plan reads it several times.

    The upstream work (masks, folding) then runs once, and text whose names are
    not masked yet never reaches shared storage. A lost executor's part is
    computed again.
    """
    return df.persist(StorageLevel.DISK_ONLY)


def _entries(dictionary: DataFrame) -> DataFrame:
    """The entries by ``key``, their part up to the last word character, with ``tails``, what may follow it."""
    key = F.regexp_extract("name", _WORDS, 0)
    rows = dictionary.select(key.alias("key"), F.substr("name", F.length(key) + 1).alias("tail")).where("key <> ''")
    return _kept(rows.groupBy("key").agg(F.collect_set("tail").alias("tails")))


def _with_places(df: DataFrame, columns: list[str], entries: DataFrame) -> DataFrame:
    """``df`` with ``__places_i`` for each column, and ``__tid_i``, a digest of texts that have places."""
    bitmap = df.sparkSession.sparkContext.broadcast(entry_bitmap(entries))
    df = df.withColumns({f"__places_{i}": possible_places(ascii_lower(c), bitmap) for i, c in enumerate(columns)})
    digests = {f"__tid_{i}": F.when(F.size(f"__places_{i}") > 0, F.unhex(F.sha2(c, 256))) for i, c in enumerate(columns)}
    return _kept(df.withColumns(digests))


def _join_spans(keyed: DataFrame, columns: list[str], entries: DataFrame) -> DataFrame:
    """Leftmost-longest non-overlapping dictionary spans per distinct text that has any: ``tid`` and ``spans``.

    A span is the ``pos`` of its first character, from 0, its ``len`` and the ``name`` found.
    """
    texts = [
        keyed.where(F.col(f"__tid_{i}").isNotNull()).select(F.col(f"__tid_{i}").alias("tid"), F.col(f"__places_{i}").alias("places"))
        for i in range(len(columns))
    ]
    texts = reduce(DataFrame.unionByName, texts).dropDuplicates(["tid"])
    looked_up = _kept(texts.select("tid", F.inline("places")))
    hits = join_spread(looked_up, entries, "key", F.struct("tid", "pos"))
    fitting = F.filter("tails", lambda tail: F.startswith("gap", tail) & (F.length(tail) < F.length("gap")))
    hits = hits.select("tid", "pos", "key", F.explode(fitting).alias("tail")).select("tid", "pos", F.concat("key", "tail").alias("name"))
    hit = F.struct("pos", (-F.length("name")).alias("neg"), "name")
    grouped = hits.groupBy("tid").agg(F.sort_array(F.collect_set(hit)).alias("c"))
    init = F.struct(F.lit(0).alias("free"), F.array().cast(_SPANS).alias("spans"))
    chosen = F.aggregate(
        "c",
        init,
        lambda acc, x: F.when(
            x["pos"] >= acc["free"],
            F.struct(
                (x["pos"] - x["neg"]).alias("free"),
                F.array_append(acc["spans"], F.struct(x["pos"].alias("pos"), (-x["neg"]).alias("len"), x["name"].alias("name"))).alias("spans"),
            ),
        ).otherwise(acc),
    )
    return grouped.select("tid", chosen["spans"].alias("spans"))


def _replace_by_join(df: DataFrame, columns: list[str], dictionary: DataFrame, placeholder: str) -> DataFrame:
    entries = _entries(dictionary)
    keyed = _with_places(df, columns, entries)
    spans = _join_spans(keyed, columns, entries)
    digests = [f"__tid_{i}" for i in range(len(columns))]
    without_places = F.coalesce(*digests).isNull()
    out = keyed.where(~without_places).select(*df.columns, *digests, F.monotonically_increasing_id().alias("__row"))
    for c, tid in zip(columns, digests, strict=True):
        found = spans.select(F.col("tid").alias(tid), F.col("spans").alias("__spans"))
        out = join_spread(out, found, tid, "__row", "left", counted=keyed)
        out = out.withColumn(c, put_over(c, "__spans.pos", "__spans.len", F.lit(placeholder))).drop("__spans")
    return out.select(*df.columns).unionByName(keyed.where(without_places).select(*df.columns))


def replace_names(
    df: DataFrame,
    columns: list[str],
    dictionary: DataFrame | ResolvedDictionary,
    placeholder: str = NAME_PLACEHOLDER,
    max_pattern_entries: int = DEFAULT_MAX_PATTERN_ENTRIES,
) -> DataFrame:
    """Replace whole-word dictionary names in ``columns`` with ``placeholder``, text unfolded."""
    resolved = (
        dictionary
        if isinstance(dictionary, ResolvedDictionary)
        else resolve_dictionary(dictionary, max_pattern_entries)
    )
    if resolved.is_pattern:
        return df.withColumns({c: replace_keywords(F.col(c), resolved.pattern, placeholder) for c in columns})
    return _replace_by_join(df, columns, resolved.table, placeholder)


def mask_names(
    df: DataFrame,
    columns: list[str],
    dictionary: DataFrame | ResolvedDictionary,
    placeholder: str = NAME_PLACEHOLDER,
    max_pattern_entries: int = DEFAULT_MAX_PATTERN_ENTRIES,
) -> DataFrame:
    """Fold accents in ``columns`` (null becomes ''), then replace dictionary names."""
    folded = df.withColumns({c: fold_accents(F.col(c)) for c in columns})
    return replace_names(folded, columns, dictionary, placeholder, max_pattern_entries)


def name_hits(
    df: DataFrame,
    column: str,
    dictionary: DataFrame | ResolvedDictionary,
    fold: bool = True,
    max_pattern_entries: int = DEFAULT_MAX_PATTERN_ENTRIES,
) -> DataFrame:
    """Per dictionary entry: ``hits`` (matched spans) and ``rows_with_hit`` over all rows.

    Counting happens per row first, so a very common name only adds one
    partial count per task before the shuffle.
    """
    resolved = (
        dictionary
        if isinstance(dictionary, ResolvedDictionary)
        else resolve_dictionary(dictionary, max_pattern_entries)
    )
    text = fold_accents(F.col(column)) if fold else F.col(column)
    if resolved.is_pattern:
        matched = df.select(F.transform(keyword_matches(text, resolved.pattern), ascii_lower).alias("m"))
    else:
        entries = _entries(resolved.table)
        rows = _with_places(df.select(text.alias("t")), ["t"], entries)
        spans = _join_spans(rows, ["t"], entries)
        rows = rows.where("__tid_0 is not null").select(F.col("__tid_0").alias("tid"), F.monotonically_increasing_id().alias("row"))
        matched = join_spread(rows, spans, "tid", "row").select(F.col("spans.name").alias("m"))
    per_row = matched.select(
        F.explode(
            F.transform(
                F.array_distinct("m"),
                lambda e: F.struct(e.alias("name"), F.size(F.filter("m", lambda x: x == e)).alias("n")),
            )
        ).alias("h")
    )
    return per_row.groupBy(F.col("h.name").alias("name")).agg(
        F.sum("h.n").cast("bigint").alias("hits"), F.count(F.lit(1)).alias("rows_with_hit")
    )
