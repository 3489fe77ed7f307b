"""The anonymizer: hash identifier columns, mask identifiers, then mask names.

Step order is fixed: hash_columns, the four identifier masks (documents,
phones, postal codes, plates), an optional barrier, then name masking. Each
step targets its own columns. Every step but the barrier is a native column
expression or an Arrow batch UDF in one projection, so the whole step chain is
row-local and adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarja.functions import rules
from tarja.functions.hashing import sha_hex
from tarja.operators import names as name_ops
from tarja.plans.recipe import NameStep, Recipe

MASK_STEPS = {
    "remove_personal_document": rules.DOCUMENT_RULES,
    "remove_telephone_number": rules.PHONE_RULES,
    "remove_address_info": rules.POSTAL_RULES,
    "remove_car_info": rules.PLATE_RULES,
}


def resolve_columns(df: DataFrame, columns: tuple[str, ...] | list[str]) -> list[str]:
    """Map step columns to the table's own spelling, matching without case; unknown names raise."""
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for c in columns:
        actual = by_lower.get(c.lower())
        if actual is None:
            raise ValueError(f"column {c!r} is not in the table")
        if actual not in out:
            out.append(actual)
    return out


def hash_columns(df: DataFrame, columns: list[str], salt: str | None = None, length: int | None = None, bits: int = 256) -> DataFrame:
    """Replace each column with the hex digest of its string form; null stays null."""
    cols = resolve_columns(df, columns)
    return df.withColumns({c: sha_hex(F.col(c), salt=salt, length=length, bits=bits) for c in cols})


def mask_columns(df: DataFrame, columns: list[str], rule_names: tuple[str, ...]) -> DataFrame:
    """Apply the named identifier rules, in order, to each column."""
    cols = resolve_columns(df, columns)
    return df.withColumns({c: rules.mask_rules(F.col(c), rule_names) for c in cols})


def mask_all_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """All seven identifier rules on each column."""
    return mask_columns(df, columns, tuple(n for n, _ in rules.RULES))


def name_dictionary(
    df: DataFrame,
    frequencies: DataFrame | None,
    step: NameStep,
) -> DataFrame:
    """The dictionary a name step uses: top names, harvested client names, extra names."""
    spark = df.sparkSession
    top = None
    if frequencies is not None and step.most_frequent != 0:
        top = name_ops.top_name_list(frequencies, step.most_frequent)
    harvested = None
    if step.client_name_column:
        (client_col,) = resolve_columns(df, [step.client_name_column])
        harvested = df.select(F.col(client_col).alias("name")).where(F.col("name").isNotNull()).distinct()
    return name_ops.build_name_dictionary(spark, top, harvested, list(step.extra_names))


def anonymize(
    df: DataFrame,
    recipe: Recipe,
    frequencies: DataFrame | None = None,
    barrier_dir: str | None = None,
    max_pattern_entries: int = name_ops.DEFAULT_MAX_PATTERN_ENTRIES,
    dictionary: name_ops.ResolvedDictionary | None = None,
) -> DataFrame:
    """Run the recipe's anonymizer steps over ``df``, keeping every row and column.

    Client names are harvested from the input before any hashing, so hashing
    the client-name column does not empty the dictionary. ``barrier_dir``, when
    given, materializes the masked rows there before name masking; the folder
    must be set explicitly and holds unmasked names. ``dictionary`` spares building the
    recipe's own one again.
    """
    if recipe.names is not None and dictionary is None:
        dictionary = name_ops.resolve_dictionary(name_dictionary(df, frequencies, recipe.names), max_pattern_entries)
    out = df
    if recipe.steps.get("hash_columns"):
        out = hash_columns(out, list(recipe.steps["hash_columns"]))
    for step, rule_names in MASK_STEPS.items():
        if recipe.steps.get(step):
            out = mask_columns(out, list(recipe.steps[step]), rule_names)
    if barrier_dir:
        out.write.mode("overwrite").parquet(barrier_dir)
        out = df.sparkSession.read.parquet(barrier_dir)
    if recipe.names is not None and recipe.names.columns:
        cols = resolve_columns(out, list(recipe.names.columns))
        out = name_ops.mask_names(out, cols, dictionary, max_pattern_entries=max_pattern_entries)
    return out
