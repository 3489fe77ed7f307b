"""Text cleaning expressions: accent folding, blank filter, word removal, pattern flags."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tarja.functions.keywords import alternatives
from tarja.functions.rules import WORD_CHAR, with_unicode_boundaries

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Accents that Latin letters carry most often: acute, tilde, circumflex, cedilla, grave and diaeresis.
LATIN_MARKS = "\u0301\u0303\u0302\u0327\u0300\u0308"

# Fixed noise patterns deleted after the caller's words, case-sensitive and
# unanchored, in this order.
NOISE_PATTERNS = ("confidential", r"cpf|cnpj", "telefone", r"(https|http|www)\w+", "endereco")

# Replacements nested in one expression. Longer chains grow too deep for the optimizer,
# so lists are applied in steps of this many.
PATTERNS_PER_STEP = 100
# Plain words that one pattern holds.
WORDS_PER_PATTERN = 20_000


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fold_text(text: object) -> str:
    """NFKD, then drop characters of non-zero canonical combining class; None gives ''."""
    if not isinstance(text, str) or not text:
        return ""
    if text.isascii():
        return text
    folded = unicodedata.normalize("NFKD", text)
    for mark in LATIN_MARKS:
        folded = folded.replace(mark, "")
    if not folded.isascii():
        for ch in set(folded):
            if unicodedata.combining(ch):
                folded = folded.replace(ch, "")
    return folded


@F.pandas_udf(StringType())
def _fold_accents_udf(texts: pd.Series) -> pd.Series:
    return pd.Series([fold_text(t) for t in texts], index=texts.index, dtype=object)


def is_ascii(col: Column | str) -> Column:
    """True when every character is ASCII: UTF-8 then takes one byte per character."""
    c = _col(col)
    return F.length(c) == F.octet_length(c)


def fold_accents(col: Column | str) -> Column:
    """Strip accents and expand compatibility characters, keeping case.

    Exact Unicode NFKD needs current Unicode tables, which the JVM lacks, so
    texts with non-ASCII characters are folded in Python on Arrow batches. ASCII
    texts are their own NFKD form; they stay on the JVM and reach Python as nulls.
    Null becomes ''.
    """
    c = _col(col)
    ascii_text = is_ascii(c)
    folded = _fold_accents_udf(F.when(~ascii_text, c))
    return F.when(ascii_text, c).otherwise(folded)


def ascii_lower(col: Column | str) -> Column:
    """Lower-case ASCII letters only, leaving every other character in place."""
    return F.translate(_col(col), ASCII_UPPER, ASCII_LOWER)


def trim_white_space(col: Column | str) -> Column:
    """Remove leading and trailing ASCII white space; inner spaces stay."""
    return F.regexp_replace(_col(col), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")


def filter_empty(col: Column | str) -> Column:
    """True unless the value is null, '' or exactly one space; nothing is trimmed."""
    c = _col(col)
    return c.isNotNull() & (c != F.lit("")) & (c != F.lit(" "))


def _is_plain(word: str) -> bool:
    return word != "" and all(ch.isalpha() or ch in "0123456789" for ch in word)


def _any_whole_word(words: list[str]) -> str:
    """One pattern for several plain words."""
    if len(words) == 1:
        # A single word is found first; only then is the character before it looked at.
        return rf"(?i){words[0]}(?<!{WORD_CHAR}{words[0]})(?!{WORD_CHAR})"
    return rf"(?i)(?<!{WORD_CHAR})(?:{alternatives(words)})(?!{WORD_CHAR})"


def word_patterns(words: list[str]) -> list[str]:
    """Deletion patterns for a word list: each word as ``(?i)\\b<word>\\b``, then the fixed noise patterns.

    Words are regular-expression fragments and are used unescaped, so ``a|b`` is
    anchored only at its outer ends. Plain words that follow one another share a pattern: deleting
    one whole word neither makes nor breaks another, so their order does not matter.
    """
    patterns = []
    for plain, run in groupby(words, _is_plain):
        run = list(run)
        if plain:
            patterns += [_any_whole_word(run[at : at + WORDS_PER_PATTERN]) for at in range(0, len(run), WORDS_PER_PATTERN)]
        else:
            patterns += [with_unicode_boundaries(rf"(?i)\b{word}\b") for word in run]
    return patterns + list(NOISE_PATTERNS)


def delete_patterns(df: DataFrame, column: str, patterns: list[str]) -> DataFrame:
    """Delete every match of each pattern from ``column``, in order; spaces are not collapsed; null stays null."""

    def step(part: list[str]) -> Callable[[Column], Column]:
        return lambda text: reduce(lambda t, p: F.regexp_replace(t, F.lit(p), F.lit("")), part, text)

    for at in range(0, len(patterns), PATTERNS_PER_STEP):
        # Inside a lambda the chain is evaluated as it stands. Generated code for
        # it would outgrow what the JVM takes as one method.
        cleaned = F.get(F.transform(F.array(column), step(patterns[at : at + PATTERNS_PER_STEP])), F.lit(0))
        # Naming the column twice keeps the optimizer from nesting one step in the next.
        df = df.withColumn(column, F.when(F.col(column) != "", cleaned).otherwise(F.col(column)))
    return df


def remove_words(df: DataFrame, column: str, words: list[str]) -> DataFrame:
    """Delete the caller's words from ``column``, then the five fixed noise patterns."""
    return delete_patterns(df, column, word_patterns(words))


def unicode_pattern(pattern: str) -> str:
    """A flag pattern with Unicode classes and LF-only line ends, as Python ``re`` reads it."""
    return "(?Ud)" + pattern


def contains_pattern(text: Column | str, pattern: Column | str | None) -> Column:
    """1 if ``pattern`` occurs anywhere in ``text``, else 0; null for null text or pattern.

    ``pattern`` may be a literal string or a column holding one pattern per row.
    A literal keeps the compiled expression cached; a column recompiles when the
    value changes from row to row.
    """
    t = _col(text)
    if pattern is None:
        return F.lit(None).cast("long")
    if isinstance(pattern, str):
        return F.when(t.isNotNull(), t.rlike(unicode_pattern(pattern)).cast("long"))
    return F.when(
        t.isNotNull() & pattern.isNotNull(),
        F.regexp_like(t, F.concat(F.lit("(?Ud)"), pattern)).cast("long"),
    )


def invalid_patterns(spark, patterns: list[str]) -> list[tuple[str, str]]:
    """(pattern, reason) for each pattern the JVM's regular-expression compiler rejects.

    Checked on the driver before a job starts, so a malformed word or rule fails
    fast with its text instead of failing every task.
    """
    compiler = spark._jvm.java.util.regex.Pattern
    bad = []
    for p in patterns:
        try:
            compiler.compile(p)
        except Exception as exc:
            bad.append((p, str(exc).splitlines()[0][:200]))
    return bad


def _pickle_by_value() -> None:
    """Ship this module's UDF code with each job, so Python workers need not import the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
