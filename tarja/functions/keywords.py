"""Whole-word dictionary replacement as one native regular expression.

Matching rules: word characters are ``[A-Za-z0-9_]`` (accented letters are not
word characters). The text is scanned left to right; at each position that
starts a word, the longest dictionary entry equal to the following characters,
ignoring ASCII case, and followed by a non-word character or the end, is
replaced and scanning continues after it; otherwise the word is skipped.
Matches never overlap and a phrase becomes one placeholder.

A Java regex gives exactly these semantics: a look-behind anchors matches at
word starts, a look-ahead requires the word to end, ``(?i)`` without Unicode
case folds ASCII letters only, and the regex engine's leftmost, non-overlapping
scan is the one described above. The entries are laid out as a trie, so that at
each position the engine follows one branch per character instead of trying
every entry in turn; greedy optional groups make longer entries win, with a
fallback to shorter ones when the longer one is not followed by a word end.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_PLACEHOLDER = "_name_"
WORD_CLASS = "A-Za-z0-9_"

_END = ""


def _is_word_char(ch: str) -> bool:
    return ch.isascii() and (ch.isalnum() or ch == "_")


def _escape(ch: str) -> str:
    return ch if _is_word_char(ch) else f"\\x{{{ord(ch):x}}}"


def matchable_entries(entries: Iterable[str | None]) -> list[str]:
    """Entries that can ever match: non-empty and starting with a word character, without repeats."""
    return sorted({e for e in entries if e and _is_word_char(e[0])})


def alternatives(entries: Iterable[str]) -> str:
    """A Java pattern for any of the non-empty ``entries``, longest first, laid out as a trie; '' without entries."""
    trie: dict = {}
    for entry in entries:
        node = trie
        for ch in entry:
            node = node.setdefault(ch, {})
        node[_END] = {}

    def emit(node: dict) -> str:
        branches = [_escape(ch) + emit(child) for ch, child in sorted(node.items()) if ch != _END]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        if _END in node:
            if len(branches) == 1 and len(body) > 1:
                body = "(?:" + body + ")"
            return body + "?"
        return body

    return emit(trie)


def keyword_pattern(entries: Iterable[str | None]) -> str | None:
    """The trie-shaped Java pattern for lower-cased entries, or None when nothing can match."""
    body = alternatives(matchable_entries(entries))
    return f"(?i)(?<![{WORD_CLASS}])(?:{body})(?![{WORD_CLASS}])" if body else None


def replace_keywords(col: Column | str, pattern: str | None, placeholder: str = NAME_PLACEHOLDER) -> Column:
    """Replace every dictionary match with ``placeholder``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    if pattern is None:
        return c
    return F.regexp_replace(c, F.lit(pattern), F.lit(placeholder))


def keyword_matches(col: Column | str, pattern: str | None) -> Column:
    """The matched spans, in text order, as the replacement would see them."""
    c = F.col(col) if isinstance(col, str) else col
    if pattern is None:
        return F.when(c.isNotNull(), F.array().cast("array<string>"))
    return F.regexp_extract_all(c, F.lit(pattern), F.lit(0))
