"""Identifier masks as native Spark column expressions.

The anonymizer replaces Brazilian identifiers in free text with a placeholder by
running seven Java regular expressions one after the other, each on the output of
the previous one. The rules are deliberately loose (no check digits, unescaped
dots, ``\\w`` for plate letters), so they also hit year ranges, amounts and other
numbers; that behaviour is intended and kept as is, so results stay comparable
across runs and with earlier exports.

Rules must not be merged into one alternation or reordered: the placeholder
starts and ends with ``_``, a word character, so an earlier replacement removes
word boundaries that a later rule would otherwise see.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

CONFIDENTIAL = "_confidential_"

# The seven identifier rules, Java regular expressions, in the order the
# anonymizer applies them: CPF, CNPJ and RG numbers, mobile and landline phone
# numbers, CEP postal codes, and old or Mercosul licence plates.
CPF = r"\b\d{3}.?\d{3}.?\d{3}-?\d{2}\b|\b\d{11}\b"
CNPJ = r"\b\d{2}.?\d{3}.?\d{3}\/\d{4}-?\d{2}\b|\b\d{14}\b"
RG = r"\b\d{2}\.?\d{3}\.?\d{3}-?\d\b"
MOBILE = r"(\d{2}|\(\d{2}\))[ .-]?\d{1}\s?\d{4}([ .-]?)\d{4}|(\d{2}|\(\d{2}\))[ .-]?\d{4}([ .-]?)\d{4}|(\d{1}\s?\d{4}|\d{4,})[ .-]?\d{4}"
LANDLINE = r"\(\d{2}\)\d{4}-?\d{4}\b|\b\d{4}-?\d{4}\b"
CEP = r"\b\d{2,}[ .-]?\d{3,}[ .-]?\d{3}\b"
PLATE = r"\b\w{3}[ .-]?\d{4}\b|\b\w{3}[ .-]?\d{1}[ .-]?\w{1}[ .-]?\d{2}\b"

RULES: tuple[tuple[str, str], ...] = (
    ("cpf", CPF),
    ("cnpj", CNPJ),
    ("rg", RG),
    ("mobile", MOBILE),
    ("landline", LANDLINE),
    ("cep", CEP),
    ("plate", PLATE),
)

# Rule groups, one per anonymizer step.
DOCUMENT_RULES = ("cpf", "cnpj", "rg")
PHONE_RULES = ("mobile", "landline")
POSTAL_RULES = ("cep",)
PLATE_RULES = ("plate",)

# A word character for ``\b``: any Unicode letter or decimal digit, or ``_``.
# JDK 17 draws word boundaries this way, while JDK 19 and later make ``\b``
# ASCII-only. Spelling the boundary out keeps results identical on every JDK a
# cluster may run.
WORD_CHAR = r"[\p{L}\p{Nd}_]"
UNICODE_BOUNDARY = rf"(?:(?<={WORD_CHAR})(?!{WORD_CHAR})|(?<!{WORD_CHAR})(?={WORD_CHAR}))"

# A letter, digit or class of them that must occur, right after or right before a boundary.
# With a word character on one side, only the other side is left to check. The same holds for a space.
LETTERS = "A-Za-z0-9À-ÖØ-öø-ɏ"
SURE_AHEAD = re.compile(rf"(?:\\[dw]|[{LETTERS}])(?![*?]|\{{0)")
SPACE_AHEAD = re.compile(r" (?![*?]|\{0)")
SURE_BEHIND = re.compile(rf"(?:\\[dw]|(?<!\\)(?:[{LETTERS}]|\[[{LETTERS}]+\]))(?:\{{[1-9][0-9]*(?:,[0-9]*)?\}}|\+)?\Z")


def boundary_between(before: str, after: str) -> str:
    """The cheapest look-around equal to a Unicode word boundary between two parts of a pattern."""
    if SURE_AHEAD.match(after):
        return rf"(?<!{WORD_CHAR})"
    if SPACE_AHEAD.match(after):
        return rf"(?= )(?<={WORD_CHAR})"
    if SURE_BEHIND.search(before) and not re.search(r"\\[xu0-9c][^\\]*\Z", before):
        return rf"(?!{WORD_CHAR})"
    return UNICODE_BOUNDARY


def with_unicode_boundaries(pattern: str) -> str:
    """Return ``pattern`` with every ``\\b`` spelled out as a Unicode word boundary."""
    out: list[str] = []
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            out.append(boundary_between(pattern[:i], pattern[i + 2 :]) if nxt == "b" else ch + nxt)
            i += 2
        else:
            out.append(ch)
            i += 1
    return "".join(out)


# What every match of a rule begins with. Most places in a text fail this short test, which spares them the
# rule's alternatives and look-arounds.
BEGINNINGS = {
    "cpf": r"\d\d",
    "cnpj": r"\d\d",
    "rg": r"\d\d",
    "mobile": r"[\d(]",
    "landline": r"[\d(]",
    "cep": r"\d\d",
    "plate": r"\w{3}[ .-]?\d",
}

_RULE_PATTERNS = {name: f"(?={BEGINNINGS[name]})(?:{with_unicode_boundaries(p)})" for name, p in RULES}


def rule_pattern(name: str) -> str:
    """The JDK-independent Java pattern of one named rule."""
    return _RULE_PATTERNS[name]


def mask_rule(col: Column | str, name: str, placeholder: str = CONFIDENTIAL) -> Column:
    """Replace every match of one rule with ``placeholder``; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, F.lit(rule_pattern(name)), F.lit(placeholder))


def mask_rules(col: Column | str, names: tuple[str, ...], placeholder: str = CONFIDENTIAL) -> Column:
    """Apply the named rules in the given order, each to the previous output."""
    c = F.col(col) if isinstance(col, str) else col
    for name in names:
        c = mask_rule(c, name, placeholder)
    return c


def mask_documents(col: Column | str) -> Column:
    """CPF, then CNPJ, then RG numbers."""
    return mask_rules(col, DOCUMENT_RULES)


def mask_phones(col: Column | str) -> Column:
    """Mobile, then landline numbers, area code optional."""
    return mask_rules(col, PHONE_RULES)


def mask_postal_codes(col: Column | str) -> Column:
    """CEP postal codes; street names and numbers are left alone."""
    return mask_rules(col, POSTAL_RULES)


def mask_plates(col: Column | str) -> Column:
    """Old (``ABC-1234``) and Mercosul (``ABC1D23``) plates."""
    return mask_rules(col, PLATE_RULES)


def mask_all(col: Column | str) -> Column:
    """All seven rules in the anonymizer's fixed order."""
    return mask_rules(col, tuple(name for name, _ in RULES))
