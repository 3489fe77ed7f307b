"""Line-level language identification from function-word profiles.

Each language has a short list of frequent function words that rarely occur in
the others. A line is labelled with the language whose words it holds most
often; ties go to the language listed first, and a line without any listed
word is ``und`` (undetermined). Lookups are hash-set membership tests inside
native expressions, so detection stays on the JVM and row-local.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDETERMINED = "und"

# Function words per language (lower case), chosen so that no word appears in
# two lists. Order of the languages breaks ties.
FUNCTION_WORDS: dict[str, tuple[str, ...]] = {
    "pt": (
        "o", "não", "você", "vocês", "é", "um", "uma", "com", "muito", "obrigado", "obrigada", "isso",
        "meu", "minha", "seu", "sua", "teu", "tua", "também", "então", "pelo", "pela", "pelos", "pelas",
        "nós", "são", "foi", "tem", "do", "da", "dos", "os", "ao", "aos", "em", "na", "nas", "num",
        "numa", "eu", "estou", "já", "só", "até", "ele", "ela", "lhe", "lhes", "quem", "qual", "quando", "nem",
    ),
    "es": (
        "el", "los", "las", "una", "y", "pero", "muy", "usted", "gracias", "del", "más", "eso", "yo",
        "tengo", "hay", "sí", "mi", "qué", "ahora", "bueno", "también", "lo", "su", "sus", "fue", "es",
        "con", "al", "ha", "han", "cuando", "donde",
    ),
    "en": (
        "the", "and", "of", "to", "is", "in", "that", "it", "for", "was", "on", "are", "with", "as",
        "this", "be", "at", "by", "have", "from", "or", "they", "which", "you", "not", "we",
    ),
    "fr": (
        "le", "les", "et", "des", "est", "une", "du", "qui", "dans", "pour", "pas", "sur", "au", "avec",
        "ce", "il", "elle", "sont", "nous", "vous", "plus", "aux", "cette", "ont",
    ),
    "de": (
        "der", "die", "das", "und", "ist", "nicht", "ein", "eine", "zu", "den", "von", "mit", "sich",
        "auf", "für", "im", "dem", "auch", "werden", "aus", "er", "hat", "dass", "sie", "ich", "wir",
    ),
}


def language_scores(text: Column | str) -> Column:
    """A struct with one count of function-word hits per language."""
    c = F.col(text) if isinstance(text, str) else text
    tokens = F.regexp_extract_all(F.lower(c), F.lit(r"\p{L}+"), F.lit(0))
    return F.struct(*[F.size(F.filter(tokens, _member_of(words))).alias(lang) for lang, words in FUNCTION_WORDS.items()])


def _member_of(words: tuple[str, ...]):
    def test(token: Column) -> Column:
        return token.isin(*words)

    return test


def detect_language(text: Column | str) -> Column:
    """The language code with the most function-word hits; ``und`` when none; null for null text."""
    c = F.col(text) if isinstance(text, str) else text
    scores = language_scores(c)
    langs = list(FUNCTION_WORDS)
    best = F.greatest(*[scores[lang] for lang in langs])
    label = F.lit(UNDETERMINED)
    for lang in reversed(langs):
        label = F.when(scores[lang] == best, F.lit(lang)).otherwise(label)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(best == 0, F.lit(UNDETERMINED)).otherwise(label)


def detection_confidence(text: Column | str) -> Column:
    """Share of all function-word hits that belong to the winning language; null without hits."""
    scores = language_scores(text)
    langs = list(FUNCTION_WORDS)
    best = F.greatest(*[scores[lang] for lang in langs])
    total = sum((scores[lang] for lang in langs), F.lit(0))
    return F.when(total > 0, best / total)
