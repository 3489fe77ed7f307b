"""Quality rules combined by weak supervision.

Each rule looks at one property of a text and votes good or bad, or abstains.
No rule decides alone. Expectation-maximisation over the counts of vote patterns
estimates how often each rule votes which way on good and on bad texts. The
verdict is the posterior probability of a good text given all its votes.

The counts cover every document, and there are at most 3 ** rules patterns, so
the fit costs the same for any number of documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.llm.common import staged, whole, words_of
from tarja.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_POSTERIOR = 0.5
METRICS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_distinct"
]


def measured(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` as a struct column ``row``, with the measures of each text beside it.

    A repeated word lies in a five-word window that occurs twice or more in the
    same text. Null texts are measured as empty.
    """
    df = documents.select(F.struct("*").alias("row"), whole(text_col).alias("body"))
    df = df.withColumns(
        {
            "words": words_of(F.col("body")),
            "lines": F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        }
    )
    n = F.size("words")
    window = F.transform(
        F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)])
    )
    only = lambda chars: F.length(F.regexp_replace("body", f"[^{chars}]+", ""))
    df = df.select(
        "row",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        only("#*$%&|<>").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        only("A-Z").cast("long").alias("n_upper"),
        only("!?").cast("long").alias("n_marks"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        F.when(n >= WINDOW, window).alias("windows"),
    )
    # Only texts in which some window repeats are sorted to find where.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))
    df = df.withColumn("placed", F.when(repeats, F.sort_array(placed)))
    same = lambda j, k: F.get("placed", j)["w"].eqNullSafe(F.get("placed", k)["w"])
    twice = F.filter(
        F.transform("placed", lambda p, j: F.when(same(j, j - 1) | same(j, j + 1), p["i"])), lambda i: i.isNotNull()
    )
    df = df.withColumn("starts", F.sort_array(twice))
    covered = F.transform("starts", lambda s, j: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", j + 1) - s, F.lit(WINDOW))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).select("row", *METRICS)


def rules() -> dict[str, Column]:
    """The rules over the measures: 1 votes good, -1 votes bad, 0 abstains."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(F.col("n_words") == 0, -1).when(bad, -1).when(good, 1).otherwise(0)

    symbols, upper, marks = F.col("n_symbols") / words, F.col("n_upper") / chars, F.col("n_marks") / words
    repeated, length = F.col("n_repeat_words") / words, F.col("word_chars") / words
    long_enough = F.col("n_words") >= 50
    return {
        "symbols": vote(symbols > 0.3, symbols < 0.02),
        "symbol_density": vote(F.col("n_symbols") / chars > 0.06, F.col("n_symbols") / chars < 0.005),
        "capitals": vote(upper > 0.4, upper < 0.15),
        "marks": vote(marks > 0.3, marks < 0.05),
        "repeated_words": vote(repeated > 0.2, (repeated < 0.02) & long_enough),
        "few_distinct_words": vote(long_enough & (F.col("n_distinct") / words < 0.25), long_enough & (F.col("n_distinct") / words > 0.4)),
        "repeated_lines": vote((F.col("n_lines") > 3) & (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)) > 0.5), F.lit(False)),
        "word_length": vote((length > 20) | (length < 1.5), (length > 3) & (length < 12)),
    }


@dataclass(frozen=True)
class RuleModel:
    """How often each rule votes -1, 0 and 1 on bad and on good texts, and the share of good texts."""

    good_share: float
    bad: dict[str, tuple[float, float, float]]
    good: dict[str, tuple[float, float, float]]

    def log_odds(self, votes: dict[str, int]) -> float:
        total = math.log(self.good_share / (1 - self.good_share))
        return total + sum(math.log(self.good[r][v + 1] / self.bad[r][v + 1]) for r, v in votes.items())

    def posterior(self, votes: dict[str, Column]) -> Column:
        """Probability of a good text given the votes."""
        total = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for rule, vote in votes.items():
            odds = [F.lit(math.log(g / b)) for g, b in zip(self.good[rule], self.bad[rule], strict=True)]
            total = total + F.when(vote < 0, odds[0]).when(vote > 0, odds[2]).otherwise(odds[1])
        return 1 / (1 + F.exp(-total))


# What is believed of any rule before seeing votes: a bad vote is rare on good texts.
PRIOR_BAD, PRIOR_GOOD, PRIOR_SHARE = (0.4, 0.3, 0.3), (0.01, 0.29, 0.7), 0.85


def fit_votes(patterns: dict[tuple[int, ...], int], names: list[str], prior_weight: float = 0.02, rounds: int = 100) -> RuleModel:
    """Expectation-maximisation over counts of vote patterns.

    The prior counts as ``prior_weight`` times the number of texts, which keeps
    the two classes from swapping and rates away from 0 and 1.
    """
    texts = sum(patterns.values())
    weight = prior_weight * texts + 1
    model = RuleModel(PRIOR_SHARE, dict.fromkeys(names, PRIOR_BAD), dict.fromkeys(names, PRIOR_GOOD))
    for _ in range(rounds):
        bad = {r: [weight * p for p in PRIOR_BAD] for r in names}
        good = {r: [weight * p for p in PRIOR_GOOD] for r in names}
        good_texts = weight * PRIOR_SHARE
        for pattern, count in patterns.items():
            votes = dict(zip(names, pattern, strict=True))
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, model.log_odds(votes)))))
            good_texts += p * count
            for r, v in votes.items():
                good[r][v + 1] += p * count
                bad[r][v + 1] += (1 - p) * count
        rates = lambda sums: {r: tuple(x / sum(s) for x in s) for r, s in sums.items()}
        before, model = model, RuleModel(good_texts / (texts + weight), rates(bad), rates(good))
        if abs(before.good_share - model.good_share) < 1e-9:
            break
    return model


def fit(measures: DataFrame) -> RuleModel:
    """Fit the rules' rates on the votes of all measured texts; an empty table gives the prior."""
    votes = rules()
    counted = measures.select(*[v.alias(r) for r, v in votes.items()]).groupBy(*votes).count().collect()
    return fit_votes({tuple(row[r] for r in votes): row["count"] for row in counted}, list(votes))


def judged(measures: DataFrame, model: RuleModel) -> DataFrame:
    """Adds ``base_failed`` (too few words or too many repeated ones), ``p_good`` and ``kept``."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    df = measures.withColumn("base_failed", failed).withColumn("p_good", model.posterior(rules()))
    return df.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= MIN_POSTERIOR))


def good_documents(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns.

    They are staged with their measures, which serve both the fit and the verdict.
    """
    measures = staged(measured(documents), "quality_rules")
    return judged(measures, fit(measures)).where("kept").select("row.*")


def document_quality_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    documents = read_table(spark, base_dir, "documents")
    measures = measured(documents).select(F.struct("row.doc_id").alias("row"), *METRICS)
    measures = staged(measures, "quality_rules")
    return judged(measures, fit(measures)).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"
    )
