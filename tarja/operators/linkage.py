"""Callers registered more than once, found by how well their details agree.

Every detail that two records share speaks for one person, and every detail that differs against it. How much is learned
from the registry itself: callers known to be one person, by a common CPF or e-mail, show how often the details of one person agree, and
the frequencies of all values show how often those of two people do. A common name counts the more, the rarer its words are. The
evidence adds up to a probability.

Only records with some common detail are compared. Among those, each meets the next few in order of name, so that a detail
shared by many adds pairs in proportion. A value that very many records have is a placeholder and counts as missing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarja.functions.text import fold_accents
from tarja.operators.identity import caller_identity_groups

DETAILS = ("name", "rg", "phone", "cep", "plate", "street", "birth_date")
# Details that bring two records together; postal code and birth date do so only jointly.
MEETING = {"name": ["name"], "rg": ["rg"], "phone": ["phone"], "plate": ["plate"], "street": ["street"], "born_there": ["birth_date", "cep"]}
NEIGHBOURS = 10
PLACEHOLDER_USES = 1000
LEAST_PROBABILITY = 0.9


def _bare(text: Column | str, others: str) -> Column:
    kept = F.regexp_replace(F.lower(fold_accents(text)), others, "")
    return F.when(kept != "", kept)


def comparable_details(callers: DataFrame) -> DataFrame:
    """``caller_id`` and the details in a form in which equal ones are equal; placeholders and empty values are null.

    ``name_chance`` is the logarithm of the probability that someone else has the same name, by the shares of callers with its words.
    """
    phone = _bare("phone", "[^0-9]")
    rows = callers.select(
        "caller_id",
        _bare("full_name", "[^a-z0-9]").alias("name"),
        _bare("rg", "[^a-z0-9]").alias("rg"),
        F.when(F.length(phone) >= 8, F.right(phone, F.lit(8))).alias("phone"),
        _bare("cep", "[^0-9]").alias("cep"),
        _bare("plate", "[^a-z0-9]").alias("plate"),
        _bare("street", "[^a-z0-9]").alias("street"),
        F.col("birth_date").cast("string").alias("birth_date"),
    )
    values = F.array(*(F.struct(F.lit(d).alias("detail"), F.col(d).alias("value")) for d in DETAILS))
    common = rows.select(F.inline(values)).where("value is not null").groupBy("detail", "value").count().where(F.col("count") > PLACEHOLDER_USES)
    # At most one value per thousand records and detail, of which few registries have any.
    for detail in [r[0] for r in common.select("detail").distinct().collect()]:
        placeholders = common.where(F.col("detail") == detail).select(F.col("value").alias(detail), F.lit(True).alias("common"))
        rows = rows.join(placeholders, detail, "left").withColumn(detail, F.when(F.col("common").isNull(), F.col(detail))).drop("common")
    words = callers.select("caller_id", F.explode(F.array_distinct(F.split(F.lower(fold_accents("full_name")), "[^a-z0-9]+"))).alias("word")).where("word <> ''")
    shares = words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).select("word", F.log(F.col("n") / callers.count()).alias("share"))
    chances = words.join(shares, "word").groupBy("caller_id").agg(F.sum("share").alias("name_chance"))
    return rows.join(chances, "caller_id", "left").select("caller_id", *DETAILS, "name_chance")


def _compared(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with a boolean per detail: whether it agrees, or null where one lacks it."""
    side = lambda s, *more: details.select(F.col("caller_id").alias(s), *more, *(F.col(d).alias(f"{d}_{s}") for d in DETAILS))
    full = pairs.join(side("a", "name_chance"), "a").join(side("b"), "b")
    return full.select("a", "b", "name_chance", *((F.col(f"{d}_a") == F.col(f"{d}_b")).alias(d) for d in DETAILS))


def _candidates(details: DataFrame) -> DataFrame:
    """Pairs that share a detail and are near each other in order of name."""
    keys = [F.concat_ws("|", F.lit(k), *columns) for k, columns in MEETING.items()]
    complete = [F.when(sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0)) == 0, key) for key, columns in zip(keys, MEETING.values(), strict=True)]
    met = details.select("caller_id", "name", F.explode(F.array_compact(F.array(*complete))).alias("key"))
    following = Window.partitionBy("key").orderBy("name", "caller_id").rowsBetween(1, NEIGHBOURS)
    near = met.withColumn("others", F.collect_list("caller_id").over(following))
    pairs = near.select(F.col("caller_id").alias("one"), F.explode("others").alias("other"))
    return pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).where("a < b").distinct()


def evidence(details: DataFrame, groups: DataFrame) -> tuple[float, dict[str, tuple[float, float]]]:
    """Log odds that two random records are one person, and per detail those that agreeing and differing add.

    What agreeing names add still lacks the chance of the particular name.
    """
    known = groups.where("caller_id <> group_id").select(F.col("group_id").alias("a"), F.col("caller_id").alias("b"))
    agree = _compared(known, details).agg(
        F.count(F.lit(1)).alias("pairs"), *(F.count(F.when(F.col(d), 1)).alias(d) for d in DETAILS), *(F.count(d).alias(f"{d}_known") for d in DETAILS)
    ).first()
    records = details.count()
    values = F.array(*(F.struct(F.lit(d).alias("detail"), F.col(d).alias("value")) for d in DETAILS))
    uses = details.select(F.inline(values)).where("value is not null").groupBy("detail", "value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    chance = {r[0]: (r[1], r[2]) for r in uses.groupBy("detail").agg(F.sum(F.col("n") * (F.col("n") - 1)), F.sum("n")).collect()}
    weights = {}
    for d in DETAILS:
        # A few made-up pairs keep the odds finite where the registry has little to learn from.
        same = (agree[d] + 1.8) / (agree[f"{d}_known"] + 2)
        equal, n = chance.get(d, (0.0, 0.0))
        different = min(0.5, (equal + 1) / (max(n * (n - 1), 0) + 2))
        weights[d] = (math.log(same / (1 if d == "name" else different)), math.log((1 - same) / (1 - different)))
    pairs = max(1.0, records * (records - 1) / 2)
    share = min(0.5, (agree["pairs"] + 1) / (pairs + 2))
    return math.log(share / (1 - share)), weights


def link_callers(callers: DataFrame, least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """``caller_a``, ``caller_b``, ``probability`` and ``agreeing``: pairs that are likely one person but share no CPF or e-mail.

    Pairs that other registrations already connect are left out. ``agreeing`` names the details that speak for the pair.
    """
    details, groups = comparable_details(callers), caller_identity_groups(callers)
    start, weights = evidence(details, groups)
    compared = _compared(_candidates(details), details)
    odds = F.lit(start)
    for d, (agrees, differs) in weights.items():
        agrees = F.lit(agrees) - (F.col("name_chance") if d == "name" else 0)
        odds = odds + F.when(F.col(d), agrees).when(~F.col(d), differs).otherwise(0.0)
    agreeing = F.array_compact(F.array(*(F.when(F.col(d), F.lit(d)) for d in DETAILS)))
    likely = compared.select("a", "b", (1 / (1 + F.exp(-odds))).alias("probability"), agreeing.alias("agreeing")).where(F.col("probability") >= least_probability)
    side = lambda s: groups.select(F.col("caller_id").alias(s), F.col("group_id").alias(f"group_{s}"))
    unknown = likely.join(side("a"), "a").join(side("b"), "b").where("group_a <> group_b")
    return unknown.select(F.col("a").alias("caller_a"), F.col("b").alias("caller_b"), "probability", "agreeing")
