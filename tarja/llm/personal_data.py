"""Personal data found by high-recall generators and boosted trees.

Exact rules find well-formed e-mail addresses, IP addresses, payment cards and
phone numbers; their spans always count. Looser generators propose further,
overlapping spans: numbers with a wrong check digit, addresses written with
``(at)``, phones without a country code. Gradient-boosted trees score every
proposal by its format and its surroundings. They learn from proposals that an exact
rule confirms, without seeing the check digit, the value itself or the signs that the rule
asks for. A phone without ``+`` or an address without ``@`` is no counterexample, unless it
is a date or part of another kind's span. Per kind, a
threshold calibrated on proposals held out of training selects the additional
spans.

Texts never leave their task: finding spans takes no shuffle, and only proposals
are scored and brought back to their documents.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.llm.common import staged, whole
from tarja.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# Exact forms. Look-behinds and possessive quantifiers keep the matches of the plain forms
# while each character is tried once, so long runs of letters or digits stay cheap.
EXACT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?\(dot\)\x20?|\x20?\[dot\]\x20?)[A-Za-z0-9-]++)*+",
    "ip": r"(?<![0-9])[0-9]{1,3}+(?:[.,:][0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9A-Za-z])[0-9](?:[\x20./-]?[0-9]){11,19}+(?![0-9A-Za-z])",
    "phone": r"(?<![0-9A-Za-z.])(?:\+|\(|00)?[0-9](?:[\x20().-]{0,2}+[0-9]){7,14}+(?![0-9A-Za-z])",
}
# What a text must hold for a kind to be looked for at all.
HINTS = {"email": r"@|[(\[]at[)\]]", "ip": "[0-9][.,:][0-9]", "card": "[0-9]", "phone": "[0-9]"}
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

DATE = r"^(?:(?:19|20)[0-9]{2}([-.])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-.])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])"

CONTEXT = 16
SPANS = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
CUES = r"(?i)(?:tel|phone|call|mobil|fax|mail|contact|card|visa|kart|tarjeta|carte|host|server|addr|\bip)"

# At most this many proposals of one half train the trees. The whole other half calibrates the thresholds; all are scored.
MAX_TRAINING = 20_000
MIN_PRECISION = 0.9


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def confirmed(kind: str, value: Column) -> Column:
    """Whether a match of the exact form also passes the kind's check."""
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def matches(df: DataFrame, body: str, patterns: dict[str, str], prefix: str) -> DataFrame:
    """Adds per kind an array of (start, end, value, before, after) for the pattern's matches.

    Offsets count code points, ends are exclusive.
    """
    for kind, pattern in patterns.items():
        hinted = F.col(body).rlike(HINTS[kind])
        df = df.withColumn(
            f"{prefix}{kind}",
            F.when(
                hinted,
                F.struct(
                    F.split(body, pattern, -1).alias("gaps"),
                    F.regexp_extract_all(body, F.lit(pattern), F.lit(0)).alias("found"),
                ),
            ),
        )
    return df.withColumns({f"{prefix}{kind}": _located(F.col(f"{prefix}{kind}")) for kind in patterns})


def _located(match: Column) -> Column:
    """The found values with their offsets, summed up over the gaps between them."""
    gaps, found = match["gaps"], match["found"]

    def place(acc: Column, i: Column) -> Column:
        start = acc["pos"] + F.length(F.get(gaps, i))
        end = start + F.length(F.get(found, i))
        span = F.struct(
            start.alias("start"),
            end.alias("end"),
            F.get(found, i).alias("value"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"),
            F.left(F.get(gaps, i + 1), F.lit(CONTEXT)).alias("after"),
        )
        return F.struct(end.alias("pos"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("pos"), none.alias("spans"))
    places = F.sequence(F.lit(0), F.size(found) - 1)
    return F.when(F.size(found) > 0, F.aggregate(places, start, place, lambda acc: acc["spans"])).otherwise(none)


def _exact(kind: str) -> Column:
    rank = F.lit(KINDS.index(kind))
    good = F.filter(f"exact_{kind}", lambda s: confirmed(kind, s["value"]))
    return F.transform(good, lambda s: F.struct(s["start"].alias("start"), rank.alias("kind"), s["end"].alias("end")))


def _proposed(kind: str) -> Column:
    return F.transform(f"loose_{kind}", lambda s: s.withField("kind", F.lit(KINDS.index(kind))))


def plainly(value: Column) -> Column:
    """A proposal as if written with ``@`` and dots, and without a country code that stands apart."""
    value = F.regexp_replace(value, r"\x20?(?:\(at\)|\[at\])\x20?", "@")
    return F.regexp_replace(F.regexp_replace(value, r"\x20?(?:\(dot\)|\[dot\])\x20?", "."), r"^\+(?:[0-9]{1,3}[\x20.-]+(?=[0-9(]))?", "")


def known(same: Column) -> Column:
    """1 for proposals that an exact rule confirms, 0 for ones known to be something else, null for the others."""
    lacks_sign = ((F.col("kind") == KINDS.index("phone")) & ~F.col("value").startswith("+")) | (
        (F.col("kind") == KINDS.index("email")) & ~F.col("value").contains("@")
    )
    return F.when(F.array_contains("exact", same), 1).when(~lacks_sign | F.col("taken") | F.col("value").rlike(DATE), 0)


def features() -> dict[str, Column]:
    """Format and surroundings of a proposal, without its check digit, its value or signs that an exact rule asks for."""
    plain = plainly(F.col("value"))
    return {
        "is_email": F.col("kind") == 0,
        "is_ip": F.col("kind") == 1,
        "is_card": F.col("kind") == 2,
        "is_phone": F.col("kind") == 3,
        "length": F.length(plain),
        "digits": F.length(digits(plain)),
        "groups": F.size(F.split(plain, "[^0-9]+")),
        "longest_group": F.array_max(F.transform(F.split(plain, "[^0-9]+"), F.length)),
        "spaces": F.length(F.regexp_replace(plain, r"[^\x20]+", "")),
        "dots": F.length(F.regexp_replace(plain, r"[^.]+", "")),
        "parentheses": plain.contains("("),
        "date": F.col("value").rlike(DATE),
        "taken": F.col("taken"),
        "cue": F.col("before").rlike(CUES),
        "after_sign": F.col("before").rlike(r"[^\x20\n]$"),
        "before_letter": F.col("after").rlike(r"^[A-Za-z0-9@]"),
        "money": F.col("before").rlike(r"[$€£]\x20?$"),
    }


def _scores(proposals: DataFrame, max_training: int, min_precision: float) -> DataFrame | None:
    """The proposals the trees select, or None where there is nothing to learn from."""
    columns = list(features())
    vectors = VectorAssembler(inputCols=columns, outputCol="features").transform(proposals.na.fill(0.0, columns))
    order = F.xxhash64("row_no", "start", "end", "kind")
    vectors = vectors.withColumn("h", order)
    training_half = F.pmod("h", F.lit(2)) == 0
    labelled = vectors.where("label is not null")
    train = staged(labelled.where(training_half).select("features", "label", "h").orderBy("h").limit(max_training), "pii")
    if train.select("label").distinct().count() < 2:
        return None
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, seed=1).fit(train)
    score = lambda df: trees.transform(df).withColumn("p", F.round(vector_to_array("probability")[1], 2))
    bins = score(labelled.where(~training_half)).groupBy("kind", "p").agg(F.sum("label").alias("good"), F.count(F.lit(1)).alias("n")).collect()
    limits = []
    for kind in range(len(KINDS)):
        good = total = 0
        limit = 2.0
        for row in sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["p"]):
            good, total = good + row["good"], total + row["n"]
            if good >= min_precision * total:
                limit = row["p"]
        limits.append(limit)
    return score(vectors).where(F.col("p") >= F.get(F.array(*map(F.lit, limits)), F.col("kind")))


def find_personal_data(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_training: int = MAX_TRAINING,
    min_precision: float = MIN_PRECISION,
) -> DataFrame:
    """Per document its ``exact`` spans and, in ``added``, those the trees select besides.

    A span is (start, kind, end), kind being its place in ``KINDS``. Exact
    spans of a kind never overlap; added ones may overlap exact spans of other
    kinds. Null texts have no spans. Rows that repeat an id are treated one by one.
    """
    texts = documents.select(F.col(id_col).alias("doc_id"), whole(text_col).alias("body"))
    found = matches(matches(texts, "body", EXACT, "exact_"), "body", LOOSE, "loose_")
    spans = found.select(
        F.monotonically_increasing_id().alias("row_no"),
        "doc_id",
        F.sort_array(F.concat(*[_exact(k) for k in KINDS])).alias("exact"),
        F.concat(*[_proposed(k) for k in KINDS]).alias("proposed"),
    )
    proposals = spans.select("row_no", "doc_id", "exact", F.posexplode_outer("proposed").alias("at", "s"))
    proposals = proposals.select("row_no", "doc_id", "exact", "at", "s.*")
    same = F.struct("start", "kind", "end")
    other = lambda e: (e["kind"] != F.col("kind")) & (e["start"] < F.col("end")) & (e["end"] > F.col("start"))
    proposals = proposals.withColumn("taken", F.exists("exact", other)).withColumn("label", known(same))
    # Places and features are stored, never a value or its surroundings. A document's first row holds its exact spans.
    measured = [value.cast("double").alias(name) for name, value in features().items()]
    exact = F.when(F.coalesce("at", F.lit(0)) == 0, F.col("exact")).alias("exact")
    spans = staged(proposals.select("row_no", "doc_id", exact, "start", "kind", "end", "label", *measured), "pii")
    proposals = spans.where("kind is not null").drop("doc_id", "exact")
    chosen = _scores(proposals, max_training, min_precision)
    rows = spans.where("exact is not null").select("row_no", "doc_id", "exact")
    if chosen is None:
        return rows.select("doc_id", "exact", F.filter("exact", lambda s: F.lit(False)).alias("added"))
    added = chosen.where("label is null or label = 0").groupBy("row_no").agg(F.sort_array(F.collect_set(same)).alias("added"))
    joined = rows.join(added, "row_no", "left")
    nothing = F.filter("exact", lambda s: F.lit(False))
    return joined.select("doc_id", "exact", F.coalesce("added", nothing).alias("added"))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    name = lambda s: F.get(F.array(*map(F.lit, KINDS)), s["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    count = lambda k: F.size(F.filter("exact", lambda s: s["kind"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    return found.select(
        "doc_id",
        *[count(k) for k in KINDS],
        F.sha2(written(F.col("exact")), 256).alias("base_sha256"),
        written(F.sort_array(F.concat("exact", "added"))).alias("spans"),
    )
