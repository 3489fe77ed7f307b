"""Privacy jobs: how identifiable the registry's callers are, what may be published about them, and erasure."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarja.functions.hashing import sha_hex
from tarja.functions.stand_ins import stand_in_cpf, stand_in_phone
from tarja.operators.anonymity import LOCAL_ROWS, indistinct_classes
from tarja.operators.identity import caller_identity_groups
from tarja.plans.callers import IDENTITY_GROUPS_SQL
from tarja.plans.export import anonymized_rows
from tarja.session import fresh_dir
from tarja.sources import sinks
from tarja.sources.tables import read_table

# A class of callers alike in birth date and postal code hides a person from this many on.
LEAST_PEOPLE = 5
EXPORT_PARTITION = "load_date"
# Queues and months in which one person may count, and how much they may change the odds of any published result: e to this power.
COUNTED_PER_PERSON = 6
PRIVACY_LOSS = 1.0
STAND_IN_KEY_CONF = "tarja.stand_in.key"


def postal_code(cep: str) -> Column:
    """The eight digits of a postal code, else null."""
    digits = F.regexp_replace(cep, "[^0-9]", "")
    return F.when(F.length(digits) == 8, digits)


def reidentification_risk(callers: DataFrame, least_people: int = LEAST_PEOPLE) -> DataFrame:
    """Per level of coarseness: classes, those with too few people, and the callers in them.

    Level 1 has the birth date and the full postal code; levels 2 to 4 keep ever less of both.
    People are identity groups, so someone registered twice counts once.
    """
    code = postal_code("cep")
    decade = F.floor(F.year("birth_date") / 10).cast("string")
    levels = [
        (F.col("birth_date").cast("string"), code),
        (F.year("birth_date").cast("string"), F.substring(code, 1, 5)),
        (decade, F.substring(code, 1, 2)),
        (decade, F.substring(code, 1, 1)),
    ]
    pairs = F.array(*[F.struct(F.lit(i).alias("level"), b.alias("born"), c.alias("code")) for i, (b, c) in enumerate(levels, 1)])
    people = caller_identity_groups(callers).distinct()
    rows = callers.join(people, "caller_id", "left").select("group_id", F.inline(pairs))
    classes = rows.groupBy("level", "born", "code", "group_id").agg(F.count(F.lit(1)).alias("callers"))
    classes = classes.groupBy("level", "born", "code").agg(
        F.count(F.lit(1)).alias("people"), F.sum("callers").alias("callers")
    )
    risky = F.col("people") < least_people
    at_risk = F.coalesce(F.sum(F.when(risky, F.col("callers"))), F.lit(0))
    return classes.groupBy("level").agg(
        F.count(F.lit(1)).alias("classes"),
        F.count(F.when(risky, 1)).alias("risky_classes"),
        at_risk.alias("callers_at_risk"),
        (at_risk / F.sum("callers")).alias("share"),
    )


def files_of_people(requests: DataFrame, callers: DataFrame, recordings: DataFrame) -> DataFrame:
    """Every recording ``file`` of the people behind the requested ``caller_id``s, under all their registrations."""
    groups = caller_identity_groups(callers)
    people = groups.join(requests.select("caller_id"), "caller_id", "left_semi").select("group_id").distinct()
    covered = groups.join(people, "group_id", "left_semi").select("caller_id")
    return recordings.join(covered, "caller_id", "left_semi").select("file").distinct()


def erase_files(spark: SparkSession, export_path: str, files: DataFrame) -> int:
    """Remove the rows of ``files`` from the export stored by load date; returns how many went.

    Only load dates that hold such rows are rewritten, each replaced when its new files are
    complete. A run repeated after a stop finds what is left and finishes; a further one changes nothing.
    """
    export = spark.read.parquet(export_path)
    found = export.join(files, "file", "left_semi").groupBy(EXPORT_PARTITION).agg(F.count(F.lit(1)).alias("n")).collect()
    if not found:
        return 0
    dates = [row[EXPORT_PARTITION] for row in found]
    kept = export.where(F.col(EXPORT_PARTITION).isin(dates)).join(files, "file", "left_anti")
    # A replacing write leaves dates without new rows as they were, so those are emptied by themselves.
    left = {row[0] for row in kept.select(EXPORT_PARTITION).distinct().collect()}
    sinks.write_partitioned(kept, export_path, [EXPORT_PARTITION])
    for date in set(dates) - left:
        nothing = spark.createDataFrame([], export.drop(EXPORT_PARTITION).schema)
        nothing.write.mode("overwrite").parquet(os.path.join(export_path, f"{EXPORT_PARTITION}={date}"))
    return sum(row["n"] for row in found)


def k_anonymous_registry(callers: DataFrame, least_people: int = LEAST_PEOPLE, local_rows: int = LOCAL_ROWS) -> DataFrame:
    """Callers under a hash, with ranges of birth dates and postal codes that at least ``least_people`` people share.

    Ranges are null where the caller's own value is. Callers that lack the same values are kept apart from others, and
    left out if they are too few people. Someone registered twice is one person.
    """
    rows = callers.join(caller_identity_groups(callers).distinct(), "caller_id", "left").select(
        sha_hex("caller_id").alias("caller_hash"),
        F.col("group_id").alias("person"),
        F.unix_date("birth_date").cast("long").alias("first"),
        postal_code("cep").cast("long").alias("second"),
    )
    rows = snapshot_of(indistinct_classes(rows, least_people, local_rows))
    date = lambda days: F.date_from_unix_date(days.cast("int"))
    code = lambda number: F.lpad(number.cast("string"), 8, "0")
    ranges = rows.groupBy("part").agg(
        date(F.min("first")).alias("birth_from"),
        date(F.max("first")).alias("birth_to"),
        code(F.min("second")).alias("cep_from"),
        code(F.max("second")).alias("cep_to"),
        F.countDistinct("person").alias("people"),
    )
    return rows.select("caller_hash", "part").join(ranges, "part").drop("part")


def snapshot_of(rows: DataFrame) -> DataFrame:
    """``rows`` written to shared storage once, as later steps read them twice."""
    return sinks.snapshot(rows, fresh_dir(rows.sparkSession, "privacy"))


def geometric_noise(secret: str, scale: float, *keys: str) -> Column:
    """A whole random number with two-sided geometric distribution, drawn from a secret and the row's keys.

    A row's number is the same however often its task runs, so retries give nothing more away.
    """

    def waiting(side: str) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(side), *keys), 256)
        uniform = (F.conv(F.left(digest, F.lit(13)), 16, 10).cast("double") + 1) / float(16**13)
        return F.floor(-F.log(uniform) * scale)

    return waiting("+") - waiting("-")


def private_call_counts(callers: DataFrame, recordings: DataFrame, secret: str, counted: int = COUNTED_PER_PERSON, loss: float = PRIVACY_LOSS) -> DataFrame:
    """People who called, per queue and month, with noise that hides any single person.

    A person counts in at most ``counted`` queues and months, chosen by a digest, so all figures together change by no more than that when
    the person is taken away. Noise of that scale keeps the odds of every result within a factor of e to the power ``loss``.
    Every queue has a row for every month between the first and the last recording. ``secret`` must be new for each publication.
    """
    month = F.date_format(F.to_utc_timestamp("started_at", F.current_timezone()), "yyyy-MM")
    calls = recordings.select("caller_id", "queue", month.alias("month"))
    people = caller_identity_groups(callers).distinct()
    pairs = calls.join(people, "caller_id").select("group_id", "queue", "month").distinct()
    drawn = Window.partitionBy("group_id").orderBy(F.sha2(F.concat_ws("|", "group_id", "queue", "month"), 256))
    true_counts = pairs.withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= counted)
    true_counts = true_counts.groupBy("queue", "month").agg(F.count(F.lit(1)).alias("people"))
    ends = calls.agg(*(F.to_date(end("month"), "yyyy-MM") for end in (F.min, F.max))).first()
    months = F.sequence(*(F.lit(end).cast("date") for end in ends), F.expr("interval 1 month"))
    every = recordings.select("queue").distinct().select("queue", F.explode(months).alias("day"))
    every = every.select("queue", F.date_format("day", "yyyy-MM").alias("month"))
    noise = geometric_noise(secret, counted / loss, "queue", "month")
    return every.join(true_counts, ["queue", "month"], "left").select("queue", "month", (F.coalesce("people", F.lit(0)) + noise).alias("people"))


def publish_k_anonymous_callers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The caller registry with birth dates and postal codes as coarse as five people need; written, then read back."""
    published = k_anonymous_registry(read_table(spark, base_dir, "callers"))
    return sinks.snapshot(published, fresh_dir(spark, "publish_k_anonymous_callers"))


def publish_private_call_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many people called each queue per month, with fresh noise in every publication."""
    tables = (read_table(spark, base_dir, name) for name in ("callers", "recordings"))
    return private_call_counts(*tables, secret=secrets.token_hex(32))


def with_stand_ins(callers: DataFrame, key: str, back: bool = False) -> DataFrame:
    """``caller_id``, ``cpf`` and ``phone`` with realistic stand-ins for the numbers; ``back`` restores the originals."""
    return callers.select(
        "caller_id", stand_in_cpf(F.col("cpf"), key, back).alias("cpf"), stand_in_phone(F.col("phone"), key, back).alias("phone")
    )


def pseudonymize_caller_numbers(spark: SparkSession, base_dir: str, key: str | None = None) -> DataFrame:
    """Callers with stand-ins for CPFs and phones, for test systems.

    The secret key is an argument or the session's ``tarja.stand_in.key``; without either, a public one serves for trials.
    """
    key = key or spark.conf.get(STAND_IN_KEY_CONF, None) or "public key for trials"
    return with_stand_ins(read_table(spark, base_dir, "callers"), key)


def caller_reidentification_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """How coarse birth date and postal code must be before the registry singles no one out."""
    return reidentification_risk(read_table(spark, base_dir, "callers"))


def erase_callers_from_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored export after the erasure requests; every twentieth caller stands in for them."""
    callers = read_table(spark, base_dir, "callers")
    path = fresh_dir(spark, "erase_callers_from_export")
    rows = anonymized_rows(spark, base_dir)
    date = F.date_format("p_date", "yyyyMMdd").cast("int")
    dated = rows.withColumn(EXPORT_PARTITION, F.coalesce(date, F.lit(0)))
    sinks.write_partitioned(dated, path, [EXPORT_PARTITION])
    requests = callers.where(F.col("caller_id") % 20 == 0)
    erase_files(spark, path, files_of_people(requests, callers, read_table(spark, base_dir, "recordings")))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


# Reference SQL (DuckDB, tables as views).
REIDENTIFICATION_RISK_SQL = f"""
WITH g AS ({IDENTITY_GROUPS_SQL}),
c AS (
  SELECT group_id, birth_date AS d, CASE WHEN length(regexp_replace(cep, '[^0-9]', '', 'g')) = 8
         THEN regexp_replace(cep, '[^0-9]', '', 'g') END AS z
  FROM callers JOIN g USING (caller_id)
),
l AS (
  SELECT 1 AS level, group_id, CAST(d AS VARCHAR) AS born, z AS code FROM c
  UNION ALL SELECT 2, group_id, CAST(year(d) AS VARCHAR), z[1:5] FROM c
  UNION ALL SELECT 3, group_id, CAST(year(d) // 10 AS VARCHAR), z[1:2] FROM c
  UNION ALL SELECT 4, group_id, CAST(year(d) // 10 AS VARCHAR), z[1:1] FROM c
),
k AS (SELECT level, born, code, count(DISTINCT group_id) AS people, count(*) AS callers FROM l GROUP BY ALL)
SELECT level, count(*) AS classes, count(*) FILTER (WHERE people < 5) AS risky_classes,
       CAST(coalesce(sum(callers) FILTER (WHERE people < 5), 0) AS BIGINT) AS callers_at_risk,
       coalesce(sum(callers) FILTER (WHERE people < 5), 0) / sum(callers) AS share
FROM k GROUP BY level
"""
