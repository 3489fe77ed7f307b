"""Chat transcripts rebuilt from event logs and rendered for training.

A chat service logs what happened, not what the conversation finally said: text
streamed in pieces, edits of a whole message, and answers generated again. Each
conversation's log is brought together once, put in sequence and folded into its
final messages, which are then rendered with a loss mask.

An event has ``conv_id``, ``seq``, ``turn``, ``role``, ``kind`` and ``text``. Kinds:
``delta`` appends to the turn, ``edit`` replaces what the turn said, ``regenerate``
empties it so that later deltas start afresh. Any other kind counts as ``delta``.

A rendered turn is ``<turn role="ROLE">TEXT</turn>`` and a line break. ``&``, ``<``
and ``"`` inside roles and texts are written as entities, so a text that holds
the template's own control strings can neither end a turn nor start one, and every
text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarja.llm.common import whole

TURN = r'<turn role="([^"<]*+)">([^<]*+)</turn>\n'
ENTITIES = (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;"))


def escaped(text: Column) -> Column:
    for plain, entity in ENTITIES:
        text = F.replace(text, F.lit(plain), F.lit(entity))
    return text


def unescaped(text: Column) -> Column:
    for plain, entity in reversed(ENTITIES):
        text = F.replace(text, F.lit(entity), F.lit(plain))
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``messages``, an array of (turn, role, text) by turn.

    The log is shuffled once, by conversation. Within a turn, events count in order
    of ``seq``, then kind and text where those tie; exactly repeated events are
    deliveries of the same event and count once. The role is that of the
    turn's first event that has one, else ''. Null texts are empty. Rows without a
    conversation id form one conversation. Other columns are ignored.
    """
    log = events.select("conv_id", "turn", "seq", "role", "kind", whole("text").alias("text"))
    event = F.struct("seq", "kind", "text", "role")
    turns = log.repartition("conv_id").groupBy("conv_id", "turn").agg(F.sort_array(F.collect_list(event)).alias("log"))
    log = F.filter("log", lambda e, i: (i == 0) | ~e.eqNullSafe(F.get("log", i - 1)))
    turns = turns.withColumn("log", log)
    restarts = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i).otherwise(0))
    turns = turns.withColumn("start", F.array_max(restarts))
    live = F.filter("log", lambda e, i: (i >= F.col("start")) & ~e["kind"].eqNullSafe("regenerate"))
    roles = F.filter("log", lambda e: e["role"].isNotNull())
    message = F.struct(
        "turn",
        F.coalesce(F.get(roles, 0)["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
    )
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))


def rendered(conversations: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Adds ``segments``, the training text in pieces with a flag ``loss`` on those to learn from,
    and ``formatted``, the pieces joined.

    Only texts of the roles in ``learn_from`` carry loss, never the template around them.
    """

    def pieces(m: Column) -> Column:
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit('<turn role="'), escaped(m["role"]), F.lit('">')), F.lit(False)),
            piece(escaped(m["text"]), m["role"].isin(*learn_from)),
            piece(F.lit("</turn>\n"), F.lit(False)),
        )

    df = conversations.withColumn("segments", F.flatten(F.transform("messages", pieces)))
    return df.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def parsed(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    part = lambda group: F.regexp_extract_all(formatted, F.lit(TURN), F.lit(group))
    return F.zip_with(
        part(1), part(2), lambda role, text: F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))
    )


def learned_text(segments: Column | str) -> Column:
    """All text under the loss mask, as it was before escaping."""
    marked = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(marked, lambda s: unescaped(s["text"])), "")


def round_trip_digests(events: DataFrame) -> DataFrame:
    """Formats every conversation, reads it back and returns counts and digests of what was read."""
    chats = rendered(final_messages(events)).select("conv_id", "segments", "formatted")
    chats = chats.withColumns({"turns": parsed(F.col("formatted")), "learned": learned_text("segments")})
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
