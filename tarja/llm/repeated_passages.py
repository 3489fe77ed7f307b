"""Removal of passages that occur more than once, anywhere in a corpus.

A byte goes when a string of ``length`` bytes covering it also starts somewhere else,
in the same text or another. Strings never cross texts and are judged on the
input, so all copies of a passage go.

1. *Runs.* Among the short hashes inside each string, the smallest is its anchor. Equal strings
   have equal anchors, and neighbouring strings mostly share one, so a text falls into
   runs of string starts, about one per ``length`` / 3 bytes. Only runs whose anchor
   occurs again can hold a repeat.
2. *Equal runs.* Runs that are equal as a whole repeat as a whole. They are counted, not compared, so a
   passage in a third of all texts is compared once.
3. *Suffix arrays.* The remaining runs differ somewhere, mostly at the edges of passages.
   They are brought together by anchor and sorted in blocks, in two stages: only suffixes smaller
   than their successors are sorted directly, the rest follow from them by scanning the
   buckets. Neighbours with a common prefix of ``length`` bytes are repeats.
4. An anchor shared by more runs than a block takes is split: its runs are cut in half, and each part
   is grouped by all that its strings share. Runs at the edges of a common passage
   then part from one another, or turn out equal. Halving ends at single strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.llm.common import staged, whole
from tarja.llm.rolling import RangeHasher
from tarja.sources.tables import read_table

LENGTH = 200
BLOCK_BYTES = 1 << 19
# Runs of one anchor that are sorted together; larger groups are split first.
GROUP_RUNS = 2_000
# Texts are hashed in pieces of so many string starts, which bounds memory.
PIECE = 1 << 22

RUNS = "anchor long, content long, text_key long, first int, last int, at int"


def text_runs(data: np.ndarray, hasher: RangeHasher, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of string starts with a common anchor: (anchor, hash of all bytes covered, first, last, place of the anchor)."""
    width = length // 3 + 1
    for begin in range(0, len(data) - length + 1, PIECE):
        piece = data[begin : begin + PIECE + length - 1]
        sums = hasher.sums(piece)
        places = np.arange(len(piece) - width + 1)
        hashes = hasher.ranges(sums, places, places + width)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        smallest = (hashes & ~np.uint64(0xFFFFFF)) | places.astype(np.uint64)
        span, most, starts = 1, length - width + 1, len(piece) - length + 1
        while 2 * span <= most:
            smallest = np.minimum(smallest[:-span], smallest[span:])
            span *= 2
        smallest = np.minimum(smallest[:starts], smallest[most - span : most - span + starts])
        cuts = np.flatnonzero(np.diff(smallest)) + 1
        first, last = np.concatenate([[0], cuts]), np.concatenate([cuts, [starts]]) - 1
        at = (smallest[first] & np.uint64(0xFFFFFF)).astype(np.int64)
        yield hashes[at], hasher.ranges(sums, first, last + length), first + begin, last + begin, at + begin


def _runs(length: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = RangeHasher()
        for batch in batches:
            found = []
            for key, body in zip(batch["text_key"], batch["body"], strict=True):
                for anchor, content, *places in text_runs(np.frombuffer(body, np.uint8), hasher, length):
                    found.append((anchor, content, np.full(len(anchor), key), *places))
            if found:
                anchor, content, key, first, last, at = map(np.concatenate, zip(*found, strict=True))
                yield pd.DataFrame(
                    {
                        "anchor": anchor.view(np.int64),
                        "content": content.view(np.int64),
                        "text_key": key,
                        "first": first.astype(np.int32),
                        "last": last.astype(np.int32),
                        "at": at.astype(np.int32),
                    }
                )

    return run


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """Suffixes of ``text`` in the order of their first ``depth`` bytes, sorted in two stages."""
    t = np.frombuffer(text, np.uint8)
    steps = np.diff(t.astype(np.int16))
    changes = np.flatnonzero(steps)
    following = np.searchsorted(changes, np.arange(len(t)))
    smaller = np.append(steps[changes] > 0, False)[following]

    direct = np.flatnonzero(smaller).tolist()
    direct.sort(key=lambda i: text[i : i + depth])
    direct = np.array(direct, np.int64)
    direct_buckets = np.split(direct, np.searchsorted(t[direct], np.arange(1, 256)))

    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[t[-1]].append(np.array([len(t) - 1]))
    order = []
    for byte in range(256):
        placed = []
        queue = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        while len(queue):
            placed.append(queue)
            queue = queue[queue > 0] - 1
            queue = queue[t[queue] == byte]
        bucket = np.concatenate([*placed, direct_buckets[byte]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[~smaller[before] & (t[before] > byte)]
        before = before[np.argsort(t[before], kind="stable")]
        values, at = np.unique(t[before], return_index=True)
        for value, part in zip(values, np.split(before, at[1:]), strict=False):
            induced[value].append(part)
    return np.concatenate(order)


def repeated_starts(text: bytes, length: int) -> np.ndarray:
    """For each place in ``text``, whether the ``length`` bytes from there also start elsewhere in it."""
    order = suffix_order(text, length)
    padded = np.frombuffer(text + bytes(length + 8), np.uint8)
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    words = np.ascontiguousarray(eights).view(np.uint64).ravel()
    fits = order + length <= len(text)
    pairs = np.flatnonzero(fits[1:] & fits[:-1])
    for step in [*range(0, length - 7, 8), length - 8]:
        pairs = pairs[words[order[pairs] + step] == words[order[pairs + 1] + step]]
    repeated = np.zeros(len(text), bool)
    repeated[order[pairs]] = repeated[order[pairs + 1]] = True
    return repeated


def _compare(length: int, block_bytes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Finds repeats among runs that arrive sorted by anchor; an anchor's runs share a block."""

    def compare(runs: list[tuple]) -> pd.DataFrame:
        # 0xFF is never part of UTF-8, so no repeat reaches into the next run.
        repeated = repeated_starts(b"\xff".join(r.body for r in runs), length)
        found, at = [], 0
        for r in runs:
            own = np.flatnonzero(np.diff(repeated[at : at + len(r.body) - length + 1], prepend=False, append=False))
            found += [(r.text_key, r.first + a, r.first + b - 1) for a, b in own.reshape(-1, 2).tolist()]
            at += len(r.body) + 1
        return pd.DataFrame(found, columns=["text_key", "first", "last"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, size = [], 0
        for batch in batches:
            for r in batch.itertuples(index=False):
                if size >= block_bytes and r.anchor != block[-1].anchor:
                    yield compare(block)
                    block, size = [], 0
                block.append(r)
                size += len(r.body) + 1
        if block:
            yield compare(block)

    return run


def _cut_out(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """Adds to each run the bytes that its strings cover."""
    wanted = runs.groupBy("text_key").agg(F.collect_list(F.struct("anchor", "first", "last", "at")).alias("runs"))
    rows = texts.join(wanted, "text_key").select("text_key", "body", F.explode("runs").alias("r"))
    body = F.substring("body", F.col("r.first") + 1, F.col("r.last") - F.col("r.first") + length)
    # A text in several rows with the same id gives each run several times.
    return rows.select("text_key", "r.*", body.alias("body")).dropDuplicates(["text_key", "first"])


def _split(runs: DataFrame, length: int, size: int) -> DataFrame:
    """Runs cut at every ``size`` places before their anchor, each part grouped by the bytes that its strings share.

    Equal strings start equally far before their anchor, so they stay together.
    """
    cell_of = lambda start: F.floor((F.col("at") - F.col(start)) / size).cast("int")
    cells = F.sequence(cell_of("last"), cell_of("first"))
    rows = runs.select("text_key", "at", "body", F.col("first").alias("from"), "last", F.explode(cells).alias("cell"))
    nearest, farthest = F.col("at") - F.col("cell") * size, F.col("at") - (F.col("cell") + 1) * size + 1
    rows = rows.select(
        "text_key", "at", "body", "from", "cell", F.greatest("from", farthest).alias("first"), F.least("last", nearest).alias("last")
    )
    shared = F.substring("body", nearest - F.col("from") + 1, F.lit(length - size + 1))
    own = F.substring("body", F.col("first") - F.col("from") + 1, F.col("last") - F.col("first") + length)
    return rows.select(F.xxhash64(shared, "cell").alias("anchor"), "text_key", "first", "last", "at", own.alias("body"))


def _differing(runs: DataFrame, group_runs: int) -> tuple[DataFrame, DataFrame]:
    """Anchors with several runs, as (those that one block takes, the larger ones)."""
    sizes = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1")
    joined = runs.join(sizes, "anchor")
    return joined.where(F.col("runs") <= group_runs).drop("runs"), joined.where(F.col("runs") > group_runs).drop("runs")


def repeated_spans(
    texts: DataFrame, length: int = LENGTH, group_runs: int = GROUP_RUNS, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Ranges of string starts that occur elsewhere: ``text_key``, ``first`` and ``last``.

    ``texts`` has a ``text_key`` and a binary ``body`` in UTF-8. Ranges of a text do not overlap.
    """
    runs = texts.mapInPandas(_runs(length), RUNS)
    again = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    runs = staged(runs.join(again, "anchor"), "passages")

    place = F.struct("text_key", "first", "last", "at")
    contents = runs.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one"))
    contents = staged(contents, "passages")
    equal = runs.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    found = [staged(equal.select("text_key", "first", "last"), "passages")]

    several = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("m")).where("m > 1").select("anchor")
    differing = staged(_cut_out(texts, contents.join(several, "anchor").select("anchor", "one.*"), length), "passages")
    size = 1 << (length - 1).bit_length()
    while True:
        fitting, large = _differing(differing, group_runs)
        ready = fitting.repartition("anchor").sortWithinPartitions("anchor")
        compared = ready.mapInPandas(_compare(length, block_bytes), "text_key long, first int, last int")
        found.append(staged(compared, "passages"))
        if large.isEmpty():
            break
        size //= 2
        parts = staged(_split(large, length, size), "passages")
        same = parts.groupBy("anchor", "body").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("one"))
        same = staged(same, "passages")
        content = F.xxhash64("body")
        repeated = same.where("n > 1").select("anchor", content.alias("content"))
        equal = parts.withColumn("content", content).join(repeated, ["anchor", "content"])
        found.append(staged(equal.select("text_key", "first", "last"), "passages"))
        differing = same.select("anchor", "one.*", "body")
    spans = found[0]
    for more in found[1:]:
        spans = spans.unionByName(more)
    return spans


def _remove(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removals, rests = [], [], []
            for body, spans in zip(batch.column("body"), batch.column("spans"), strict=True):
                body, kept, end, removed = body.as_py(), [], 0, 0
                for first, last in sorted((s["first"], s["last"] + length) for s in spans.as_py() or []):
                    if first > end or not removed:
                        kept.append(body[end:first])
                        removed += 1
                    end = max(end, last)
                sizes.append(len(body))
                removals.append(removed)
                rests.append(b"".join([*kept, body[end:]]))
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removals, pa.int64()), pa.array(rests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_spans", "kept"])

    return run


def text_key(doc_id: Column | str, text: Column | str) -> Column:
    """Tells texts apart even where ids repeat."""
    return F.xxhash64(doc_id, text)


def without_repeats(documents: DataFrame, length: int = LENGTH, **limits: int) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_spans`` removed, and the ``kept`` bytes.

    Null texts are empty. Texts shorter than ``length`` bytes stay as they are. Rows
    that repeat both id and text are copies of one another, and go.
    """
    texts = documents.select("doc_id", whole("text").alias("text"))
    texts = texts.select("doc_id", text_key("doc_id", "text").alias("text_key"), F.encode("text", "UTF-8").alias("body"))
    spans = repeated_spans(texts.select("text_key", "body"), length, **limits)
    spans = spans.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    rows = texts.join(spans, "text_key", "left").select("doc_id", "body", "spans")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_remove(length), f"doc_id {id_type}, n_bytes long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    rows = without_repeats(read_table(spark, base_dir, "documents"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
