"""Near-duplicate texts: a join on the Jaccard similarity of their word n-grams.

Texts of the same words are one text from the start. MinHash signatures are cut into
bands, and texts that agree on a band share a bucket. Within a bucket, members are
compared with one leader rather than with each other. Every bucket draws its own
leader, so a text meets up to one per band, and a group of near copies is linked by a
number of pairs that grows with its size, not with its square. Members that are still in different
classes afterwards are compared with one another, so no link between classes is lost. They meet in cells, which
return the links that join classes and no pairs.

All links then lie within classes. To count them, a class is cut into blocks and every two
blocks meet in one cell, which returns a count per text and no pairs.

Most pairs are settled by their signatures. Values are compared a few at a time, and a
pair is dropped once the posterior probability that its similarity reaches the
threshold falls below a tolerance. The rest are verified on their exact n-grams.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.llm.common import staged, whole
from tarja.llm.rolling import RangeHasher, mixed
from tarja.operators.components import connected_components
from tarja.sources.tables import read_table

NGRAM = 5
THRESHOLD = 0.8
# A pair at the threshold shares no band once in 300,000 times.
BANDS, ROWS = 32, 5
TOLERANCE = 1e-6
STEP = 16
# Classes up to this size are compared in one cell; a block of a larger one holds about so many bytes at most.
SMALL_CLASS = 64
BLOCK_BYTES = 2 << 20
# Texts of a block where different classes meet.
BLOCK_TEXTS = 256

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
SEEDS = mixed(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, -1, 1)
SEEDS[1] |= 1


def ngram_hashes(data: np.ndarray, hasher: RangeHasher) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words and of its n-grams; fewer words than ``NGRAM`` form one."""
    space = np.concatenate([[True], SPACES[data], [True]])
    edges = np.diff(space.view(np.int8))
    words = hasher.ranges(hasher.sums(data), np.flatnonzero(edges == -1), np.flatnonzero(edges == 1))
    padded = np.concatenate([words, np.zeros(max(0, NGRAM - len(words)), np.uint64)])
    grams = np.zeros(len(padded) - NGRAM + 1, np.uint64)
    for k in range(NGRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + padded[k : len(padded) - NGRAM + 1 + k]
    return words, mixed(grams)


def signature(grams: np.ndarray) -> bytes:
    """MinHash values, 16 bits each."""
    values = (grams >> np.uint64(32)).astype(np.uint32)
    smallest = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(values), 2048):
        hashed = (values[at : at + 2048] ^ SEEDS[0]) * SEEDS[1]
        np.minimum(smallest, hashed.min(axis=1), out=smallest)
    return ((smallest * np.uint32(0x85EBCA6B)) >> np.uint32(16)).astype("<u2").tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = RangeHasher()
    for batch in batches:
        content, sketches = [], []
        for body in batch.column("body").to_pylist():
            words, grams = ngram_hashes(np.frombuffer(body, np.uint8), hasher)
            content.append(hashlib.blake2b(words.tobytes(), digest_size=16).digest() if len(words) else None)
            sketches.append(signature(grams) if len(words) else None)
        columns = [batch.column("doc_id"), pa.array(content, pa.binary()), pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content", "signature"])


@cache
def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among ``compared`` at which the similarity may still reach the threshold.

    With every similarity equally likely beforehand, the posterior probability of at least
    ``threshold`` after m matches is that of at most m successes in one more trial.
    """
    total = 0.0
    for m in range(compared + 1):
        total += math.comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= tolerance:
            return m
    return compared


def likely_pairs(sketches: np.ndarray, a: np.ndarray, b: np.ndarray, threshold: float, tolerance: float) -> np.ndarray:
    """Which pairs of rows (a, b) of ``sketches`` may reach the threshold. Their values are compared ``STEP`` at a time."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), int)
    for n in range(STEP, BANDS * ROWS + 1, STEP):
        matches = matches + (sketches[a[alive], n - STEP : n] == sketches[b[alive], n - STEP : n]).sum(1)
        keep = matches >= least_matches(n, threshold, tolerance)
        alive, matches = alive[keep], matches[keep]
    return alive


def _prune(threshold: float, tolerance: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            sketches = np.frombuffer(b"".join([*batch["sig_a"], *batch["sig_b"]]), "<u2").reshape(2 * len(batch), -1)
            first = np.arange(len(batch))
            yield batch.iloc[likely_pairs(sketches, first, first + len(batch), threshold, tolerance)][["a", "b"]]

    return run


def ngrams(body: bytes) -> set[tuple[bytes, ...]]:
    words = body.split()
    return set(zip(*(words[k:] for k in range(NGRAM)), strict=False)) if len(words) >= NGRAM else {tuple(words)}


def _verify(threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, grams = None, set()
        for batch in batches:
            linked = []
            for a, body_a, body_b in zip(batch["a"], batch["body_a"], batch["body_b"], strict=True):
                if a != last:
                    last, grams = a, ngrams(body_a)
                other = ngrams(body_b)
                common = len(grams & other)
                linked.append(common >= threshold * (len(grams) + len(other) - common))
            yield batch.loc[linked, ["a", "b"]]

    return run


def common_ngrams(bodies: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Number of n-grams of each text, and the number that each two texts share."""
    numbers: dict[tuple[bytes, ...], int] = {}
    grams = [[numbers.setdefault(g, len(numbers)) for g in ngrams(body)] for body in bodies]
    sizes = np.array([len(g) for g in grams])
    gram, text = np.concatenate(grams).astype(np.int64), np.repeat(np.arange(len(bodies)), sizes)
    shared = np.bincount(gram) > 1
    text, gram = text[shared[gram]], (np.cumsum(shared) - 1)[gram[shared[gram]]]
    order = np.argsort(gram, kind="stable")
    text, gram = text[order], gram[order]
    common = np.zeros((len(bodies), len(bodies)), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        here = slice(*np.searchsorted(gram, [first, first + 4096]))
        holds = np.zeros((len(bodies), 4096), np.float32)
        holds[text[here], gram[here] - first] = 1
        common += holds @ holds.T
    return sizes, common


def _count(threshold: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per cell and text, the linked texts of the other block, or of its own where the cell holds one block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        texts, counts = [], []
        for (_, low, high), cell in groupby(rows, attrgetter("class_id", "low", "high")):
            cell = list(cell)
            sizes, common = common_ngrams([row.body for row in cell])
            linked = common >= threshold * (sizes[:, None] + sizes - common)
            np.fill_diagonal(linked, False)
            if low != high:
                block = np.array([row.block for row in cell])
                linked &= block[:, None] != block
            texts += [row.text for row in cell]
            counts += linked.sum(1).tolist()
            if len(texts) >= 10_000:
                yield pd.DataFrame({"text": texts, "n": counts})
                texts, counts = [], []
        yield pd.DataFrame({"text": texts, "n": counts}, dtype="int64")

    return run


def _join(threshold: float, tolerance: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per cell, links that join its classes: as many as it takes to connect what is linked, so fewer than it has texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        links = []
        for (_, low, high), cell in groupby(rows, attrgetter("bucket", "low", "high")):
            cell = list(cell)
            classes, block = np.array([r.class_id for r in cell]), np.array([r.block for r in cell])
            meet = np.triu(classes[:, None] != classes)
            if low != high:
                meet &= block[:, None] != block
            a, b = np.nonzero(meet)
            sketches = np.frombuffer(b"".join(r.sig for r in cell), "<u2").reshape(len(cell), -1)
            alive = likely_pairs(sketches, a, b, threshold, tolerance)
            if not len(alive):
                continue
            involved, place = np.unique(np.concatenate([a[alive], b[alive]]), return_inverse=True)
            x, y = place[: len(alive)], place[len(alive) :]
            sizes, common = common_ngrams([cell[i].body for i in involved])
            linked = common[x, y] >= threshold * (sizes[x] + sizes[y] - common[x, y])
            joined = dict(zip(classes.tolist(), classes.tolist(), strict=True))
            for i, j in zip(involved[x[linked]].tolist(), involved[y[linked]].tolist(), strict=True):
                ends = []
                for end in (cell[i].class_id, cell[j].class_id):
                    while joined[end] != end:
                        joined[end] = end = joined[joined[end]]
                    ends.append(end)
                if ends[0] != ends[1]:
                    joined[max(ends)] = min(ends)
                    links.append((cell[i].text, cell[j].text))
            if len(links) >= 10_000:
                yield pd.DataFrame(links, columns=["a", "b"])
                links = []
        yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _links_between(placed: DataFrame, texts: DataFrame, bodies: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """Links that join the classes of ``placed`` (``bucket``, ``text``, ``class_id``) wherever two texts of a bucket are similar enough.

    Only buckets with several classes are looked at. The texts of the largest class meet those of the others, and these
    one another, in cells of two blocks. A cell returns links, never its pairs.
    """
    sized = placed.join(bodies.select("text", F.length("body").alias("bytes")), "text")
    per_class = sized.groupBy("bucket", "class_id").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    largest = F.max(F.struct("n", "class_id", "bytes"))
    buckets = per_class.groupBy("bucket").agg(largest.alias("head"), F.sum("n").alias("n"), F.sum("bytes").alias("bytes"))
    blocks = lambda n, size: F.greatest(F.ceil(n / BLOCK_TEXTS), F.ceil(size / BLOCK_BYTES))
    apart = blocks(F.col("n") - F.col("head.n"), F.col("bytes") - F.col("head.bytes")).alias("apart")
    several = buckets.where("n > head.n").select("bucket", F.col("head.class_id").alias("head"), apart, blocks(F.col("head.n"), F.col("head.bytes")).alias("rest"))
    dealt = placed.join(staged(several, "near"), "bucket").withColumn("outside", F.col("class_id") != F.col("head"))
    hashed = F.xxhash64("text")
    dealt = dealt.withColumn("block", F.when(F.col("outside"), F.pmod(hashed, "apart")).otherwise(F.col("apart") + F.pmod(hashed, "rest")))
    partners = F.when(F.col("outside"), F.col("apart") + F.col("rest")).otherwise(F.col("apart"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), partners - 1)))
    met = met.select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "class_id", "text")
    cell = ["bucket", "low", "high"]
    full = met.join(texts.select("text", "sig"), "text").join(bodies, "text").repartition(*cell).sortWithinPartitions(*cell)
    return staged(full.mapInPandas(_join(threshold, tolerance), "a long, b long"), "near")


def _links_per_text(classes: DataFrame, bodies: DataFrame, threshold: float) -> DataFrame:
    """``text`` and ``n_links``, the number of texts of its class that are similar enough.

    A class of n texts is cut into about half the square root of n blocks, so a text is sent to that many cells.
    """
    members = staged(classes.select(F.col("class").alias("class_id"), "text").join(bodies, "text"), "near")
    sizes = members.groupBy("class_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("body")).alias("bytes"))
    by_number = F.when(F.col("n") > SMALL_CLASS, F.ceil(F.sqrt("n") / 2)).otherwise(1)
    sizes = sizes.select("class_id", F.greatest(by_number, F.ceil(F.col("bytes") / BLOCK_BYTES)).alias("blocks"))
    dealt = members.join(sizes, "class_id").withColumn("block", F.pmod(F.xxhash64("text"), "blocks"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    cell = ["class_id", "low", "high"]
    met = met.select("class_id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "text", "body")
    counted = met.repartition(*cell).sortWithinPartitions(*cell).mapInPandas(_count(threshold), "text long, n long")
    return counted.groupBy("text").agg(F.sum("n").alias("n_links"))


def _links(pairs: DataFrame, texts: DataFrame, bodies: DataFrame, threshold: float, tolerance: float) -> DataFrame:
    """The pairs whose exact similarity reaches the threshold."""
    side = lambda df, value, s: df.select(F.col("text").alias(s), F.col(value).alias(f"{value}_{s}"))
    signed = pairs.join(side(texts, "sig", "a"), "a").join(side(texts, "sig", "b"), "b")
    likely = staged(signed.select("a", "b", "sig_a", "sig_b").mapInPandas(_prune(threshold, tolerance), "a long, b long"), "near")
    full = likely.join(side(bodies, "body", "b"), "b").join(side(bodies, "body", "a"), "a")
    rows = full.select("a", "b", "body_a", "body_b").sortWithinPartitions("a")
    return staged(rows.mapInPandas(_verify(threshold), "a long, b long"), "near")


def _classes(documents: DataFrame, threshold: float, tolerance: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each document's ``content``; each content's ``text`` and, where it has links, ``class``; the bodies of compared texts."""
    texts = documents.select("doc_id", F.encode(whole("text"), "UTF-8").alias("body"))
    sketches = staged(texts.mapInArrow(_sketch, "doc_id long, content binary, signature binary"), "near")
    different = sketches.where("content is not null and doc_id is not null").groupBy("content")
    different = different.agg(F.min("doc_id").alias("text"), F.first("signature").alias("sig"))
    different = staged(different, "near")

    band = lambda i: F.xxhash64(F.substring("sig", F.lit(2 * ROWS) * i + 1, F.lit(2 * ROWS)), i)
    buckets = different.select("text", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    drawn = F.min_by("text", F.xxhash64("bucket", "text")).alias("leader")
    leaders = buckets.groupBy("bucket").agg(drawn, F.count(F.lit(1)).alias("n")).where("n > 1")
    members = staged(buckets.join(leaders.drop("n"), "bucket"), "near")

    involved = members.select(F.col("text").alias("doc_id")).distinct()
    bodies = staged(texts.join(involved, "doc_id").select(F.col("doc_id").alias("text"), "body").dropDuplicates(["text"]), "near")
    pairs = members.where("text <> leader").select(F.least("text", "leader").alias("a"), F.greatest("text", "leader").alias("b"))
    links = _links(pairs.distinct(), different, bodies, threshold, tolerance)

    classes = connected_components(links).toDF("text", "class")
    placed = members.join(classes, "text", "left").select("bucket", "text", F.coalesce("class", "text").alias("class_id"))
    more = _links_between(staged(placed, "near"), different, bodies, threshold, tolerance)
    links = links.union(more.select(F.least("a", "b"), F.greatest("a", "b"))).distinct()
    classes = connected_components(links).toDF("text", "class")
    return sketches, staged(different.select("content", "text").join(classes, "text", "left"), "near"), bodies


def find_near_duplicates(
    documents: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE
) -> DataFrame:
    """Per document: ``doc_id``, ``class_id`` and ``n_links``.

    A class holds all documents connected by links, and is named by its smallest ``doc_id``.
    A link joins two different texts whose similarity is at least ``threshold``. ``n_links`` counts all links of a document's text.
    Texts of the same words share class and links. Documents without words, null texts among them, are alone in their class.
    """
    sketches, known, bodies = _classes(documents, threshold, tolerance)
    counts = _links_per_text(known.where("class is not null"), bodies, threshold)
    known = known.join(counts, "text", "left").select("content", F.coalesce("class", "text").alias("class"), "n_links")
    return sketches.join(known, "content", "left").select(
        "doc_id", F.coalesce("class", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates of one with a smaller id; all columns stay."""
    sketches, known, _ = _classes(documents, THRESHOLD, TOLERANCE)
    classes = sketches.join(known.select("content", F.coalesce("class", "text").alias("class_id")), "content")
    dropped = classes.where("doc_id <> class_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return documents.join(dropped, documents["doc_id"] == dropped["_dropped"], "left_anti")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of near-duplicate documents."""
    return find_near_duplicates(read_table(spark, base_dir, "documents"))
