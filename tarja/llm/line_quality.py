"""Text quality from a linear-chain conditional random field over lines.

Junk comes in runs of lines, so a line's neighbours say much about it. The field has two
states per line, good and bad. A line's features are its own and those of the
lines before and after it. The forward-backward pass gives each line the
probability of being good given the whole text, and a text's quality is the mean
over its lines, weighted by their length.

Only whole texts carry labels; every line of a labelled text is taken to share its
label. The field is fitted on a bounded sample, since it has few weights. Scoring
is row-local and covers every line of every text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.llm.common import whole
from tarja.sources.tables import read_table

# Labelled texts drawn for training, and the most lines and characters that each is learned from.
MAX_TRAINING = 3_000
MAX_TRAINING_LINES = 60
MAX_TRAINING_CHARS = 20_000
GOOD_FROM = 0.7

# Kinds of bytes: letters, capitals, digits, symbols, bars, shouting, other marks. White space has none.
KINDS = np.full(256, 6)
KINDS[[*range(97, 123), *range(128, 256)]] = 0
KINDS[65:91] = 1
KINDS[48:58] = 2
KINDS[list(b"#*$%&<>{}=@\\")] = 3
KINDS[list(b"|")] = 4
KINDS[list(b"!?")] = 5
KINDS[[9, 10, 11, 12, 13, 32]] = 7
N_FEATURES = 11


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Lengths and features of a text's lines that hold a word."""
    lines = [line for line in text.split("\n") if line.strip()]
    if not lines:
        return np.zeros(0), np.zeros((0, 3 * N_FEATURES + 1))
    seen: set[str] = set()
    own = np.zeros((len(lines), N_FEATURES))
    data = np.frombuffer("\n".join(lines).encode("utf-8", "surrogatepass"), np.uint8)
    number = np.cumsum(data == 10)
    counts = np.bincount(number * 8 + KINDS[data], minlength=8 * len(lines)).reshape(-1, 8)[:, :7]
    own[:, :7] = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    for i, line in enumerate(lines):
        words = line.split()
        own[i, 7] = 1 - len(set(words)) / max(len(words), 1)
        own[i, 8] = line in seen
        own[i, 9] = min(len(line) / max(len(words), 1), 40) / 40
        own[i, 10] = min(len(words), 100) / 100
        seen.add(line)
    around = np.zeros((len(lines) + 2, N_FEATURES))
    around[1:-1] = own
    return np.array([len(line) for line in lines], float), np.hstack([own, around[:-2], around[2:], np.ones((len(lines), 1))])


@dataclass
class LineField:
    """Weights of the features for the good state, and of moving between states (bad 0, good 1)."""

    weights: np.ndarray
    moves: np.ndarray

    def good_lines(self, features: np.ndarray) -> np.ndarray:
        """Probability of each line being good, by one pass forward and one back."""
        odds = np.exp(np.clip(features @ self.weights, -30, 30)).tolist()
        (bb, bg), (gb, gg) = np.exp(self.moves).tolist()
        forward, share = [], 0.5
        for i, o in enumerate(odds):
            bad, good = ((1 - share) * bb + share * gb, (1 - share) * bg + share * gg) if i else (1.0, 1.0)
            share = good * o / (bad + good * o)
            forward.append(share)
        after_bad = after_good = 1.0
        for i in range(len(odds) - 1, -1, -1):
            f = forward[i]
            good = f * after_good / (f * after_good + (1 - f) * after_bad)
            forward[i] = good
            o = odds[i]
            after_bad, after_good = bb * after_bad + bg * o * after_good, gb * after_bad + gg * o * after_good
            total = after_bad + after_good
            after_bad, after_good = after_bad / total, after_good / total
        return np.array(forward)

    def score(self, text: str) -> float:
        """Length-weighted mean over the lines; 0 for a text without words."""
        lengths, features = line_features(text)
        return float(lengths @ self.good_lines(features) / lengths.sum()) if len(lengths) else 0.0


def fit_field(texts: list[np.ndarray], labels: np.ndarray, steps: int = 150, rate: float = 0.15, penalty: float = 1e-3) -> LineField:
    """Gradient ascent on the log-likelihood that every line has its text's label.

    ``texts`` holds the features of each text's lines. Each text counts the same,
    however many lines it has. Without texts of both labels the field stays flat.
    """
    width = 3 * N_FEATURES + 1
    field = LineField(np.zeros(width), np.zeros((2, 2)))
    if len(set(labels.tolist())) < 2:
        return field
    order = np.argsort([-len(t) for t in texts], kind="stable")
    texts, labels = [texts[i] for i in order], labels[order].astype(float)
    sizes = np.array([len(t) for t in texts])
    longest = sizes[0]
    x = np.zeros((len(texts), longest, width))
    for i, t in enumerate(texts):
        x[i, : len(t)] = t
    alive = [int((sizes > t).sum()) for t in range(longest)]
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9)) ** 0.5
    each = balance / sizes / balance.sum()
    params, first, second = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    states = np.stack([1 - labels, labels], 1)
    for step in range(1, steps + 1):
        weights, moves = params[:width], np.exp(params[width:].reshape(2, 2))
        local = np.stack([np.ones(x.shape[:2]), np.exp(np.clip(x @ weights, -30, 30))], 2)
        forward, after = np.zeros_like(local), np.ones_like(local)
        for t in range(longest):
            n = alive[t]
            a = local[:n, t] * (forward[:n, t - 1] @ moves if t else 1.0)
            forward[:n, t] = a / a.sum(1, keepdims=True)
        for t in range(longest - 2, -1, -1):
            n = alive[t + 1]
            b = (local[:n, t + 1] * after[:n, t + 1]) @ moves.T
            after[:n, t] = b / b.sum(1, keepdims=True)
        good = forward * after
        good = good[:, :, 1] / np.maximum(good.sum(2), 1e-300)
        inside = np.arange(longest) < sizes[:, None]
        gradient = np.einsum("nt,ntf->f", (labels[:, None] - good) * inside * each[:, None], x)
        pairs = forward[:, :-1, :, None] * moves * (local * after)[:, 1:, None, :]
        pairs /= np.maximum(pairs.sum((2, 3), keepdims=True), 1e-300)
        seen = states[:, None, :, None] * states[:, None, None, :]
        moved = ((seen - pairs) * (inside[:, 1:] * each[:, None])[:, :, None, None]).sum((0, 1))
        gradient = np.concatenate([gradient, moved.ravel()]) - penalty * params
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        params = params + rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LineField(params[:width], params[width:].reshape(2, 2))


def trained_field(
    texts: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING, max_lines: int = MAX_TRAINING_LINES
) -> LineField:
    """Fit on at most ``max_training`` of the ``labels`` (``doc_id``, ``label``), chosen by a hash of the id.

    Only those rows are fetched from ``texts`` (``doc_id``, ``text``). Of a text of more than
    ``max_lines`` lines, a run of so many is learned from, which may begin anywhere in it.
    """
    drawn = labels.where(F.col("label").isNotNull()).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training)
    lines = F.split("text", "\n")
    begin = F.pmod(F.xxhash64("doc_id"), F.greatest(F.size(lines) - max_lines, F.lit(0)) + 1).cast("int")
    run = F.left(F.array_join(F.slice(lines, begin + 1, max_lines), "\n"), F.lit(MAX_TRAINING_CHARS))
    sample = texts.join(F.broadcast(drawn), "doc_id").select(run.alias("text"), "label")
    sample = sample.orderBy("text", "label").limit(max_training).toPandas()
    features = [line_features(t)[1] for t in sample["text"]]
    used = [i for i, f in enumerate(features) if len(f)]
    return fit_field([features[i] for i in used], sample["label"].to_numpy()[used])


def scored(texts: DataFrame, field: LineField) -> DataFrame:
    """Adds ``score`` to rows with a ``text``, which is dropped. An earlier ``score`` is replaced, null texts are empty."""
    texts = texts.drop("score")
    kept = [c for c in texts.schema if c.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([field.score(t or "") for t in batch.column("text").to_pylist()], pa.float64())
            columns = [batch.column(c.name) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, scores], names=[*(c.name for c in kept), "score"])

    schema = ", ".join([f"`{c.name}` {c.dataType.simpleString()}" for c in kept] + ["score double"])
    return texts.mapInArrow(run, schema)


def held_out(doc_id: Column | str) -> Column:
    """Documents never learned from: a quarter, by the CRC-32 of the id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out.

    Null texts are empty; a text without words scores 0.
    """
    documents = read_table(spark, base_dir, "documents").select(
        "doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), whole("text").alias("text")
    )
    labels = read_table(spark, base_dir, "labels").where(~held_out("doc_id"))
    labels = labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    field = trained_field(documents.select("doc_id", "text"), labels)
    return scored(documents, field).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
