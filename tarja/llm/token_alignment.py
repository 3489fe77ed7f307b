"""Alignment of two tokenizers' tokens over the same texts, by the bytes that they cover.

Both token sequences of a text are sorted lists of byte offsets at which tokens end. Merging
them finds the offsets that they share: each is a cut between two groups of tokens that cover
the same bytes, and links the two tokens that end there.

All texts of a batch are merged in lockstep. One state vector holds a pair of pointers per
text; every step compares all pairs at once, emits the cuts it finds, advances the pointers that lag and
drops the texts that are done. Long texts are cut into byte ranges with pointers of their own, so
the number of steps is bounded however long a text is.

Where two tokens end together, the shorter one's bytes end the longer one's. So the number of
linked id pairs is bounded by the two vocabularies (a token has at most as many endings as
bytes), however large the corpus is, and their counts fit in every task's memory.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.llm.bpe import Vocabulary
from tarja.llm.common import staged, whole
from tarja.session import spread
from tarja.sources.tables import read_table

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The faster library cannot split long runs of white space; the other takes such texts.
LONG_SPACE = re.compile(r"\s{1000}")
# Characters aligned at a time and bytes per pair of pointers; both bound memory and steps only.
CHUNK_CHARS = 500_000
CHUNK_TOKENS = 300_000
LANE_BYTES = 1024

IdsOf = Callable[[list[str]], list[list[int]]]
OverBatches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def byte_level_encoder(json_text: str, ids: dict[bytes, int]) -> IdsOf:
    """Texts to ids of a byte-level vocabulary; the strings of special tokens are plain text."""
    fast = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ids, special_tokens={})

    @cache
    def exact() -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(json_text)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return exact().encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return lambda texts: [encode(t) for t in texts]


def piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for."""
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both sorted arrays of the ends that they share, searched in all ranges (start, stop] in lockstep."""
    a, b = np.searchsorted(ends_a, starts, "right"), np.searchsorted(ends_b, starts, "right")
    last_a, last_b = np.searchsorted(ends_a, stops, "right"), np.searchsorted(ends_b, stops, "right")
    met_a, met_b = [a[:0]], [b[:0]]
    while True:
        live = (a < last_a) & (b < last_b)
        if not live.all():
            a, b, last_a, last_b = a[live], b[live], last_a[live], last_b[live]
        if not len(a):
            break
        x, y = ends_a[a], ends_b[b]
        met = x == y
        met_a.append(a[met])
        met_b.append(b[met])
        a, b = a + (x <= y), b + (y <= x)
    found_a, found_b = np.concatenate(met_a), np.concatenate(met_b)
    order = np.argsort(found_a)
    return found_a[order], found_b[order]


def _parts(batches: Iterator[pa.RecordBatch], size: Callable[[pa.RecordBatch], pa.Array], most: int) -> Iterator[pa.RecordBatch]:
    """The batches in slices whose rows have a total size of about ``most``, or one row."""
    for batch in batches:
        total, start = np.cumsum(size(batch).to_numpy(zero_copy_only=False)), 0
        while start < len(total):
            before = total[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(total, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values.astype(np.int32)))


def _offsets(lengths: list[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype(np.int64)


def align_texts(texts: list[str], encode_a: IdsOf, encode_b: IdsOf, bytes_a: list[bytes], bytes_b: list[bytes]) -> list[pa.Array]:
    """Per text four lists: the ids of both tokenizers, and how many of each every group holds."""
    a, b = encode_a([" " + t for t in texts]), encode_b(texts)
    for k, text in enumerate(texts):
        full = (" " + text).encode()
        if not text or b"".join(map(bytes_a.__getitem__, a[k])) != full or b"".join(map(bytes_b.__getitem__, b[k])) != full:
            a[k] = b[k] = []
    of_a, of_b = _offsets(list(map(len, a))), _offsets(list(map(len, b)))
    ids_a, ids_b = (np.fromiter(chain.from_iterable(ids), np.int64, int(of[-1])) for ids, of in ((a, of_a), (b, of_b)))
    # Offsets count on from text to text, so that all ends of a batch are one ascending list.
    ends_a = np.cumsum(np.array(list(map(len, bytes_a)))[ids_a], dtype=np.int64)
    ends_b = np.cumsum(np.array(list(map(len, bytes_b)))[ids_b], dtype=np.int64)
    borders = np.concatenate([[0], ends_a])[of_a]
    starts = np.unique(np.concatenate([borders[:-1], np.arange(0, borders[-1], LANE_BYTES)]))
    cut_a, cut_b = common_ends(ends_a, ends_b, starts, np.append(starts[1:], borders[-1]))
    groups = np.searchsorted(cut_a, of_a)
    sizes = [np.diff(cut, prepend=-1) for cut in (cut_a, cut_b)]
    return [_lists(ids_a, of_a), _lists(ids_b, of_b), _lists(sizes[0], groups), _lists(sizes[1], groups)]


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).alias("doc_id"), whole(text_col).alias("text")).withColumn("chars", F.length("text"))


def _aligner(vocabulary_path: str, model_path: str) -> OverBatches:
    vocabulary = Vocabulary.from_file(vocabulary_path)
    with open(vocabulary_path, encoding="utf-8") as f:
        json_text = f.read()
    with open(model_path, "rb") as f:
        model_file = f.read()
    bytes_a, ids = vocabulary.pieces, vocabulary.ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a = byte_level_encoder(json_text, ids)
        model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        encode_b = lambda texts: model.encode(texts, num_threads=1)
        bytes_b = piece_bytes(model)
        for part in _parts(batches, lambda batch: batch.column("chars"), CHUNK_CHARS):
            lists = align_texts(part.column("text").to_pylist(), encode_a, encode_b, bytes_a, bytes_b)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *lists], ["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])

    return run


def aligned(documents: DataFrame, vocabulary_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``a_ids``, ``b_ids``, ``a_sizes`` and ``b_sizes`` per row.

    ``a_ids`` are the tokens of a byte-level vocabulary file over a space and the text, ``b_ids`` those of a piece
    model over the text. Group k holds the next ``a_sizes[k]`` and ``b_sizes[k]`` tokens; both cover the same
    bytes. Null and empty texts have no tokens, nor have texts that one of the tokenizers does not keep
    byte by byte. Ids may repeat or be null. Other columns are ignored.
    """
    texts = _texts(documents, id_col, text_col)
    ints = ", ".join(f"{name} array<int>" for name in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    return texts.mapInArrow(_aligner(vocabulary_path, model_path), f"doc_id {_id_type(texts)}, {ints}")


def _id_type(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a batch's lists, and where each list starts and the last one ends."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), _offsets(column.value_lengths().to_numpy(zero_copy_only=False))


def group_texts(batch: pa.RecordBatch, names: list[str]) -> Iterator[str]:
    """Each row's groups written as ``a1,a2|b1;a3|b2,b3``. ``names`` holds every id followed by ``,``, by ``|`` and by ``;``."""
    (a, of_a), (b, of_b) = _flat(batch.column("a_ids")), _flat(batch.column("b_ids"))
    size_a, size_b = _flat(batch.column("a_sizes"))[0], _flat(batch.column("b_sizes"))[0]
    ends_a, ends_b = np.cumsum(size_a), np.cumsum(size_b)
    # A group's tokens of the first tokenizer come after all earlier groups, those of the second after them.
    place_a = np.arange(len(a)) + np.repeat(ends_b - size_b, size_a)
    place_b = np.arange(len(b)) + np.repeat(ends_a, size_b)
    written = np.zeros(len(a) + len(b), np.int64)
    written[place_a], written[place_b] = a * 3, b * 3
    written[place_a[ends_a - 1]] += 1
    written[place_b[ends_b - 1]] += 2
    ids, borders = written.tolist(), (of_a + of_b).tolist()
    for start, stop in pairwise(borders):
        yield "".join(map(names.__getitem__, ids[start:stop]))[:-1]


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each aligned text its counts, a digest of its groups, and the id pairs that end together, first id in the upper half."""
    names: list[str] = []
    for batch in batches:
        (a, of_a), (b, of_b) = _flat(batch.column("a_ids")), _flat(batch.column("b_ids"))
        for i in range(len(names) // 3, max(a.max(initial=0), b.max(initial=0)) + 1):
            names += [f"{i},", f"{i}|", f"{i};"]
        (size_a, groups), (size_b, _) = _flat(batch.column("a_sizes")), _flat(batch.column("b_sizes"))
        links = a[np.cumsum(size_a) - 1] << 32 | b[np.cumsum(size_b) - 1]
        digests = [hashlib.sha256(t.encode()).hexdigest() if t else "" for t in group_texts(batch, names)]
        pairs = pa.ListArray.from_arrays(pa.array(groups.astype(np.int32)), pa.array(links))
        counts = [pa.array(np.diff(of)) for of in (of_a, of_b, groups)]
        columns = [batch.column("doc_id"), *counts, pairs, pa.array(digests, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "links", "groups_sha256"])


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each id pair of a task once, with the number of its links."""
    pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in _parts(batches, lambda batch: batch.column("links").value_lengths(), CHUNK_TOKENS):
        new, n = np.unique(_flat(batch.column("links"))[0], return_counts=True)
        pairs, place = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, n]), len(pairs)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def alignment_report(documents: DataFrame, vocabulary_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: token, group and link counts, how common its links are, and a digest of its groups.

    Texts and tokens are those of ``aligned``. A link joins two tokens that end together. ``n_best`` counts the links whose id pair is the most
    frequent one of its second id in all texts, ``count_sum`` adds up the frequencies of all links.
    """
    texts, align = _texts(documents, id_col, text_col), _aligner(vocabulary_path, model_path)
    columns = f"doc_id {_id_type(texts)}, n_a long, n_b long, n_groups long, links array<long>, groups_sha256 string"
    summaries = staged(texts.mapInArrow(lambda batches: _summaries(align(batches)), columns), "alignment")
    # As many rows as linked id pairs, which the two vocabularies bound.
    counts = summaries.select("links").mapInArrow(_count_links, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs, n = counts["pair"].to_numpy(), counts["n"].to_numpy()
    order = np.argsort(pairs)
    pairs, n = pairs[order], n[order]
    second = pairs & 0xFFFFFFFF
    most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, second, n)
    best = n == most[second]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches, lambda batch: batch.column("links").value_lengths(), CHUNK_TOKENS):
            links, of = _flat(batch.column("links"))
            linked = np.searchsorted(pairs, links)
            total = lambda values: pa.array(np.diff(_offsets(values[linked])[of]))
            kept = [batch.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")]
            columns = [*kept, batch.column("n_groups"), total(best), total(n), batch.column("groups_sha256")]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    longs = ", ".join(f"{name} long" for name in names[1:-1])
    return summaries.mapInArrow(weigh, f"doc_id {_id_type(texts)}, {longs}, groups_sha256 string")


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens in two vocabularies, aligned."""
    folder = os.environ["TOKENIZER_DIR"]
    files = (os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment_report(spread(read_table(spark, base_dir, "documents")), *files)
