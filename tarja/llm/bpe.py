"""Byte-pair encoding and decoding by walking the words' shared prefixes.

The encoding of a prefix, without its last token, is itself the encoding of a
shorter prefix. So the last token at every byte of a word is all there is to know, and
words that start alike share it. The distinct words of a batch form a trie,
walked depth first: sorted words are its preorder, and the last tokens along the current
path are its stack. Each shared prefix is computed once, and memory stays
within one word's length.

A token may follow another if byte-pair merging would not join anything across the
border between them. Encoding is row-local and shuffles nothing.
"""

from __future__ import annotations

import json
import math
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarja.llm.common import whole
from tarja.sources.tables import read_table

def word_pattern(letters: str, numbers: str, spaces: str) -> str:
    """How byte-level vocabularies cut text into words, given what counts as letter, number and white space."""
    return (
        rf" ?[{letters}]+| ?[{numbers}]+|'(?:s|t|re|ve|m|ll|d)| ?[^{spaces}{letters}{numbers}]+"
        rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+"
    )


UNICODE_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = regex.compile(word_pattern(r"\p{L}", r"\p{N}", UNICODE_SPACES))
# The same for texts within Latin-1, where naming the characters makes the search twice as fast.
LATIN_LETTERS = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
LATIN_WORDS = re.compile(word_pattern(LATIN_LETTERS, r"0-9\xb2\xb3\xb9\xbc-\xbe", r"\t-\r \x85\xa0"))

# Words remembered by a task, characters split and texts returned at a time; all bound memory only.
CACHED_WORDS = 600_000
BATCH_TEXTS = 1_000
CHUNK_CHARS = 4_000_000


def words_in(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORDS.findall(text)
    return LATIN_WORDS.findall(text)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Tokens, merges and special tokens of a byte-level vocabulary file."""

    pieces: list[bytes]
    ids: dict[bytes, int]
    merges: dict[tuple[int, int], int]
    parts: dict[int, tuple[int, int]]
    special: dict[str, int]
    longest: list[int] = field(default_factory=lambda: [1] * 256)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        letters = byte_letters()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ids = {bytes(letters[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
        pieces = [b""] * (max([*ids.values(), *special.values()]) + 1)
        for piece, i in [*ids.items(), *((t.encode(), i) for t, i in special.items())]:
            pieces[i] = piece
        raw = lambda t: bytes(letters[c] for c in t)
        merges, parts = {}, {}
        for rank, (left, right) in enumerate(content["model"]["merges"]):
            pair = ids[raw(left)], ids[raw(right)]
            merges[pair] = rank
            parts[ids[raw(left) + raw(right)]] = pair
        vocabulary = cls(pieces, ids, merges, parts, special)
        for piece in ids:
            vocabulary.longest[piece[-1]] = max(vocabulary.longest[piece[-1]], len(piece))
        return vocabulary

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` while it was merged, each with the rank at which it was used up."""
        found, used = [], math.inf
        while True:
            found.append((token, used))
            if token not in self.parts:
                return found
            used = self.merges[self.parts[token]]
            token = self.parts[token][side]


def word_encoder(vocabulary: Vocabulary) -> Callable[[Iterable[bytes]], dict[bytes, bytes]]:
    """A function from distinct words to their token ids, packed as little-endian unsigned 32-bit integers."""
    ids, pieces, merges, longest = vocabulary.ids, vocabulary.pieces, vocabulary.merges, vocabulary.longest
    ends: dict[int, list] = {}
    starts: dict[int, list] = {}
    known: dict[tuple[int, int], bool] = {}

    def may_follow(left: int, right: int) -> bool:
        """Whether no merge would reach across the border; of equal merges the leftmost comes first."""
        if left not in ends:
            ends[left] = vocabulary.edge(left, 1)
        if right not in starts:
            starts[right] = vocabulary.edge(right, 0)
        firsts = starts[right]
        for x, x_used in ends[left]:
            for y, y_used in firsts:
                rank = merges.get((x, y))
                if rank is not None and rank < x_used and rank <= y_used:
                    return False
        return True

    def encode(words: Iterable[bytes]) -> dict[bytes, bytes]:
        encoded, path, last = {}, b"", []
        for word in sorted(words):
            most = min(len(path), len(word))
            differing = int.from_bytes(path[:most]) ^ int.from_bytes(word[:most])
            shared = most - (differing.bit_length() + 7) // 8
            del last[shared:]
            path = word
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest[word[end - 1]]), end):
                    token = ids.get(word[start:end])
                    if token is None:
                        continue
                    if start:
                        pair = last[start - 1], token
                        fits = known.get(pair)
                        if fits is None:
                            fits = known[pair] = may_follow(*pair)
                        if not fits:
                            continue
                    last.append(token)
                    break
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end - 1])
                end -= len(pieces[last[end - 1]])
            encoded[word] = struct.pack(f"<{len(tokens)}I", *reversed(tokens))
        if len(known) > 2_000_000:
            known.clear()
        return encoded

    return encode


def text_encoder(vocabulary: Vocabulary) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """A function from texts to their packed token ids; special tokens in a text count as such."""
    encode, cache = word_encoder(vocabulary), {}
    special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
    packed = {t: struct.pack("<I", i) for t, i in vocabulary.special.items()}

    def split(text: str) -> list[str]:
        if special is None or not special.search(text):
            return words_in(text)
        return [w for i, part in enumerate(special.split(text)) for w in ([part] if i % 2 else words_in(part))]

    def encode_chunk(texts: list[str]) -> Iterator[bytes]:
        split_texts = [split(t) for t in texts]
        new = set().union(*split_texts) - cache.keys()
        if len(cache) + len(new) > CACHED_WORDS:
            cache.clear()
            new = set().union(*split_texts)
        by_bytes = {w.encode("utf-8", "surrogatepass"): w for w in new if w not in packed}
        cache.update(packed)
        cache.update((by_bytes[word], ids) for word, ids in encode(by_bytes).items())
        for words in split_texts:
            yield b"".join(map(cache.__getitem__, words))

    def encode_texts(texts: Iterable[str]) -> Iterator[bytes]:
        chunk, chars = [], 0
        for text in texts:
            chunk.append(text)
            chars += len(text)
            if chars >= CHUNK_CHARS:
                yield from encode_chunk(chunk)
                chunk, chars = [], 0
        yield from encode_chunk(chunk)

    return encode_texts


def decode_ids(packed: bytes, pieces: list[bytes]) -> str:
    """The text of packed token ids; bytes that are not UTF-8 become U+FFFD."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded(documents: DataFrame, vocabulary_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (token ids as little-endian unsigned 32-bit integers) and ``n_tokens`` per row.

    Null texts are empty and have no tokens. Other columns are ignored.
    """
    vocabulary = Vocabulary.from_file(vocabulary_path or default_vocabulary())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(vocabulary)
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.iloc[at : at + BATCH_TEXTS]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": list(encode(part["text"]))})

    # As text, ids of any size stay whole next to null ones.
    texts = documents.select(F.col(id_col).cast("string").alias("doc_id"), whole(text_col).alias("text"))
    tokens = texts.mapInPandas(run, "doc_id string, ids binary")
    tokens = tokens.withColumn("doc_id", F.col("doc_id").cast(documents.schema[id_col].dataType))
    return tokens.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decoded(tokens: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Adds ``text``, decoded from ``ids``."""
    pieces = Vocabulary.from_file(vocabulary_path or default_vocabulary()).pieces

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(i, pieces) for i in ids], dtype=object)

    return tokens.withColumn("text", decode("ids"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests."""
    tokens = decoded(encoded(read_table(spark, base_dir, "documents")))
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256")
    )
