"""Places in texts where an entry of a large name dictionary may stand.

A bitmap tells which stretches of whole words may be an entry or begin a longer one. It has a bounded size and never
misses an entry, so each task can walk its own texts word by word and stop where no entry goes on. Only the few places
left have to be looked up in the dictionary itself, however large it is.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Bits per marked stretch, and the bounds of the whole bitmap (128 KiB to 128 MiB). A larger dictionary only makes more places be looked up.
BITS_PER_STRETCH = 32
LEAST_BITS, MOST_BITS = 20, 30
# Bits of one row of Spark's bitmap functions.
ROW_BITS = 32_768

_WORD = re.compile("[A-Za-z0-9_]+")
# Marks of a stretch that is an entry and of one that begins a longer entry.
_WHOLE, _BEGUN = "=", "<"


def _bits_of(stretch: str, most: int) -> tuple[int, int]:
    """The two bits, from 0 to ``most``, that stand for a marked stretch."""
    import xxhash

    digest = xxhash.xxh64_intdigest(stretch.encode("utf-8"))
    return digest & most, digest >> 32 & most


def _is_marked(stretch: str, bitmap: np.ndarray) -> bool:
    return all(bitmap[bit >> 3] >> (bit & 7) & 1 for bit in _bits_of(stretch, len(bitmap) * 8 - 1))


def entry_bitmap(keys: DataFrame) -> np.ndarray:
    """The bitmap of all entries ``key``, each of which begins and ends with a word character."""
    size = 1 << min(MOST_BITS, max(LEAST_BITS, (keys.count() * 2 * BITS_PER_STRETCH).bit_length()))

    @F.arrow_udf("array<bigint>")
    def bits(entries: pa.Array) -> pa.Array:
        found = []
        for entry in entries.to_pylist():
            begun = [_BEGUN + entry[: m.end()] for m in _WORD.finditer(entry) if m.end() < len(entry)]
            found.append([bit for stretch in [*begun, _WHOLE + entry] for bit in _bits_of(stretch, size - 1)])
        return pa.array(found, pa.list_(pa.int64()))

    # Spark's bitmaps number their values from 1. Bits of a row meet before they are gathered, as a task may hold some of every row.
    places = keys.select(F.explode(bits("key")).alias("bit")).select((F.col("bit") + 1).alias("place"))
    places = places.withColumn("row", F.bitmap_bucket_number("place")).repartition("row")
    rows = places.groupBy("row").agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bitmap = np.zeros((size // ROW_BITS, ROW_BITS // 8), dtype=np.uint8)
    for row in rows.collect():
        bitmap[row["row"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap.reshape(-1)


def places_in(text: str, bitmap: np.ndarray, words: dict[str, tuple[bool, bool]]) -> list[tuple[int, str, str]]:
    """Place, text and following gap of each stretch that may be an entry. The end of ``text`` counts as one more character of the gap.

    ``words`` remembers the marks of single words.
    """
    spans = [m.span() for m in _WORD.finditer(text)]
    found = []
    for i, (start, end) in enumerate(spans):
        stretch = text[start:end]
        marks = words.get(stretch)
        if marks is None:
            marks = words[stretch] = (_is_marked(_WHOLE + stretch, bitmap), _is_marked(_BEGUN + stretch, bitmap))
        whole, begun = marks
        following = i + 1
        while True:
            if whole:
                found.append((start, stretch, text[end : spans[following][0]] if following < len(spans) else text[end:] + "\n"))
            if not begun or following == len(spans):
                break
            end = spans[following][1]
            following += 1
            stretch = text[start:end]
            whole, begun = _is_marked(_WHOLE + stretch, bitmap), _is_marked(_BEGUN + stretch, bitmap)
    return found


def possible_places(text: Column, bitmap: Broadcast) -> Column:
    """``places_in`` for a column of texts in ASCII lower case, as ``pos``, ``key`` and ``gap``; no places for null."""

    @F.arrow_udf("array<struct<pos:int,key:string,gap:string>>")
    def places(texts: pa.Array) -> pa.Array:
        words: dict[str, tuple[bool, bool]] = {}
        ends, found = [0], []
        for t in texts.to_pylist():
            if t:
                found += places_in(t, bitmap.value, words)
            ends.append(len(found))
        types = (pa.int32(), pa.string(), pa.string())
        columns = [pa.array([place[i] for place in found], kind) for i, kind in enumerate(types)]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, names=["pos", "key", "gap"]))

    return places(text)


@F.arrow_udf(StringType())
def put_over(texts: pa.Array, starts: pa.Array, sizes: pa.Array, placeholders: pa.Array) -> pa.Array:
    """Each text with the placeholder over its spans, which are given by their first characters and sizes."""
    out = []
    for text, first, length, placeholder in zip(*(c.to_pylist() for c in (texts, starts, sizes, placeholders)), strict=True):
        if text is not None and first:
            parts, at = [], 0
            for start, size in zip(first, length, strict=True):
                parts += [text[at:start], placeholder]
                at = start + size
            text = "".join([*parts, text[at:]])
        out.append(text)
    return pa.array(out, pa.string())


def _pickle_by_value() -> None:
    """Ship this module's code with each job, so Python workers need not import the package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
