"""Hashing of identifier columns.

Values are hashed through their Spark string form, so integers hash as their
decimal digits and dates as ``yyyy-MM-dd``. Equal inputs give equal digests,
which keeps joins on hashed keys working. Without a salt, short identifier
spaces (CPF numbers, phone numbers) can be recovered by brute force; pass a salt
when that matters. Doubles hash through Spark's own rendering (``1.0E7``), so
hash them only where both sides of a join are Spark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUPPORTED_BITS = (224, 256, 384, 512)


def sha_hex(
    col: Column | str,
    salt: str | None = None,
    length: int | None = None,
    bits: int = 256,
) -> Column:
    """Lower-case hex SHA-2 digest of ``salt || str(col)``; null stays null.

    ``length`` keeps only the first characters of the digest, the storage-saving
    setting; collisions then become possible and can be measured.
    """
    if bits not in SUPPORTED_BITS:
        raise ValueError(f"bits must be one of {SUPPORTED_BITS}, got {bits}")
    if length is not None and length <= 0:
        raise ValueError("length must be positive")
    c = F.col(col) if isinstance(col, str) else col
    value = c.cast("string")
    if salt:
        value = F.concat(F.lit(salt), value)
    digest = F.sha2(value, bits)
    if length is not None:
        digest = F.substring(digest, 1, length)
    return digest
