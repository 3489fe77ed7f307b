"""Realistic stand-ins for identification and phone numbers, restorable with a secret key.

A number is permuted within all numbers of its length by a Feistel network: its two halves take turns in being shifted by a
keyed digest of the other. So equal numbers get equal stand-ins, different ones different stand-ins, and the
same shifts taken back in reverse order restore the original. Without the key, stand-ins tell nothing but which numbers were equal.

Stand-ins of CPFs with right check digits have right check digits, and others wrong ones, so that systems
that validate them behave as they do with the originals. Punctuation stays where it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10
PHONE_DIGITS = 8


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _digest(key: str, purpose: str, number: Column, value: Column) -> Column:
    """A keyed pseudo-random number below 16^12; ``number`` is the round."""
    message = F.concat_ws(":", F.lit(key), F.lit(purpose), number.cast("string"), value.cast("string"))
    return F.conv(F.left(F.sha2(message, 256), F.lit(12)), 16, 10).cast("long")


def permuted(value: Column, digits: int, key: str, purpose: str, back: bool = False) -> Column:
    """``value``, a number of at most ``digits`` digits, mapped one to one onto another; ``back`` undoes it."""
    low = 10 ** (digits // 2)
    high = 10**digits // low
    halves = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))
    sign = -1 if back else 1

    def step(pair: Column, number: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(
            number % 2 == 0,
            F.struct(F.pmod(a + sign * (_digest(key, purpose, number, b) % high), F.lit(high)).alias("a"), b.alias("b")),
        ).otherwise(F.struct(a.alias("a"), F.pmod(b + sign * (_digest(key, purpose, number, a) % low), F.lit(low)).alias("b")))

    rounds = F.sequence(F.lit(ROUNDS - 1), F.lit(0)) if back else F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(rounds, halves, step, lambda pair: pair["a"] * low + pair["b"])


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def check_digits(base: Column) -> Column:
    """The two check digits, as a number, of a CPF's first nine digits."""
    weighed = lambda digits, most: F.aggregate(
        F.sequence(F.lit(1), F.lit(most - 1)),
        F.lit(0),
        lambda total, place: total + (most + 1 - place) * F.substring(digits, place, F.lit(1)).cast("int"),
    )
    second = lambda first: first * 10 + weighed(F.concat(base, first.cast("string")), 11) * 10 % 11 % 10
    return _once(weighed(base, 10) * 10 % 11 % 10, second)


def _padded(number: Column, digits: int) -> Column:
    return F.lpad(number.cast("string"), digits, "0")


def _with_digits(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in order by those of ``digits``."""
    start = F.struct(F.lit(0).alias("used"), F.lit("").alias("out"))
    return F.aggregate(
        F.split(text, ""),
        start,
        lambda done, letter: F.when(
            letter.rlike("^[0-9]$"),
            F.struct((done["used"] + 1).alias("used"), F.concat(done["out"], F.substring(digits, done["used"] + 1, F.lit(1))).alias("out")),
        ).otherwise(F.struct(done["used"].alias("used"), F.concat(done["out"], letter).alias("out"))),
        lambda done: done["out"],
    )


def stand_in_cpf(cpf: Column, key: str, back: bool = False) -> Column:
    """A stand-in of the same form, or with ``back`` its original. Null without exactly 11 digits.

    The last two digits differ from the right ones by a number from 0 to 99. Right ones, at 0, stay right; other
    differences are shifted among themselves, by a digest that both directions know.
    """

    def checked(base: Column, last: Column, other: Column) -> Column:
        off = F.pmod(last - check_digits(base), F.lit(100))
        shift = _digest(key, "cpf check", F.lit(0), base if back else other) % 99
        moved = F.when(off == 0, 0).otherwise(F.pmod(off - 1 + (-1 if back else 1) * shift, F.lit(99)) + 1)
        return F.concat(other, _padded(F.pmod(check_digits(other) + moved, F.lit(100)), 2))

    def written(digits: Column) -> Column:
        base, last = F.left(digits, F.lit(9)), F.right(digits, F.lit(2)).cast("int")
        other = _padded(permuted(base.cast("long"), 9, key, "cpf", back), 9)
        return _once(_once(other, lambda other: checked(base, last, other)), lambda whole: _with_digits(cpf, whole))

    return _once(digits_of(cpf), lambda digits: F.when(F.length(digits) == 11, written(digits)))


def stand_in_phone(phone: Column, key: str, back: bool = False) -> Column:
    """A stand-in with other last 8 digits, or with ``back`` its original. Null with fewer digits."""

    def written(digits: Column) -> Column:
        last = F.right(digits, F.lit(PHONE_DIGITS)).cast("long")
        other = _padded(permuted(last, PHONE_DIGITS, key, "phone", back), PHONE_DIGITS)
        whole = F.concat(F.left(digits, F.length(digits) - PHONE_DIGITS), other)
        return _once(whole, lambda whole: _with_digits(phone, whole))

    return _once(digits_of(phone), lambda digits: F.when(F.length(digits) >= PHONE_DIGITS, written(digits)))
