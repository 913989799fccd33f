"""Column expressions shared by the text operators.

All of them run inside the JVM. Texts are split into words on the separators
an operator names; hashes of word windows are built from hashes of the single
words, so a window costs a few steps whatever its length.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
# Every ASCII character but letters and digits; other scripts are word characters.
ASCII_NON_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), lambda bound: body(bound)), 1)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separators: str) -> Column:
    """The non-empty pieces of ``text`` between ``separators``; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def window_hashes(words: Column, length: int) -> Column:
    """A 64-bit hash for each window of ``length`` consecutive words.

    Element ``i`` belongs to the window that starts at word ``i`` (from 0).
    Fewer words than ``length`` give an empty array. Windows double in length
    until the binary digits of ``length`` are used up.
    """

    def beside(left: Column, right: Column, offset: int) -> Column:
        return F.zip_with(left, _from(right, offset), lambda a, b: F.xxhash64(a, b))

    def extend(power: Column, size: int, done: Column | None, covered: int) -> Column:
        if length & size:
            done = power if done is None else beside(done, power, covered)
            covered += size
        if covered == length:
            return done
        if done is None:
            return let(beside(power, power, size), lambda p: extend(p, 2 * size, None, 0))
        return let(
            F.struct(beside(power, power, size).alias("power"), done.alias("done")),
            lambda s: extend(s["power"], 2 * size, s["done"], covered),
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    windows = F.greatest(F.size(words) - (length - 1), F.lit(0))
    return F.slice(let(hashes, lambda h: extend(h, 1, None, 0)), F.lit(1), windows)


def _from(values: Column, offset: int) -> Column:
    """``values`` without its first ``offset`` elements."""
    return F.slice(values, F.lit(offset + 1), F.greatest(F.size(values) - offset, F.lit(0)))


def covered_words(starts: Column, length: int | Column) -> Column:
    """How many words lie in windows of ``length`` words with these ascending starts."""
    last = F.lit(length) if isinstance(length, int) else length
    steps = F.zip_with(starts, _from(starts, 1), lambda here, after: F.least(last, after - here))
    return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)
