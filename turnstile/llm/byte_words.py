"""Fast splitting of UTF-8 texts into lower-case words, for code inside Python tasks."""

from __future__ import annotations

import string


def word_table(characters: str) -> bytes:
    """A table for ``bytes.translate`` that leaves words between blanks.

    ASCII ``characters`` and all other scripts belong to words, A-Z in lower
    case; every other ASCII character becomes a blank.
    """
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for character in characters.encode("ascii"):
        table[character] = ord(chr(character).lower())
    return bytes(table)


LETTERS = word_table(string.ascii_letters)
LETTERS_AND_DIGITS = word_table(string.ascii_letters + string.digits)


def split_bytes(text: bytes | None, table: bytes) -> list[bytes]:
    """The words of a text; null has none."""
    return text.translate(table).split() if text else []
