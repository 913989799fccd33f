"""Column expressions for delimited event text.

Event lines come from kiosks and partner feeds as plain ``location,time,status``
text. These expressions give that text the exact meaning the validator needs,
which differs in small ways from Spark's obvious defaults:

* fields are split at every comma and trailing empty fields vanish, but quotes
  carry no meaning (``from_csv`` would honour quotes and null empty fields);
* trimming removes every code point from U+0000 to U+0020 (``trim`` only
  removes the space character);
* a line is blank when it is empty or holds only Unicode whitespace in the Java
  sense: U+2003 and U+3000 count, the no-break space U+00A0 does not.

All of them are built-in expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point from U+0000 to U+0020: the characters removed by trimming.
TRIMMED_CHARACTERS = "".join(chr(code) for code in range(0x21))

# Blank text: empty, or only characters that Java counts as whitespace.
BLANK_PATTERN = r"\A\p{javaWhitespace}*\z"

# A line end: CRLF, a lone CR or a lone LF.
LINE_END_PATTERN = "\r\n|\r|\n"

# The byte-order mark that some files start with.
BYTE_ORDER_MARK = "\ufeff"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(c: Column | str) -> Column:
    """Remove code points U+0000 to U+0020 from both ends of the text."""
    return F.btrim(_col(c), F.lit(TRIMMED_CHARACTERS))


def is_blank(c: Column | str) -> Column:
    """True for empty or whitespace-only text; null for null text."""
    return _col(c).rlike(BLANK_PATTERN)


def split_fields(c: Column | str) -> Column:
    """Split at every comma, dropping trailing empty fields.

    Inner empty fields stay, quotes are data, and nothing is trimmed. A text
    made only of commas gives one empty field, which is still too few fields
    for any caller.
    """
    return F.split(F.rtrim(_col(c), F.lit(",")), ",")


def field(fields: Column, position: int) -> Column:
    """The field at a 1-based position, or null when the line is shorter."""
    return F.get(fields, F.lit(position - 1))


def split_lines(content: Column | str) -> Column:
    """Split whole-file text into its lines.

    A leading byte-order mark is dropped, lines end at LF, CRLF or CR, and a
    final line end starts no extra line. Empty content has no lines.
    """
    text = F.regexp_replace(_col(content), "\\A" + BYTE_ORDER_MARK, "")
    body = F.regexp_replace(text, "(?:" + LINE_END_PATTERN + ")\\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(body, LINE_END_PATTERN)
    )
