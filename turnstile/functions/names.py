"""Normal forms of place names, for matching near-miss spellings.

The normal form removes U+0000 to U+0020 at both ends, then one pair of
enclosing double quotes, converts to Unicode NFC, lower-cases, and collapses
runs of spaces to one. Spark has no Unicode normalization function of its own;
NFC comes from the ICU library that Spark 4 ships for collations, called with
the built-in ``reflect`` function, so names never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from turnstile.functions.text import trim_control

ENCLOSING_QUOTES = r'(?s)\A"(.*)"\z'

# ICU's static composition entry point: compose(text, compat=false) is NFC.
ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of the text; null stays null."""
    text = F.col(c) if isinstance(c, str) else c
    composed = F.call_function("reflect", F.lit(ICU_NORMALIZER), F.lit("compose"), text, F.lit(False))
    return F.when(text.isNotNull(), composed)


def normal_name(c: Column | str) -> Column:
    """The normal form of a place name (see the module docstring)."""
    text = F.col(c) if isinstance(c, str) else c
    unquoted = F.regexp_replace(trim_control(text), ENCLOSING_QUOTES, "$1")
    return F.regexp_replace(F.lower(nfc(unquoted)), " +", " ")
