"""Size checks that decide whether a join side is broadcast.

A side is broadcast only when its estimated size is within a limit. The
estimate sums the bytes of one text column plus a fixed overhead per row, an
upper bound for the narrow tables it is used on. It is measured each time it is
asked for, since files may have changed under an equal plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes assumed per row besides the text column: row header and numbers.
ROW_OVERHEAD_BYTES = 64


def estimated_bytes(df: DataFrame, text_column: str) -> int:
    """An upper estimate of ``df``'s size once collected for a broadcast."""
    total = df.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + ROW_OVERHEAD_BYTES)).first()[0]
    return int(total or 0)
