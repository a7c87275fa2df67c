"""Text normalisation used by reports that group on free-text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label(c: Column | str, missing: str = "unknown") -> Column:
    """Group label of a free-text value: trimmed and lower-cased, ``missing`` when null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.lower(F.trim(col)), F.lit(missing))
