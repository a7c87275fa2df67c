"""Hash keys.

Both hashes render values with Spark's own ``CAST(... AS STRING)``: keys as plain integers,
``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss`` plus a fraction without trailing zeros, decimals
with their declared scale.  ``concat_ws`` skips nulls, so a null part leaves no separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Separator between the hashed parts of a surrogate key.
KEY_SEPARATOR = "||"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: Column | str) -> Column:
    """Version surrogate key: lower-case hex MD5 of the parts as text joined by ``||``.

    For a dimension the parts are the business key and the version's ``updated_timestamp``
    (not its validity start, which differs on a first load)."""
    return F.md5(F.concat_ws(KEY_SEPARATOR, *[_as_col(p).cast("string") for p in parts]))


def row_hash(*columns: Column | str) -> Column:
    """Content hash of a row, used to compare rows across systems (same rendering rules)."""
    return surrogate_key(*columns)
