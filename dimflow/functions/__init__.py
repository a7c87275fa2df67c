"""Column expressions shared by the operators.  All are built-in Spark functions, so they stay
inside whole-stage code generation."""

from dimflow.functions.keys import row_hash, surrogate_key
from dimflow.functions.text import label
from dimflow.functions.time import floor_ts, month_start, open_end, ts_lit

__all__ = [
    "floor_ts",
    "open_end",
    "label",
    "month_start",
    "row_hash",
    "surrogate_key",
    "ts_lit",
]
