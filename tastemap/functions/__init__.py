"""Column expressions shared by the sources and operators.

All of them are built-in Spark SQL expressions, so no data passes through
Python.
"""

from tastemap.functions.text import (
    as_finite_double,
    as_int64,
    field,
    is_finite_double,
    split_trimmed,
    strip_ws,
)
from tastemap.functions.keys import sample_key, weight_of, rounded

__all__ = [
    "as_finite_double", "as_int64", "field", "is_finite_double", "split_trimmed",
    "strip_ws", "sample_key", "weight_of", "rounded",
]
