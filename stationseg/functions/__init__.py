"""Column expressions: ratios, flags, codes and value cleaning.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from stationseg.functions.columns import (
    commute_ratio,
    district_code,
    finite,
    loyalty_ratio,
    nan_to_null,
    positive_share,
    raw_ratio,
    replace_infinite,
    safe_ratio,
    threshold,
    weekend_ratio,
)

__all__ = [
    "commute_ratio",
    "district_code",
    "finite",
    "loyalty_ratio",
    "nan_to_null",
    "positive_share",
    "raw_ratio",
    "replace_infinite",
    "safe_ratio",
    "threshold",
    "weekend_ratio",
]
