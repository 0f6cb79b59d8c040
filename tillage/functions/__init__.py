"""Column expressions. All are built-in Spark functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from tillage.functions.buckets import bucketize
from tillage.functions.dates import iso_date
from tillage.functions.flags import after_flag, is_member, mismatch_flag, threshold_label
from tillage.functions.geo import haversine_km
from tillage.functions.numbers import (
    default_then_parse,
    lenient_double,
    lenient_int,
    round_half_away,
)
from tillage.functions.ratios import guarded_ratio
from tillage.functions.text import clean_text

__all__ = [
    "after_flag",
    "bucketize",
    "clean_text",
    "default_then_parse",
    "guarded_ratio",
    "haversine_km",
    "is_member",
    "iso_date",
    "lenient_double",
    "lenient_int",
    "mismatch_flag",
    "round_half_away",
    "threshold_label",
]
