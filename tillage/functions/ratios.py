"""Ratios with a guarded divisor."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def guarded_ratio(num: Column | str, den: Column | str, default: float = 0.0) -> Column:
    """``num / den`` when ``den > 0``, else ``default``.

    A zero, negative or null divisor gives ``default`` even when the
    numerator is null; a null numerator over a positive divisor gives null.
    """
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.when(d > 0, n / d).otherwise(F.lit(float(default)))
