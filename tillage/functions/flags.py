"""0/1 and boolean flags."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def after_flag(actual: Column | str, due: Column | str) -> Column:
    """1 when ``actual`` is strictly after ``due``, else 0; null if either is null."""
    return (_col(actual) > _col(due)).cast("int")


def mismatch_flag(a: Column | str, b: Column | str) -> Column:
    """0 when ``a`` equals ``b``, else 1; a null on either side gives 1."""
    return F.when(_col(a) == _col(b), F.lit(0)).otherwise(F.lit(1))


def threshold_label(c: Column | str, threshold: float = 0.5) -> Column:
    """1 when the value is strictly above ``threshold``, else 0."""
    return (_col(c) > F.lit(threshold)).cast("int")


def is_member(c: Column | str, values: Iterable[str]) -> Column:
    """True exactly when the value equals one of ``values``; null gives false."""
    return F.coalesce(_col(c).isin(list(values)), F.lit(False))
