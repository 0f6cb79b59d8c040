"""Text cleanup."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(c: Column | str, upper: bool = False) -> Column:
    """Strip leading and trailing U+0020 spaces; optionally upper-case.

    Spark's ``trim`` removes only the space character, so tabs, inner spaces
    and other white space stay. ``upper`` uses full Unicode case mapping
    (``ß`` becomes ``SS``). Null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    out = F.trim(col)
    return F.upper(out) if upper else out
