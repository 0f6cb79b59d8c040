"""Lenient reading of numbers stored as text.

``try_cast`` alone is too lenient for text from the outside world: Spark's
string-to-double cast also accepts ``NaN``, ``Infinity`` and Java suffixes
such as ``1.5d``. Text is therefore matched first against a plain signed
decimal with an optional exponent and surrounding white space, and only the
matched number is cast. Everything else becomes null; nothing throws, even
with ANSI mode on.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal number with optional exponent, white space around it allowed.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(text: Column | str) -> Column:
    """Text read as a double, or null when it is not a plain decimal number."""
    t = _col(text)
    number = F.regexp_extract(t, DECIMAL_TEXT, 1)
    return F.when(number != "", number.try_cast("double"))


def lenient_int(text: Column | str) -> Column:
    """Text read as a number and truncated toward zero to a 32-bit integer.

    ``'2.7'`` gives 2, ``'-2.7'`` gives -2 and ``'1e3'`` gives 1000. Text that
    is not a number, or a value outside the 32-bit range, gives null.
    """
    return lenient_double(text).try_cast("int")


def default_then_parse(text: Column | str, default, parse) -> Column:
    """A missing value becomes ``default``; present text goes through ``parse``.

    Defaulting comes before parsing, so a missing value and an unreadable one
    stay distinct: the first gives ``default``, the second null.
    """
    t = _col(text)
    return F.when(t.isNull(), F.lit(default)).otherwise(parse(t))


def round_half_away(c: Column | str, scale: int) -> Column:
    """Round half away from zero on the value's shortest decimal form (1.005 gives 1.01)."""
    return F.round(_col(c), scale)
