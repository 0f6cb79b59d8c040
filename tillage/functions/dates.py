"""Dates stored as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with hyphens, four-digit year, two-digit month and day.
ISO_DATE_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(text: Column | str) -> Column:
    """Text read as a date when it is a valid calendar date written ``YYYY-MM-DD``.

    Spark's own cast also accepts ``2021``, ``2021-3-5`` or a trailing time,
    so the layout is checked first; an impossible date such as
    ``2023-02-30`` fails the cast and gives null.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_DATE_TEXT), t.try_cast("date"))
