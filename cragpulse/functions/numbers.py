"""Number parsing and formatting between stored text and doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_RE = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
INTEGER_RE = r"^[+-]?\d+$"


def parse_decimal(text: Column) -> Column:
    """Trimmed decimal text as a double; anything else gives null."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_RE), t.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Trimmed integer text as a long; anything else (``42.5``, ``x``) gives null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_RE), t.try_cast("long"))


def format_number(x: Column) -> Column:
    """Integer text when whole (``42``), else the shortest decimal (``42.3``)."""
    whole = x == F.floor(x)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(
        whole, F.floor(x).cast("long").cast("string")
    ).otherwise(x.cast("string"))
