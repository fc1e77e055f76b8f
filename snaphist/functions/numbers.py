"""Lenient parsing of money and of the rate feed's decimal-comma numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaphist.schemas import MONEY, RATE

# Plain money text: digits, optionally a point and up to two digits.
_MONEY_PATTERN = r"^[0-9]+(\.[0-9]{0,2})?\z"
# A number with a comma as the decimal point, as the rate feed writes it.
_COMMA_PATTERN = r"^-?[0-9]+(,[0-9]+)?$"


def strip(text: Column) -> Column:
    """Remove surrounding white space of any kind: blanks, tabs, line breaks and the
    other Unicode white space characters (such as no-break space)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def lenient_money(text: Column) -> Column:
    """Price text to ``decimal(14,2)``; null for null, empty, ``n/a``, ``-`` or any other text.

    ``12345``, ``12345.00`` and `` 12345.00`` give equal values. ``try_cast`` keeps an
    out-of-range number null instead of failing the job under ANSI mode. White space is only
    looked for in text that is no plain number as it stands.
    """
    t, plain = strip(text), F.lit(_MONEY_PATTERN)
    return F.when(F.regexp_like(text, plain), text).when(F.regexp_like(t, plain), t).try_cast(MONEY)


def is_comma_number(text: Column) -> Column:
    """True when the text is a number with an optional decimal comma."""
    return F.coalesce(F.regexp_like(strip(text), F.lit(_COMMA_PATTERN)), F.lit(False))


def comma_decimal(text: Column, dtype=RATE) -> Column:
    """Decimal-comma text to an exact decimal; null if absent or not a number."""
    t = strip(text)
    return F.when(is_comma_number(t), F.translate(t, ",", ".").try_cast(dtype)).otherwise(F.lit(None).cast(dtype))
