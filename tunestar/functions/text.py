"""Text cleanup and strict text-to-number conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and decimal digits, surrounding blanks allowed.
INT_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# A plain decimal number such as 218.93179, -3 or .5.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty or whitespace-only text becomes null; other text is kept untrimmed."""
    c = _col(c)
    return F.when(c.rlike(r"\S"), c)


def truncate_utf8(c, width: int) -> Column:
    """Cut text to its longest prefix of at most ``width`` UTF-8 bytes ending on a character.

    A UTF-8 character takes at most four bytes, so one of the byte prefixes of
    length width .. width-3 is a valid string; the longest valid one wins.
    """
    c = _col(c)
    raw = F.encode(c, "UTF-8")
    prefixes = [
        F.try_validate_utf8(F.substring(raw, 1, width - cut).cast("string")) for cut in range(4)
    ]
    return F.when(F.octet_length(c) <= width, c).otherwise(F.coalesce(*prefixes))


def int_text_ok(c) -> Column:
    """True when the text is an optional sign and digits within the int range."""
    c = _col(c)
    return c.rlike(INT_TEXT) & c.try_cast("int").isNotNull()


def int_text(c, kind: str = "int") -> Column:
    """The integer of strict integer text, else null (``'1.0'``, ``'12a'`` and ``''`` give null)."""
    c = _col(c)
    return F.when(c.rlike(INT_TEXT), c.try_cast(kind))


def decimal_text_ok(c) -> Column:
    """True when the text is a plain decimal number."""
    return _col(c).rlike(DECIMAL_TEXT)


def user_id_of(user_id_text) -> Column:
    """Listener id: the text without surrounding blanks as int; ``''`` gives null."""
    return F.trim(_col(user_id_text)).try_cast("int")
