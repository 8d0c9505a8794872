"""Money as typed by users: validation, exact decimal parsing and display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"

# A number as typed: optional sign, digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace of any kind (not only spaces)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def is_blank(c) -> Column:
    """NULL, empty, or only whitespace."""
    return _col(c).isNull() | (strip_ws(c) == "")


def parse_amount(c) -> Column:
    """The typed amount as ``decimal(18,2)`` rounded half away from zero; NULL when
    it is not a plain decimal number (thousands separators and words are rejected)."""
    s = strip_ws(c)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(MONEY))


def sign_text(amount) -> Column:
    """'-' for a negative amount, else '+' (zero counts as plus)."""
    return F.when(_col(amount) < 0, F.lit("-")).otherwise(F.lit("+"))


def plain_number(amount) -> Column:
    """Magnitude without trailing zeros after the point, and no point when whole."""
    text = F.abs(_col(amount)).cast(MONEY).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def signed_amount(amount) -> dict[str, Column]:
    """Sign (zero counts as plus), magnitude, plus/minus class and display text."""
    a = _col(amount)
    return {
        "sign": sign_text(a),
        "magnitude": F.abs(a).cast(MONEY),
        "css_class": F.when(a < 0, F.lit("minus")).otherwise(F.lit("plus")),
        "amount_text": F.concat(sign_text(a), plain_number(a)),
    }


def surrogate_id(*cols) -> Column:
    """A stable id from the source and position of a record (same on every retry)."""
    parts = [F.coalesce(F.concat(F.lit("="), _col(c).cast("string")), F.lit("null")) for c in cols]
    return F.md5(F.concat_ws("\u0001", *parts))
