"""Codes, names and numeric dates from the HR and payroll extracts.

Legacy extracts store codes as blank-padded text. Two codes are equal when
they match ignoring letter case and trailing blanks; leading blanks count.
All helpers keep the value as stored for output and only build comparison keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_key(c) -> Column:
    """Comparison key of a code: trailing blanks removed, upper case."""
    return F.upper(F.rtrim(_col(c)))


def code_eq(a, b) -> Column:
    """``a = b`` under the code rules (NULL on either side is not equal)."""
    return code_key(a) == code_key(b)


def code_in(c, values: Iterable[str]) -> Column:
    """``c IN (...)`` under the code rules."""
    keys = sorted({v.rstrip(" ").upper() for v in values})
    return code_key(c).isin(keys)


def code_is(c, value: str) -> Column:
    """``c = value`` under the code rules."""
    return code_key(c) == value.rstrip(" ").upper()


def code_prefix(c, prefix: str) -> Column:
    """Case-insensitive ``LIKE 'prefix%'``."""
    return F.upper(_col(c)).startswith(prefix.upper())


def trimmed_in(c, values: Iterable[str]) -> Column:
    """Both-side trimmed id on a list (allow and admin lists)."""
    return F.trim(_col(c)).isin(sorted({v.strip() for v in values}))


def right_chars(c, n: int) -> Column:
    """The last ``n`` characters, trailing blanks included."""
    return F.right(_col(c), F.lit(n))


def left_chars(c, n: int) -> Column:
    """The first ``n`` characters (a group code's leading letter)."""
    return F.left(_col(c), F.lit(n))


def composite_code(*cols, sep: str = "-") -> Column:
    """Right-trim each part, read NULL as '', and join with ``sep``."""
    return F.concat_ws(sep, *[F.coalesce(F.rtrim(_col(c)), F.lit("")) for c in cols])


def sentinel_fallback(flag, original, adjusted) -> Column:
    """The original value when the flag is 0, else the adjusted one (also for NULL)."""
    return F.when(_col(flag) == 0, _col(original)).otherwise(_col(adjusted))


def numeric_date(c) -> Column:
    """A ``yyyyMMdd`` number as a date; 0, 99999999 and other non-dates give NULL."""
    return F.try_to_date(_col(c).cast("string"), "yyyyMMdd")


def format_numeric_date(c, year: bool = True) -> Column:
    """A ``yyyyMMdd`` number as ``MM/dd/yyyy`` (or ``MM/dd`` for birthdays)."""
    return F.date_format(numeric_date(c), "MM/dd/yyyy" if year else "MM/dd")


def unpack_fixed_width(c, layout: list[tuple[str, int, int]]) -> list[Column]:
    """Split a packed text field by 1-based (name, start, length); past the end gives ''."""
    col = _col(c)
    return [F.substring(col, start, length).alias(name) for name, start, length in layout]
