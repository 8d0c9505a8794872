"""URL and page-text helpers as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.money import strip_ws

HOST_PATTERN = r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/:?#]*)"
FOOTER_PREFIX = "This page was last edited on"
FOOTER_FORMAT = "d MMMM yyyy, 'at' HH:mm"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(c) -> Column:
    """Lower-cased host of an absolute URL ('' when there is none)."""
    return F.lower(F.regexp_extract(_col(c), HOST_PATTERN, 1))


def host_within(c, domain: str) -> Column:
    """Host equals ``domain`` or is one of its subdomains."""
    h = url_host(c)
    d = domain.lower()
    return (h == d) | h.endswith("." + d)


def link_allowed(c, domain: str, pattern: str) -> Column:
    """Host within ``domain`` and ``pattern`` found anywhere in the URL."""
    return host_within(c, domain) & _col(c).rlike(pattern)


def drop_fragment(c) -> Column:
    """The URL without its '#fragment'."""
    return F.regexp_replace(_col(c), "#.*$", "")


def parse_last_edited(c) -> Column:
    """Footer text such as ' This page was last edited on 5 March 2021, at 07:04'
    as a zone-less timestamp; NULL when it does not parse."""
    text = strip_ws(F.replace(_col(c), F.lit(FOOTER_PREFIX), F.lit("")))
    return F.try_to_timestamp(text, F.lit(FOOTER_FORMAT)).cast("timestamp_ntz")


def iso_date_prefix(c) -> Column:
    """The ``yyyy-MM-dd`` date before 'T', without zone conversion."""
    return F.try_to_date(F.substring_index(_col(c), "T", 1), "yyyy-MM-dd")


def remove_literal(c, text: str) -> Column:
    """Remove every occurrence of ``text`` (a byline suffix, for example)."""
    return F.replace(_col(c), F.lit(text), F.lit(""))


def strip_each(c) -> Column:
    """Strip Unicode whitespace from each array element, keeping empties and order."""
    return F.transform(_col(c), lambda x: strip_ws(x))


def count_literal(c, text: str) -> Column:
    """Non-overlapping occurrences of ``text`` (exact for texts that cannot overlap themselves)."""
    col = _col(c)
    return ((F.length(col) - F.length(F.replace(col, F.lit(text), F.lit("")))) / F.lit(len(text))).cast("bigint")


def query_param(url, name: str) -> Column:
    """A percent-decoded query parameter of a URL, '+' kept; NULL when absent or when the URL is malformed."""
    value = F.try_parse_url(_col(url), F.lit("QUERY"), F.lit(name))
    return F.try_url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))


def percent_encode(c, space: str = "%20") -> Column:
    """UTF-8 bytes other than ASCII letters, digits and ``-._~`` as ``%XX``; form bodies write a space as '+'."""
    out = F.url_encode(_col(c))
    for old, new in (("+", space), ("*", "%2A"), ("%7E", "~")):
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def build_request(template: str, params: dict[str, Column], space: str = "%20") -> Column:
    """A URL or form body from a template with ``{name}`` slots filled by encoded values."""
    out = F.lit(template)
    for k, v in params.items():
        out = F.replace(out, F.lit("{" + k + "}"), percent_encode(v, space))
    return out


def filter_join(arr, drop: str, sep: str = ",") -> Column:
    """Remove one value (case ignored) from an array and join the rest."""
    return F.array_join(F.filter(_col(arr), lambda x: F.lower(x) != drop.lower()), sep)


def json_fields(text, paths: dict[str, str]) -> dict[str, Column]:
    """Read keys, array elements and nested keys of embedded JSON text as strings;
    broken or missing JSON gives NULL for every field."""
    doc = F.try_parse_json(_col(text))
    return {name: F.try_variant_get(doc, p, "string") for name, p in paths.items()}
