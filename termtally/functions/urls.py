"""URL functions as native column expressions.

They avoid ``parse_url``, which fails on spaces, and ``url_decode`` alone, which turns
'+' into a space and rejects a stray '%'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme://authority at the start of an absolute URL.
ORIGIN_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*"
# The path: after the authority, before the first '?' or '#'.
PATH_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)?([^?#]*)"
# A '%' that does not start a two-digit hex escape.
STRAY_PERCENT_PATTERN = r"%(?![0-9A-Fa-f]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_origin(url: Column | str) -> Column:
    """Scheme, host and port of an absolute URL, such as 'https://host:8080'."""
    return F.regexp_extract(_col(url), ORIGIN_PATTERN, 0)


def url_path(url: Column | str) -> Column:
    """The path part of a URL, still percent-encoded."""
    return F.regexp_extract(_col(url), PATH_PATTERN, 1)


def strip_fragment(url: Column | str) -> Column:
    """The URL without its '#fragment'; the identity of a page."""
    return F.substring_index(_col(url), "#", 1)


def url_kind(url: Column | str) -> Column:
    """'listing' for paths under /list/, 'posting' under /job/, else 'other'."""
    path = url_path(url)
    return (
        F.when(path.startswith("/list/"), F.lit("listing"))
        .when(path.startswith("/job/"), F.lit("posting"))
        .otherwise(F.lit("other"))
    )


def percent_decode_path(path: Column) -> Column:
    """Percent-decode a path as UTF-8, keeping '+' and stray '%' as they are."""
    kept = F.regexp_replace(F.replace(path, F.lit("+"), F.lit("%2B")), STRAY_PERCENT_PATTERN, "%25")
    return F.coalesce(F.try_url_decode(kept), path)


def category_from_url(url: Column | str) -> Column:
    """The job category a listing URL names: the last segment of its decoded path.

    Query and fragment are ignored, a last segment's ';params' is dropped, and empty
    and '.' segments are skipped, so a trailing slash changes nothing.  A root or
    empty path gives null.  Case is kept.
    """
    segments = F.split(percent_decode_path(url_path(url)), "/", -1)
    last_index = F.size(segments)
    without_params = F.transform(
        segments,
        lambda s, i: F.when(i == last_index - 1, F.substring_index(s, ";", 1)).otherwise(s),
    )
    kept = F.filter(without_params, lambda s: (s != "") & (s != "."))
    return F.when(F.size(kept) > 0, F.element_at(kept, -1))
