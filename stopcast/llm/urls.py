"""URL parsing and canonicalization as Spark expressions that never fail on malformed input."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Tracking parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = (
    r"(?i)^(?:utm_[a-z_]*|gclid|fbclid|msclkid|mc_cid|mc_eid)(?:=|$)"
)
# Credentials and "www." before a host, and a trailing dot and default port after it.
_HOST_STRIP_PATTERN = r"(?s)^(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z"
# Percent-encoded unreserved characters (digits, letters and - . _ ~), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^(?:3[0-9]|[46][1-9a-f]|[57][0-9a]|2d|2e|5f|7e)"


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Return the lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``, or ``""``."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or ``""`` if there is none."""
    return _extract_url_part(url, 2)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(chunk: Column, index: Column) -> Column:
        hex_code = substring(chunk, 1, 2)
        rest = substr(chunk, lit(3))
        return (
            when(index == 0, chunk)
            .when(
                chunk.rlike(_UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(hex_code).cast("string"), rest),
            )
            .when(
                chunk.rlike(r"^\p{XDigit}{2}"), concat(lit("%"), upper(hex_code), rest)
            )
            .otherwise(concat(lit("%"), chunk))
        )

    return array_join(transform(split(text, "%"), normalize_escape), "")


def _resolve_path_segment(folders: Column, step: Column) -> Column:
    parent_path = F.slice(folders, 1, greatest(size(folders) - 1, lit(0)))
    child_path = array_append(folders, step)
    return (
        when(step == "..", parent_path)
        .when(step.isin("", "."), folders)
        .otherwise(child_path)
    )


def canonicalize_url(url: Column) -> Column:
    """Return a URL's canonical form, such as ``example.org/a/b?k=v``, or null if it has no host.

    Removes the scheme, credentials, ``www.``, default port, fragment, tracking parameters and
    repeated or trailing slashes. Decodes unreserved characters, resolves dot segments and sorts the
    remaining query parameters.
    """
    host = regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, "")
    segments = split(_normalize_percent_encoding(extract_path(url)), "/")
    path = array_join(
        aggregate(segments, array().cast("array<string>"), _resolve_path_segment), "/"
    )
    params = split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&")
    params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = regexp_replace(array_join(sort_array(params), "&"), "(?s)^(?=.)", "?")
    return when(host != "", concat(host, lit("/"), path, query))
