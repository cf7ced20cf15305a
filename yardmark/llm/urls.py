"""Column expressions for URL hosts and sort keys that tolerate malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skips the scheme and userinfo, then captures host, port, path and query.
_URL = r"^(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(:[0-9]+)?([^?#]*)\??([^#]*)"


def extract_host(url: Column) -> Column:
    """Extract the lowercase host without ``www.`` or a trailing dot, or an empty string if there is no host."""
    return F.regexp_replace(_extract_url_part(url, 1), r"^www[0-9]*\.|\.$", "")


def url_key(url: Column) -> Column:
    """Build the SURT sort key used by web archives: ``https://www.A.org/x?b&a#c`` becomes ``org,a)/x?a&b``."""
    reversed_host = F.array_join(F.reverse(F.split(extract_host(url), r"\.")), ",")
    port = F.regexp_replace(_extract_url_part(url, 2), "^:(80|443)$", "")
    path = F.regexp_replace(_extract_url_part(url, 3), "^/|/$", "")
    query = F.array_join(
        F.sort_array(F.array_remove(F.split(_extract_url_part(url, 4), "&"), "")), "&"
    )
    return F.concat_ws(
        "?",
        F.concat(reversed_host, port, F.lit(")/"), path),
        F.nullif(query, F.lit("")),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.lower(F.trim(F.coalesce(url, F.lit("")))), _URL, group)
