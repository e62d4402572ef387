"""Column expressions for URLs and HTTP header blocks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters used only for referral tracking.
TRACKING_PARAMETER_PATTERN = r"(?i)^(?:utm_\w*|fbclid|gclid|msclkid)(?:=|$)"

# Headers refreshed by a 304 response (RFC 9110, 15.4.5). All others describe the cached content or a single exchange.
REFRESHED_FIELDS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def canonical_url(uri: Column) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    Lowercases the scheme and host, sorts query parameters, and strips angle brackets, user info, default ports,
    fragments and tracking parameters. URLs that differ in path case, `www.` prefix or scheme remain distinct.
    """
    pattern = r"^[\s<]*+([A-Za-z][A-Za-z0-9+.-]*+://)(?:[^/?#@]*+@)?([^/?#>\s]++)([^?#>]*+)\??([^#>]*+)"
    scheme, host, path, query = (
        F.rtrim(F.regexp_extract(uri, pattern, group)) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), r"^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    sorted_query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?"
    )
    return F.concat(
        F.nullif(origin, F.lit("")), F.regexp_replace(path, "^$", "/"), sorted_query
    )


def _unfold_headers(headers: Column) -> Column:
    return F.regexp_replace(headers, r"\r?\n[ \t]+", " ")


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header matching `name` (case-insensitive), or null if it is missing or blank."""
    return F.nullif(
        F.trim(
            F.regexp_extract(
                _unfold_headers(headers), rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1
            )
        ),
        F.lit(""),
    )


def merge_headers(cached_headers: Column, new_headers: Column) -> Column:
    """Update `cached_headers`, replacing each of the `REFRESHED_FIELDS` in `new_headers` with all of its new lines."""
    updates = F.regexp_extract_all(
        _unfold_headers(F.coalesce(new_headers, F.lit(""))),
        F.lit(rf"(?im)^(?:{'|'.join(REFRESHED_FIELDS)}):[^\r\n]*"),
        0,
    )
    cached_lines = F.regexp_extract_all(
        _unfold_headers(F.coalesce(cached_headers, F.lit(""))), F.lit(r"[^\r\n]+"), 0
    )
    new_headers_lower = F.lower(F.concat_ws("", F.lit("\n"), new_headers))

    def is_replaced(line: Column) -> Column:
        name = F.lower(F.substring_index(line, ":", 1))
        return name.isin(*REFRESHED_FIELDS) & new_headers_lower.contains(
            F.concat(F.lit("\n"), name, F.lit(":"))
        )

    return F.array_join(
        F.concat(F.filter(cached_lines, lambda line: ~is_replaced(line)), updates),
        "\r\n",
    )
