"""Domain extraction from URLs.

There are three extraction rules, and persisted results depend on which one produced them:

==========================  ================  ================  ================
url                         log_domain        mart_domain       feature_domain
==========================  ================  ================  ================
http://www.a.test/x         a.test            a.test            a.test
http%3A%2F%2Fa.test         a.test            the url           null
https://WWW.A.test:8080/    WWW.A.test        WWW.A.test        a.test
HTTP://a.test               null              a.test            a.test
http://www2.a.test          www2.a.test       www2.a.test       .a.test
http://a_b.test/a b         a_b.test          a_b.test          null
http://a.test:port/         null              the url           null
app://basket                null              the url           basket
==========================  ================  ================  ================
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"

# The URL authority, between 'scheme://' and the path. Captures the host without a leading 'www.'.
_USER = r"(?:[^/?#@]*+@)*+"
_HOST = r"(?:www\.(?!\[))?+(\[[^\]/?#]*+\]|[^:/?#]*+)"
_PORT = r"(?::[0-9]*+)?"
_AUTHORITY = rf"{_USER}{_HOST}{_PORT}(?:[/?#]|\z)"


def has_bad_escape(url: Column) -> Column:
    """Return true if any '%' is not followed by two hex digits."""
    return url.rlike(_BAD_ESCAPE)


def percent_decode(url: Column) -> Column:
    """URL-decode once as UTF-8, treating '+' as a space; null if the URL has a malformed escape."""
    is_encoded = url.contains("%") | url.contains("+")
    return F.when(~is_encoded, url).when(~has_bad_escape(url), F.try_url_decode(url))


def is_http_url(url: Column) -> Column:
    """Return true if the URL starts with 'http://' or 'https://' (case-sensitive)."""
    return url.startswith("http://") | url.startswith("https://")


def log_domain(url: Column) -> Column:
    """Extract the domain from a raw log URL; null if it cannot be parsed as an HTTP(S) URL."""
    return _extract_host(percent_decode(url), schemes="https?")


def mart_domain(url: Column) -> Column:
    """Extract the domain used as the category lookup's join key; unparsable URLs are kept as is."""
    return F.coalesce(_extract_host(url, schemes="(?i:https?|ftp|file)"), url)


def feature_domain(url: Column, leading_www_only: bool = False) -> Column:
    """Extract the lower-cased host of a valid URI, for use in domain vectors.

    By default, every occurrence of 'www' is removed along with the next character, for compatibility
    with existing vocabularies. Set `leading_www_only` to strip only a leading 'www.'.
    """
    host = F.when(~url.startswith("//"), F.try_parse_url(url, F.lit("HOST")))
    return F.regexp_replace(
        F.lower(host), r"^www\." if leading_www_only else "www.", ""
    )


def _extract_host(url: Column, schemes: str) -> Column:
    """Extract the host, stripping one leading 'www.'; null if the URL does not match.

    Uses a regex because Spark's URL parser rejects underscores, non-ASCII hosts and spaces in the
    path, all of which occur in real requests.
    """
    return F.get(F.regexp_extract_all(url, F.lit(f"^{schemes}://{_AUTHORITY}"), 1), 0)
