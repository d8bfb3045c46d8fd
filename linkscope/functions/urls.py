"""URL cleaning and host extraction as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkscope.functions.values import let
from linkscope.profile import DEFAULT_PROFILE, SiteProfile

BAD_URL = "BAD URL"

# Leading protocol typos that are rewritten to http:// (checked on the untrimmed URL).
BROKEN_HTTP_PREFIX = r"^(hhttp|tp|p)://"

# Schemes a strict URL parser accepts, with an optional 'url:' in front.
_KNOWN_SCHEME = r"(?i)^(url:)?(https?|ftp|file|mailto|jar):"
# Hierarchical schemes whose authority follows '//'.
_AUTHORITY = r"(?i)^(?:url:)?(?:https?|ftp|file)://([^/?#]*)"
# Host head ('[...]' or text without ':') and an optional numeric port.
_HOST_PORT = r"^(\[[^\]]*\]|[^:]*)(:[0-9]*)?\z"
# Characters U+0000 to U+0020 at either end.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Plain http(s) URL whose authority is a simple host and optional port: the common case.
_PLAIN_HOST = r"^(?i:https?)://([A-Za-z0-9._-]+)(?::[0-9]*)?(?:[/?#]|\z)"
# Optional scheme, then '//' and the network location.
_NETLOC = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)"


def usable_protocol(url: Column) -> Column:
    """False for mailto:, javascript and the broken '<A HREF=' value (case-sensitive, untrimmed)."""
    return ~url.startswith("mailto:") & ~url.startswith("javascript") & (url != F.lit("<A HREF="))


def repair_protocol(url: Column) -> Column:
    """Rewrite a leading 'hhttp://', 'tp://' or 'p://' to 'http://'."""
    return F.regexp_replace(url, BROKEN_HTTP_PREFIX, "http://")


def trim_spaces(url: Column) -> Column:
    """Remove U+0020 spaces, and only those, from both ends."""
    return F.btrim(url, F.lit(" "))


def url_host(url: Column) -> Column:
    """Lower-cased host, '' when the URL has no authority, or 'BAD URL' when a strict parser rejects it.

    Plain 'http(s)://host[:port]/...' URLs take a one-regex path; every
    other URL goes through the full rules, which give the same host for
    plain URLs. The full rules stand in a function of their own: written out
    between the other columns, they make the generated code of a stage so long
    that the JVM no longer compiles it.
    """
    plain = F.regexp_extract(url, _PLAIN_HOST, 1)
    return F.when(plain != "", F.lower(plain)).otherwise(let(url, _strict_host))


def _strict_host(url: Column) -> Column:
    stripped = F.regexp_replace(url, _EDGE_CONTROL, "")
    authority = F.regexp_extract(stripped, _AUTHORITY, 1)
    after_user = F.regexp_replace(authority, r"^[^@]*@", "")
    head = F.regexp_extract(after_user, _HOST_PORT, 1)
    return (
        F.when(url.isNull() | ~stripped.rlike(_KNOWN_SCHEME), F.lit(BAD_URL))
        .when(after_user.contains("@"), F.lit(""))
        .when(~after_user.rlike(_HOST_PORT), F.lit(BAD_URL))
        .otherwise(F.lower(head))
    )


def is_self_host(host: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    return host.contains(profile.self_token)


def is_bad_host(host: Column) -> Column:
    return host == F.lit(BAD_URL)


def netloc(url: Column) -> Column:
    """Network location after an optional scheme and '//', port and user info kept; '' when absent."""
    return F.regexp_extract(url, _NETLOC, 1)


def is_stop_domain(url: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    return F.lower(netloc(url)).isin(*profile.stop_domains)


def url_key(url: Column) -> Column:
    """URL with scheme and host lower-cased, the rest unchanged: 'HTTP://WWW.X/a' and 'http://www.x/a' match."""
    head = F.regexp_extract(url, r"^([^/]*//[^/]*)", 1)
    return F.concat(F.lower(head), F.substr(url, F.length(head) + 1))
