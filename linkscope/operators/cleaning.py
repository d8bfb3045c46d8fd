"""Cleaning, enrichment and validation of link rows.

``clean_urls`` drops rows with unusable protocols and repairs and trims the
rest; ``enrich_links`` adds host, flags, the parsed capture time and
identities. Both are row-wise: no shuffle, every filter reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.functions.ids import link_id
from linkscope.functions.times import is_valid_half, parse_page_dt
from linkscope.functions.urls import (
    is_bad_host,
    is_self_host,
    is_stop_domain,
    netloc,
    repair_protocol,
    trim_spaces,
    url_host,
    usable_protocol,
)
from linkscope.profile import DEFAULT_PROFILE, SiteProfile
from linkscope.sources.links import LINK_COLUMNS, ROW_KEY

ENRICHED_COLUMNS = LINK_COLUMNS + ("host", "is_self_link", "bad_url", "link_id", "link_instance_id")


def clean_urls(links: DataFrame) -> DataFrame:
    """Drop NULL and unusable-protocol URLs, repair broken http prefixes, trim spaces.

    The protocol test and the repair look at the untrimmed URL, so
    ' mailto:x' stays and ' tp://x' is not repaired. A NULL headline becomes
    ''. Other columns pass through unchanged.
    """
    url = F.col("url")
    return links.filter(url.isNotNull() & usable_protocol(url)).withColumns(
        {"url": trim_spaces(repair_protocol(url)), "hed": F.coalesce(F.col("hed"), F.lit(""))}
    )


def _instance_id(links: DataFrame) -> DataFrame:
    if ROW_KEY in links.columns:
        return links.withColumn("link_instance_id", F.col(ROW_KEY)).drop(ROW_KEY)
    # Without a stored row position, number identical rows within their group;
    # rows equal in every column are interchangeable, so this is deterministic.
    cols = list(LINK_COLUMNS)
    w = Window.partitionBy(*cols).orderBy(*cols)
    return links.withColumn(
        "link_instance_id",
        F.concat_ws(
            ":",
            F.lower(F.hex(F.xxhash64(*cols))),
            F.row_number().over(w).cast("string"),
        ),
    )


def enrich_links(
    cleaned: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Add host, self-link and bad-URL flags, the parsed capture time, link and row identities.

    ``keep`` names further columns to carry along.
    """
    host = url_host(F.col("url"))
    out = cleaned.withColumn("host", host).withColumns(
        {
            "page_dt": parse_page_dt(F.col("page_dt")),
            "is_self_link": is_self_host(F.col("host"), profile),
            "bad_url": is_bad_host(F.col("host")),
            "link_id": link_id(F.col("hed"), F.col("url")),
        }
    )
    out = _instance_id(out)
    return out.select(*ENRICHED_COLUMNS, *keep)


def link_hosts(cleaned: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Host and flags of every distinct cleaned URL."""
    urls = cleaned.select("url").distinct()
    return urls.withColumn("host", url_host(F.col("url"))).withColumns(
        {"is_self_link": is_self_host(F.col("host"), profile), "bad_url": is_bad_host(F.col("host"))}
    )


def stop_domain_links(links: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every distinct raw href with its network location and whether that is a stop domain."""
    urls = links.select("url").where(F.col("url").isNotNull()).distinct()
    return urls.select("url", netloc(F.col("url")).alias("netloc"), is_stop_domain(F.col("url"), profile).alias("is_stop"))


def validation_reason(links: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check (no_url, bad_time, bad_half), NULL when the row passes."""
    url, half = F.col("url"), F.col("half")
    reason = (
        F.when(url.isNull() | (url == ""), F.lit("no_url"))
        .when(parse_page_dt(F.col("page_dt")).isNull(), F.lit("bad_time"))
        .when(half.isNull() | ~is_valid_half(half), F.lit("bad_half"))
    )
    return links.withColumn("reason", reason)


def typed_links(valid: DataFrame) -> DataFrame:
    """Valid rows with parsed capture time and its day, for the typed link store."""
    page_dt = parse_page_dt(F.col("page_dt"))
    return valid.select(
        page_dt.alias("page_dt"),
        F.to_date(page_dt).alias("day"),
        "url", "hed", "is_top", "is_splash", "half",
    )


# Reference SQL (DuckDB) over a view ``links``: the cleaned rows.
CLEANED_LINKS_SQL = r"""
SELECT page_dt,
       trim(regexp_replace(url, '^(hhttp|tp|p)://', 'http://'), ' ') AS url,
       coalesce(hed, '') AS hed, is_top, is_splash, half
FROM links
WHERE url IS NOT NULL
  AND NOT starts_with(url, 'mailto:')
  AND NOT starts_with(url, 'javascript')
  AND url <> '<A HREF='
"""

# Reference SQL: host of a URL column ``u``, mirroring url_host.
_HOST_SQL = r"""
CASE WHEN {u} IS NULL
       OR NOT regexp_matches(regexp_replace({u}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                             '(?i)^(url:)?(https?|ftp|file|mailto|jar):') THEN 'BAD URL'
     WHEN strpos(regexp_replace(regexp_extract(regexp_replace({u}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                    '(?i)^(?:url:)?(?:https?|ftp|file)://([^/?#]*)', 1), '^[^@]*@', ''), '@') > 0 THEN ''
     WHEN NOT regexp_matches(regexp_replace(regexp_extract(regexp_replace({u}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                    '(?i)^(?:url:)?(?:https?|ftp|file)://([^/?#]*)', 1), '^[^@]*@', ''),
                    '^(\[[^\]]*\]|[^:]*)(:[0-9]*)?$') THEN 'BAD URL'
     ELSE lower(regexp_extract(regexp_replace(regexp_extract(regexp_replace({u}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                    '(?i)^(?:url:)?(?:https?|ftp|file)://([^/?#]*)', 1), '^[^@]*@', ''),
                    '^(\[[^\]]*\]|[^:]*)(:[0-9]*)?$', 1))
END"""

# Reference SQL: parsed capture time of a text column ``t``.
_PAGE_DT_SQL = r"""
CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
     THEN try_strptime(replace({t}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END"""


def host_sql(column: str) -> str:
    return _HOST_SQL.format(u=column)


def page_dt_sql(column: str) -> str:
    return _PAGE_DT_SQL.format(t=column)


# Reference SQL: enriched rows without the two free-valued identities.
ENRICHED_LINKS_SQL = f"""
SELECT {page_dt_sql('page_dt')} AS page_dt, url, hed, is_top, is_splash, half,
       host, strpos(host, 'frontpage') > 0 AS is_self_link, host = 'BAD URL' AS bad_url
FROM (SELECT *, {host_sql('url')} AS host FROM ({CLEANED_LINKS_SQL}))
"""

LINK_HOSTS_SQL = f"""
SELECT url, host, strpos(host, 'frontpage') > 0 AS is_self_link, host = 'BAD URL' AS bad_url
FROM (SELECT url, {host_sql('url')} AS host FROM (SELECT DISTINCT url FROM ({CLEANED_LINKS_SQL})))
"""

STOP_DOMAIN_LINKS_SQL = r"""
SELECT url, nl AS netloc,
       lower(nl) IN ('ads.adgarden.example', 'a.tribalfx.example', 'www.medtop.example',
                     'www.frontpagearchives.example') AS is_stop
FROM (SELECT url, regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//([^/?#]*)', 1) AS nl
      FROM (SELECT DISTINCT url FROM links WHERE url IS NOT NULL))
"""

QUARANTINED_LINKS_SQL = f"""
SELECT page_dt, url, hed, is_top, is_splash, half, reason FROM (
  SELECT *, CASE WHEN url IS NULL OR url = '' THEN 'no_url'
                 WHEN ({page_dt_sql('page_dt')}) IS NULL THEN 'bad_time'
                 WHEN half IS NULL OR NOT regexp_matches(half, '^H[12]Y[0-9]{{4}}$') THEN 'bad_half'
            END AS reason
  FROM links) WHERE reason IS NOT NULL
"""

TYPED_LINKS_SQL = f"""
SELECT {page_dt_sql('page_dt')} AS page_dt, CAST({page_dt_sql('page_dt')} AS DATE) AS day,
       url, hed, is_top, is_splash, half
FROM links
WHERE url IS NOT NULL AND url <> '' AND ({page_dt_sql('page_dt')}) IS NOT NULL
  AND half IS NOT NULL AND regexp_matches(half, '^H[12]Y[0-9]{{4}}$')
"""
