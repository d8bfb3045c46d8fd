"""Crawl health: snapshot times, content gate, repeated and failed fetches, encodings, sizes.

Bodies are large, so they are reduced to a SHA-256 digest or a byte length
inside the scan stage, and only those travel. Jobs that read pages move each
chosen body once, in ``chosen_bodies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.functions.times import half_label, layout, snapshot_page_dt
from linkscope.profile import DEFAULT_PROFILE, SiteProfile


def usable_fetch() -> Column:
    """HTTP 200 with a non-empty body."""
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull() & (F.octet_length("html") > 0)
    return F.coalesce(ok, F.lit(False))


def body_digest(html: Column) -> Column:
    return F.unhex(F.sha2(html, 256))


def has_content(html: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """Raw bytes contain the logo file name (case-sensitive, no decoding)."""
    return F.coalesce(F.contains(html, F.lit(profile.logo_file.encode("ascii"))), F.lit(False))


def snapshot_times(snaps: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    urls = snaps.select("snapshot_url").distinct()
    ts = snapshot_page_dt(F.col("snapshot_url"))
    return urls.select("snapshot_url", ts.alias("page_dt")).withColumn("layout", layout(F.col("page_dt"), profile))


def filter_has_content(snaps: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return snaps.select("fetch_id", "snapshot_url", has_content(F.col("html"), profile).alias("has_content"))


def fetch_dedup(snaps: DataFrame) -> DataFrame:
    """One row per snapshot URL: fetch counts, distinct good bodies, status and the chosen fetch.

    The chosen fetch is the smallest fetch_id among usable fetches, so it is
    the same on every run.
    """
    ok = usable_fetch()
    return (
        snaps.select("snapshot_url", "fetch_id", ok.alias("ok"), F.when(ok, body_digest(F.col("html"))).alias("digest"))
        .groupBy("snapshot_url")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if("ok").alias("ok_fetches"),
            F.count_distinct("digest").alias("distinct_ok_bodies"),
            F.min(F.when(F.col("ok"), F.col("fetch_id"))).alias("chosen_fetch_id"),
        )
        .withColumn("status", F.when(F.col("ok_fetches") > 0, F.lit("ok")).otherwise(F.lit("failed")))
        .select("snapshot_url", "fetches", "ok_fetches", "distinct_ok_bodies", "status", "chosen_fetch_id")
    )


def chosen_fetches(snaps: DataFrame) -> DataFrame:
    """The smallest usable fetch id of every snapshot URL, with the size of its body."""
    fetch = F.struct("fetch_id", F.octet_length("html").alias("body_bytes"))
    best = snaps.where(usable_fetch()).groupBy("snapshot_url").agg(F.min(fetch).alias("fetch"))
    return best.select("snapshot_url", "fetch.fetch_id", "fetch.body_bytes")


def chosen_bodies(snaps: DataFrame, chosen: DataFrame) -> DataFrame:
    """Bodies of the fetches in ``chosen`` (``snapshot_url, fetch_id``), dealt over the cluster by key.

    The shuffle also spreads pages that are stored in few files over all cores,
    which the scan for anchors needs.
    """
    key = ["snapshot_url", "fetch_id"]
    return snaps.where(usable_fetch()).select(*key, "html").join(chosen.select(*key).hint("shuffle_hash"), key, "left_semi")


def index_fetch_summary(index: DataFrame) -> DataFrame:
    return index.groupBy("day").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(usable_fetch()).alias("ok_fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def retry_fetches(snaps: DataFrame) -> DataFrame:
    return (
        snaps.select("snapshot_url", "fetched_at", body_digest(F.col("html")).alias("digest"))
        .groupBy("snapshot_url")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
            (F.count_distinct("digest") > 1).alias("bodies_differ"),
        )
        .where(F.col("fetches") >= 2)
    )


def fetch_failures_by_day(snaps: DataFrame) -> DataFrame:
    per_url = snaps.groupBy("snapshot_url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~usable_fetch()).alias("failed"),
        F.max(usable_fetch()).alias("any_ok"),
    )
    return per_url.groupBy(F.to_date(snapshot_page_dt(F.col("snapshot_url"))).alias("day")).agg(
        F.sum("fetches").alias("fetches"),
        F.sum("failed").alias("failed_fetches"),
        F.count_if(~F.col("any_ok")).alias("failed_urls"),
    )


def body_encoding_check(snaps: DataFrame) -> DataFrame:
    bodies = snaps.where(F.col("html").isNotNull() & (F.octet_length("html") > 0))
    valid = F.is_valid_utf8(F.col("html").cast("string"))
    return bodies.groupBy(F.year(snapshot_page_dt(F.col("snapshot_url"))).alias("year")).agg(
        F.count(F.lit(1)).alias("bodies"),
        F.count_if(valid).alias("utf8_bodies"),
        F.count_if(~valid).alias("other_bodies"),
    )


def page_size_by_half(snaps: DataFrame) -> DataFrame:
    ts = snapshot_page_dt(F.col("snapshot_url"))
    good = snaps.where((F.col("http_status") == 200) & F.col("html").isNotNull()).select(
        half_label(ts).alias("half"), F.octet_length("html").cast("long").alias("size")
    ).where(F.col("half").isNotNull())
    return good.groupBy("half").agg(
        F.count(F.lit(1)).alias("bodies"),
        F.sum("size").alias("total_bytes"),
        F.max("size").alias("max_bytes"),
        F.min("size").alias("min_bytes"),
    ).withColumn("avg_bytes", F.col("total_bytes") / F.col("bodies"))


# Reference SQL (DuckDB) over the views ``snapshots`` and ``index_pages``.
_SNAP_TIME = r"""CASE WHEN regexp_matches(regexp_extract({u}, '([^/]*)$', 1), '^[0-9]{{8}}_[0-9]{{6}}\.htm$')
     THEN try_strptime(regexp_extract({u}, '([^/]*)$', 1), '%Y%m%d_%H%M%S.htm') END"""
_OK = "coalesce(http_status = 200 AND html IS NOT NULL AND octet_length(html) > 0, false)"


def snapshot_time_sql(column: str) -> str:
    return _SNAP_TIME.format(u=column)


SNAPSHOT_TIMES_SQL = f"""
SELECT snapshot_url, ts AS page_dt,
       CASE WHEN ts >= TIMESTAMP '2009-10-06 05:57:42' THEN 'recent' WHEN ts < TIMESTAMP '2009-10-06 05:57:42' THEN 'early' END AS layout
FROM (SELECT snapshot_url, {snapshot_time_sql('snapshot_url')} AS ts FROM (SELECT DISTINCT snapshot_url FROM snapshots))"""

FILTER_HAS_CONTENT_SQL = """
SELECT fetch_id, snapshot_url,
       coalesce(regexp_matches(hex(html), '^(..)*' || hex('logo9.gif')), false) AS has_content
FROM snapshots"""

FETCH_DEDUP_SQL = f"""
SELECT snapshot_url, count(*) AS fetches, count(*) FILTER (WHERE ok) AS ok_fetches,
       count(DISTINCT html) FILTER (WHERE ok) AS distinct_ok_bodies,
       CASE WHEN count(*) FILTER (WHERE ok) > 0 THEN 'ok' ELSE 'failed' END AS status,
       min(fetch_id) FILTER (WHERE ok) AS chosen_fetch_id
FROM (SELECT *, {_OK} AS ok FROM snapshots) GROUP BY snapshot_url"""

INDEX_FETCH_SUMMARY_SQL = f"""
SELECT day, count(*) AS fetches, count(*) FILTER (WHERE {_OK}) AS ok_fetches,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM index_pages GROUP BY day"""

RETRY_FETCHES_SQL = """
SELECT snapshot_url, count(*) AS fetches, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT html) > 1 AS bodies_differ
FROM snapshots GROUP BY snapshot_url HAVING count(*) >= 2"""

FETCH_FAILURES_BY_DAY_SQL = f"""
WITH s AS (SELECT snapshot_url, CAST({snapshot_time_sql('snapshot_url')} AS DATE) AS day, {_OK} AS ok FROM snapshots),
u AS (SELECT day, snapshot_url, bool_or(ok) AS any_ok FROM s GROUP BY day, snapshot_url)
SELECT s.day, count(*) AS fetches, count(*) FILTER (WHERE NOT ok) AS failed_fetches,
       (SELECT count(*) FROM u WHERE u.day IS NOT DISTINCT FROM s.day AND NOT u.any_ok) AS failed_urls
FROM s GROUP BY s.day"""

PAGE_SIZE_BY_HALF_SQL = f"""
WITH s AS (SELECT {snapshot_time_sql('snapshot_url')} AS ts, octet_length(html) AS size FROM snapshots
           WHERE http_status = 200 AND html IS NOT NULL)
SELECT 'H' || CASE WHEN month(ts) <= 6 THEN '1' ELSE '2' END || 'Y' || CAST(year(ts) AS VARCHAR) AS half,
       count(*) AS bodies, sum(size) AS total_bytes, max(size) AS max_bytes, min(size) AS min_bytes,
       sum(size) / count(*) AS avg_bytes
FROM s WHERE ts IS NOT NULL GROUP BY 1"""
