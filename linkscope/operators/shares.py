"""Per half-year summaries of enriched link rows: hosts, case, bad and self links, data quality.

Each summary first aggregates to (half, link) or (half, host) grain with
map-side partial aggregation, then rolls up to the half. The hot ad link
becomes one partial row per task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.functions.times import half_label, parse_page_dt
from linkscope.sources.links import LINK_COLUMNS
from linkscope.operators.cleaning import ENRICHED_LINKS_SQL as _E, page_dt_sql as _pdt


def host_share_by_half(enriched: DataFrame) -> DataFrame:
    per_link = enriched.groupBy("half", "host", "url", "hed").agg(F.count(F.lit(1)).alias("n"))
    per_host = per_link.groupBy("half", "host").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("links"))
    return per_host.withColumn(
        "row_share", F.col("rows") / F.sum("rows").over(Window.partitionBy("half"))
    )


def top_hosts_by_half(enriched: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` hosts of each half by distinct links (ties by host), with their rows."""
    # Unusable hosts are ranked last instead of filtered first: a filter on
    # host would be pushed below the projection that computes it and repeat
    # the URL parsing; ranking them last and dropping them after the window
    # gives the same ranks with one parse per row.
    per_link = enriched.groupBy("half", "host", "bad_url", "url", "hed").agg(F.count(F.lit(1)).alias("n"))
    per_host = per_link.groupBy("half", "host", "bad_url").agg(
        F.count(F.lit(1)).alias("links"), F.sum("n").alias("rows")
    )
    unusable = F.col("bad_url") | (F.col("host") == "")
    ranked = per_host.withColumn("unusable", unusable).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("half").orderBy("unusable", F.desc("links"), "host")).cast("int"),
    )
    return ranked.where((F.col("rank") <= top) & ~F.col("unusable")).select("half", "rank", "host", "links", "rows")


def top_story_sources_by_half(enriched: DataFrame) -> DataFrame:
    """Hosts with a top story or a splash in a half, by appearances, against their share of all appearances.

    An appearance is a link on a capture, however often it is repeated there. A
    share is NULL where its half has no such appearance at all.
    """
    seen = enriched.where(F.col("page_dt").isNotNull()).groupBy("half", "page_dt", "hed", "url", "host").agg(
        F.max("is_top").alias("top"), F.max("is_splash").alias("splash")
    )
    per_host = seen.groupBy("half", "host").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.count_if("top").alias("top_appearances"),
        F.count_if("splash").alias("splash_appearances"),
    )
    counts = per_host.columns[2:]
    totals = per_host.groupBy("half").agg(*[F.sum(c).alias(f"all_{c}") for c in counts])
    share = lambda c: F.try_divide(c, f"all_{c}").alias(c.replace("appearances", "share"))
    listed = per_host.where("top_appearances > 0 OR splash_appearances > 0").join(totals, "half")
    return listed.select("half", "host", *counts, *map(share, counts))


def headline_case_by_half(enriched: DataFrame) -> DataFrame:
    links = enriched.where(F.col("hed") != "").select("half", "url", "hed").distinct()
    return (
        links.groupBy("half")
        .agg(F.count(F.lit(1)).alias("links"), F.count_if(F.col("hed") == F.upper("hed")).alias("upper_links"))
        .withColumn("upper_share", F.col("upper_links") / F.col("links"))
    )


def bad_url_summary(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy("half")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("bad_url")).alias("bad_rows"),
            F.count_distinct(F.when(F.col("bad_url"), F.col("url"))).alias("distinct_bad_urls"),
        )
        .withColumn("bad_share", F.col("bad_rows") / F.col("rows"))
        .select("half", "rows", "bad_rows", "bad_share", "distinct_bad_urls")
    )


def self_link_share_by_half(enriched: DataFrame) -> DataFrame:
    per_link = enriched.groupBy("half", "url", "hed").agg(
        F.count(F.lit(1)).alias("n"), F.max("is_self_link").alias("self")
    )
    return (
        per_link.groupBy("half")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("self"), F.col("n")).otherwise(0)).alias("self_rows"),
            F.count(F.lit(1)).alias("links"),
            F.count_if(F.col("self")).alias("self_links"),
        )
        .withColumn("self_share", F.col("self_rows") / F.col("rows"))
        .select("half", "rows", "self_rows", "self_share", "links", "self_links")
    )


def half_mismatch_rows(scanned: DataFrame) -> DataFrame:
    """Rows whose file label names another half than their capture time."""
    ts = parse_page_dt(F.col("page_dt"))
    timed = scanned.select("half", ts.alias("ts")).where(F.col("ts").isNotNull())
    return (
        timed.withColumn("page_half", half_label(F.col("ts")))
        .where(~F.col("half").eqNullSafe(F.col("page_half")))
        .groupBy("half", "page_half")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("ts").alias("captures"))
    )


def exact_duplicate_rows(scanned: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) that occur at least twice."""
    return (
        scanned.groupBy(*LINK_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def link_type_share_by_half(classified: DataFrame) -> DataFrame:
    per_link = classified.groupBy("half", "url", "hed", "link_type").agg(F.count(F.lit(1)).alias("n"))
    is_l = F.col("link_type") == "l"
    return (
        per_link.groupBy("half")
        .agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(is_l, F.col("n")).otherwise(0)).alias("long_rows"),
            F.sum(F.when(~is_l, F.col("n")).otherwise(0)).alias("short_rows"),
            F.count_if(is_l).alias("long_links"),
            F.count_if(~is_l).alias("short_links"),
        )
        .withColumn("long_share", F.col("long_rows") / F.col("rows"))
    )


# Reference SQL (DuckDB) over the view ``links``.

HOST_SHARE_BY_HALF_SQL = f"""WITH e AS ({_E}),
l AS (SELECT half, host, url, hed, count(*) AS n FROM e GROUP BY ALL),
h AS (SELECT half, host, sum(n) AS rows, count(*) AS links FROM l GROUP BY half, host)
SELECT half, host, rows, links, rows / sum(rows) OVER (PARTITION BY half) AS row_share FROM h"""

TOP_HOSTS_BY_HALF_SQL = f"""WITH e AS ({_E}),
l AS (SELECT half, host, url, hed, count(*) AS n FROM e WHERE NOT bad_url AND host <> '' GROUP BY ALL),
h AS (SELECT half, host, count(*) AS links, sum(n) AS rows FROM l GROUP BY half, host),
r AS (SELECT half, CAST(row_number() OVER (PARTITION BY half ORDER BY links DESC, host) AS INTEGER) AS rank,
             host, links, rows FROM h)
SELECT * FROM r WHERE rank <= 10"""

TOP_STORY_SOURCES_BY_HALF_SQL = f"""
WITH a AS (SELECT half, host, bool_or(is_top) AS top, bool_or(is_splash) AS splash FROM ({_E})
           WHERE page_dt IS NOT NULL GROUP BY half, page_dt, hed, url, host),
h AS (SELECT half, host, count(*) AS appearances, count(*) FILTER (WHERE top) AS top_appearances,
             count(*) FILTER (WHERE splash) AS splash_appearances FROM a GROUP BY half, host),
s AS (SELECT *, appearances / sum(appearances) OVER w AS share,
             top_appearances / nullif(sum(top_appearances) OVER w, 0) AS top_share,
             splash_appearances / nullif(sum(splash_appearances) OVER w, 0) AS splash_share
      FROM h WINDOW w AS (PARTITION BY half))
SELECT * FROM s WHERE top_appearances > 0 OR splash_appearances > 0"""

HEADLINE_CASE_BY_HALF_SQL = f"""WITH e AS ({_E}),
l AS (SELECT DISTINCT half, url, hed FROM e WHERE hed <> '')
SELECT half, count(*) AS links, count(*) FILTER (WHERE hed = upper(hed)) AS upper_links,
       count(*) FILTER (WHERE hed = upper(hed)) / count(*) AS upper_share
FROM l GROUP BY half"""

BAD_URL_SUMMARY_SQL = f"""WITH e AS ({_E})
SELECT half, count(*) AS rows, count(*) FILTER (WHERE bad_url) AS bad_rows,
       count(*) FILTER (WHERE bad_url) / count(*) AS bad_share,
       count(DISTINCT url) FILTER (WHERE bad_url) AS distinct_bad_urls
FROM e GROUP BY half"""

SELF_LINK_SHARE_BY_HALF_SQL = f"""WITH e AS ({_E}),
l AS (SELECT half, url, hed, bool_or(is_self_link) AS self, count(*) AS n FROM e GROUP BY half, url, hed)
SELECT half, sum(n) AS rows, sum(n) FILTER (WHERE self) AS self_rows,
       coalesce(sum(n) FILTER (WHERE self), 0) / sum(n) AS self_share,
       count(*) AS links, count(*) FILTER (WHERE self) AS self_links
FROM l GROUP BY half"""

HALF_MISMATCH_ROWS_SQL = f"""WITH s AS (SELECT half, {_pdt('page_dt')} AS ts FROM links),
t AS (SELECT half, ts, 'H' || CASE WHEN month(ts) <= 6 THEN '1' ELSE '2' END || 'Y' || CAST(year(ts) AS VARCHAR) AS page_half
      FROM s WHERE ts IS NOT NULL)
SELECT half, page_half, count(*) AS rows, count(DISTINCT ts) AS captures
FROM t WHERE half IS DISTINCT FROM page_half GROUP BY half, page_half"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT page_dt, url, hed, is_top, is_splash, half, count(*) AS copies
FROM links GROUP BY page_dt, url, hed, is_top, is_splash, half HAVING count(*) >= 2"""
