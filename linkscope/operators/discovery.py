"""From day index pages to snapshot bodies: calendar, discovery, sampling and the body scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.functions.times import half_label, snapshot_page_dt
from linkscope.functions.urls import url_key
from linkscope.operators.anchors import anchor_rows, scan_anchors
from linkscope.operators.fetches import chosen_bodies, chosen_fetches, has_content, usable_fetch
from linkscope.profile import DEFAULT_PROFILE, SiteProfile
from linkscope.session import cut_lineage


def day_range(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day in [start, end); empty when end <= start."""
    n = max((end - start).days, 0)
    return spark.range(n).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))


def day_index_url(day, profile: SiteProfile = DEFAULT_PROFILE):
    """The day's index page URL, zero-padded."""
    return F.format_string(profile.index_url_format, F.year(day), F.month(day), F.dayofmonth(day))


def closes_half(day, end: dt.date):
    """True for a day that closes its half-year file: the next day is ``end`` or in another half."""
    nxt = F.date_add(day, 1)
    return (nxt == F.lit(end)) | (half_label(nxt) != half_label(day))


def index_links(index_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every anchor of every usable index fetch: day, fetch_id, pos, href, hed."""
    usable = index_pages.where(usable_fetch()).select("day", "fetch_id", "html")
    return anchor_rows(scan_anchors(usable, profile), ["day", "fetch_id"]).select(
        "day", "fetch_id", "pos", "href", "hed"
    )


def snapshot_discovery(index_pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Each day's snapshots: URL, capture time and index order.

    Keeps archive links (prefix compared ignoring case), drops the second
    '^' link to each snapshot and links whose file name is not a capture
    time. A day fetched several times lists the union of its fetches.
    Scheme and host are lower-cased, so differently cased listings of one
    snapshot are one snapshot.
    """
    links = index_links(index_pages, profile)
    snaps = links.where(
        F.lower(F.col("href")).startswith(profile.snapshot_url_prefix.lower()) & (F.col("hed") != "^")
    ).select("day", url_key(F.col("href")).alias("snapshot_url"), snapshot_page_dt(F.col("href")).alias("page_dt"))
    distinct = snaps.where(F.col("page_dt").isNotNull()).distinct()
    order = Window.partitionBy("day").orderBy("page_dt", "snapshot_url")
    return distinct.withColumn("index_pos", F.row_number().over(order))


def snapshot_limit(discovered: DataFrame, n: int | None) -> DataFrame:
    """First ``n`` snapshots of each day in index order; None or 0 keeps all."""
    if not n:
        return discovered
    return discovered.where(F.col("index_pos") <= n)


def snapshot_scan(discovered: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Attach the chosen fetch of each discovered snapshot and its body's size; no body is moved.

    ``stored_url`` is the URL as the fetch has it; has_body is false when no usable fetch exists.
    """
    chosen = chosen_fetches(snapshots).withColumnRenamed("snapshot_url", "stored_url")
    keyed = chosen.withColumn("snapshot_url", url_key(F.col("stored_url")))
    return discovered.join(keyed, "snapshot_url", "left").withColumn("has_body", F.col("fetch_id").isNotNull())


def unlisted_snapshots(discovered: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stored snapshots that no index page lists, under the day of their capture time."""
    url, ts = url_key(F.col("snapshot_url")), snapshot_page_dt(F.col("snapshot_url"))
    stored = snapshots.select(F.to_date(ts).alias("day"), url.alias("snapshot_url"), ts.alias("page_dt")).distinct()
    return stored.where(F.col("page_dt").isNotNull()).join(discovered, "snapshot_url", "left_anti")


def archive_pages(discovered: DataFrame, snapshots: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Parsed page of every discovered snapshot; those without a body stay, with NULL anchors.

    Fetches are chosen on their keys alone. Each chosen body then moves once, to
    the task that scans it, and only its anchors are joined to the listing.
    """
    listed = cut_lineage(snapshot_scan(discovered, snapshots))
    chosen = listed.where("has_body").select(F.col("stored_url").alias("snapshot_url"), "fetch_id").distinct()
    parsed = parse_pages(chosen_bodies(snapshots, chosen), profile).withColumnRenamed("snapshot_url", "stored_url")
    return listed.join(parsed, ["stored_url", "fetch_id"], "left").withColumns(
        {c: F.coalesce(c, F.lit(False)) for c in ("has_content", "has_top_box")}
    )


def stored_pages(snapshots: DataFrame) -> DataFrame:
    """Pages from stored fetches alone: one usable body per URL, day from the capture time."""
    bodies = chosen_bodies(snapshots, chosen_fetches(snapshots))
    ts = snapshot_page_dt(F.col("snapshot_url"))
    return bodies.select(
        F.to_date(ts).alias("day"), "snapshot_url", ts.alias("page_dt"), "fetch_id", "html",
        F.lit(True).alias("has_body"),
    ).where(F.col("page_dt").isNotNull())


def parse_pages(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, gate: bool = True) -> DataFrame:
    """Gate bodies on the logo bytes, then scan anchors of the rest.

    The gate runs in the JVM before the Python step, so pages without
    content never cross into Python.
    """
    gated = pages.withColumn("has_content", has_content(F.col("html"), profile))
    if gate:
        gated = gated.withColumn("html", F.when(F.col("has_content"), F.col("html")))
    parsed = scan_anchors(gated, profile)
    return parsed.withColumn("has_top_box", F.coalesce(F.col("has_top_box"), F.lit(False)))
