"""Jobs from fetched pages to link rows: discovery, scan, anchors, regions, statuses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.functions.times import half_label
from linkscope.operators import discovery, fetches, regions
from linkscope.operators.anchors import anchor_rows
from linkscope.operators.ordering import with_previous, with_running_sum
from linkscope.plans.inputs import index_pages, snapshots
from linkscope.session import cut_lineage

SAMPLE_PER_DAY = 2
CAPTURE_ORDER = ["page_dt", "snapshot_url"]


def _discovered(spark: SparkSession, data_dir: str) -> DataFrame:
    return discovery.snapshot_discovery(index_pages(spark, data_dir))


def snapshot_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's snapshot URLs with capture time and index order."""
    return _discovered(spark, data_dir)


def snapshot_limit(spark: SparkSession, data_dir: str, n: int = SAMPLE_PER_DAY) -> DataFrame:
    """The first ``n`` snapshots of each day, for sampled runs of the archive job."""
    return discovery.snapshot_limit(_discovered(spark, data_dir), n)


def snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every discovered snapshot with its chosen fetch, body size and whether a body exists."""
    scanned = discovery.snapshot_scan(_discovered(spark, data_dir), snapshots(spark, data_dir))
    return scanned.select(
        "day", "snapshot_url", "page_dt", "index_pos", "fetch_id", "body_bytes",
        F.when(F.col("has_body"), F.lit("found")).otherwise(F.lit("missing")).alias("body_status"),
    )


def _archive_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.with_regions(discovery.archive_pages(_discovered(spark, data_dir), snapshots(spark, data_dir)))


def _stored_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions.with_regions(discovery.parse_pages(discovery.stored_pages(snapshots(spark, data_dir))))


def extract_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor of every stored snapshot body, in document order."""
    parsed = discovery.parse_pages(discovery.stored_pages(snapshots(spark, data_dir)), gate=False)
    return anchor_rows(parsed, ["snapshot_url", "page_dt"])


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status per listed or stored snapshot: missing, no_content, too_few_links, no_top_box, no_logo, no_boundary or ok."""
    snaps = snapshots(spark, data_dir)
    listed = cut_lineage(_discovered(spark, data_dir))
    every = listed.unionByName(discovery.unlisted_snapshots(listed, snaps), allowMissingColumns=True)
    return regions.with_regions(discovery.archive_pages(every, snaps)).select(
        "day", "snapshot_url", "page_dt", "layout", F.size("anchors").alias("anchors"), "status"
    )


def page_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splash and top-story anchors of every stored snapshot."""
    r = _stored_regions(spark, data_dir)
    return r.select(
        "snapshot_url", "page_dt", "layout", "status",
        regions.region_anchors(r, "splash_keys").alias("splash"),
        regions.region_anchors(r, "top_keys").alias("top"),
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """One link row per anchor with an href on each ok stored page, with top and splash flags."""
    rows = regions.link_rows(_stored_regions(spark, data_dir), ["day", "page_dt"])
    return regions.with_half(rows).select("page_dt", "url", "hed", "is_top", "is_splash", "day", "half")


def splash_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The splash headline of every ok capture over time, and whether it changed since the capture before."""
    r = _stored_regions(spark, data_dir).where(F.col("status") == "ok")
    splash = regions.region_anchors(r, "splash_keys")
    caps = cut_lineage(r.select(
        "page_dt", "snapshot_url", "layout",
        F.size(splash).alias("splash_links"),
        F.get(splash, 0)["hed"].alias("splash_hed"),
        F.get(splash, 0)["href"].alias("splash_url"),
    ))
    ordered = with_previous(caps, CAPTURE_ORDER)
    return ordered.withColumn("changed", ~F.col("previous.splash_url").eqNullSafe(F.col("splash_url"))).drop("previous")


def day_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows of every snapshot listed for the days, plus one row per page without links, with its status."""
    r = _archive_regions(spark, data_dir)
    links = regions.link_rows(r, ["day", "snapshot_url", "page_dt", "status"])
    empty = r.where(F.col("status") != "ok").select(
        "day", "snapshot_url", "page_dt", "status",
        F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("hed"),
        F.lit(None).cast("boolean").alias("is_top"), F.lit(None).cast("boolean").alias("is_splash"),
    )
    return regions.with_half(links.unionByName(empty))


def archive_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day of the indexed span: its index URL, half-year file, whether it closes that file, and its fetches.

    Days inside the span that were never fetched show up with zero fetches,
    which is how gaps in the crawl are found.
    """
    index = index_pages(spark, data_dir)
    span = index.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span["lo"] is None:
        return spark.createDataFrame(
            [], "day date, index_url string, half string, closes_half boolean, fetches bigint, ok_fetches bigint"
        )
    end = span["hi"] + dt.timedelta(days=1)
    days = discovery.day_range(spark, span["lo"], end)
    per_day = fetches.index_fetch_summary(index).select("day", "fetches", "ok_fetches")
    return (
        days.join(per_day, "day", "left")
        .select(
            "day",
            discovery.day_index_url(F.col("day")).alias("index_url"),
            half_label(F.col("day")).alias("half"),
            discovery.closes_half(F.col("day"), end).alias("closes_half"),
            F.coalesce("fetches", F.lit(0)).alias("fetches"),
            F.coalesce("ok_fetches", F.lit(0)).alias("ok_fetches"),
        )
    )


def crawl_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per index day: snapshots listed, snapshots with a body, ok pages and the link rows they yield."""
    r = _archive_regions(spark, data_dir)
    with_href = F.size(F.filter(F.col("anchors"), lambda a: F.length(a["href"]) > 0))
    ok = F.col("status") == "ok"
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_if(F.col("has_body")).alias("with_body"),
        F.count_if(ok).alias("ok_pages"),
        F.sum(F.when(ok, with_href).otherwise(0)).cast("long").alias("link_rows"),
    )


def page_status_by_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per half-year of the index day and layout, how many discovered snapshots end in each status."""
    r = _archive_regions(spark, data_dir)
    return (
        r.groupBy(half_label(F.col("day")).alias("half"), "layout", "status")
        .agg(F.count(F.lit(1)).alias("snapshots"))
        .withColumn("share", F.col("snapshots") / F.sum("snapshots").over(Window.partitionBy("half", "layout")))
    )


def splash_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stretch of consecutive ok captures showing the same splash link, and how long it stayed.

    A stretch ends where the splash URL or headline changes.
    """
    caps = splash_history(spark, data_dir).where(F.col("splash_url").isNotNull())
    same = (F.col("previous.splash_url") == F.col("splash_url")) & (F.col("previous.splash_hed") == F.col("splash_hed"))
    begins = F.when(same, 0).otherwise(1)
    stretches = with_running_sum(with_previous(caps, CAPTURE_ORDER), CAPTURE_ORDER, begins, "stretch")
    return (
        stretches.groupBy("stretch")
        .agg(
            F.first("splash_url").alias("splash_url"),
            F.first("splash_hed").alias("splash_hed"),
            F.min("page_dt").alias("first_seen"),
            F.max("page_dt").alias("last_seen"),
            F.count(F.lit(1)).alias("captures"),
        )
        .withColumn("dwell_hours", F.timestamp_diff("SECOND", F.col("first_seen"), F.col("last_seen")) / 3600.0)
        .drop("stretch")
    )


def top_story_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each top story within its capture's top region, in page order, from 1.

    A story repeated lower down keeps the rank of its first appearance.
    """
    r = _stored_regions(spark, data_dir).where(F.col("status") == "ok")
    tops = F.array_distinct(
        F.transform(regions.region_anchors(r, "top_keys"), lambda a: F.struct(a["href"].alias("url"), a["hed"].alias("hed")))
    )
    ranked = r.select("page_dt", "snapshot_url", F.size(tops).alias("top_stories"), F.posexplode(tops).alias("i", "story"))
    return ranked.select(
        "page_dt", "snapshot_url", F.col("story.url").alias("url"), F.col("story.hed").alias("hed"),
        (F.col("i") + 1).alias("rank"), "top_stories",
    )
