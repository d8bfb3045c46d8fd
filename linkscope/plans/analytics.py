"""Analysis jobs over enriched link rows: history, churn, shares and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.times import parse_page_dt
from linkscope.operators import classify, history, keywords, shares, sketches, stories
from linkscope.plans.inputs import cleaned, enriched, scanned


def _timed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scanned(spark, data_dir).withColumn("page_dt", parse_page_dt(F.col("page_dt"))).where(
        F.col("page_dt").isNotNull()
    )


def link_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last appearance of every link, with capture, day and row counts."""
    return history.link_lifetimes(enriched(spark, data_dir))


def link_presence_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of consecutive captures holding each link."""
    return history.link_presence_runs(enriched(spark, data_dir))


def time_on_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """For links ever on top: captures on top, first and last top time, all captures."""
    return history.time_on_top(enriched(spark, data_dir))


def headline_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every headline version of URLs whose headline changed."""
    return history.headline_edits(enriched(spark, data_dir))


def headline_edit_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes between a URL's headline versions, and whether the edit happened while it was on top."""
    return history.headline_edit_timing(enriched(spark, data_dir))


def headline_keywords_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each word sets a half-year's headlines apart from all others."""
    return keywords.headline_keywords_by_half(enriched(spark, data_dir))


def story_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links grouped into stories through shared URLs and headlines."""
    return stories.story_threads(enriched(spark, data_dir))


def url_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headlines that appeared with more than one URL."""
    return history.url_variants(enriched(spark, data_dir))


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links added, removed and kept at each capture versus the one before."""
    return history.snapshot_churn(enriched(spark, data_dir))


def front_page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of the front page from capture to capture, enough to rebuild it at any capture."""
    return history.front_page_changes(enriched(spark, data_dir))


def story_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of links still on the page after each hour, per half-year of their first appearance."""
    return history.story_survival(enriched(spark, data_dir))


def churn_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average churn and gap per capture transition, by hour of day."""
    return history.churn_by_hour(history.snapshot_churn(enriched(spark, data_dir)))


def new_links_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links first seen on each day, and how many of them started on top."""
    return history.new_links_per_day(enriched(spark, data_dir))


def daily_top_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's top stories with first and last time on top."""
    return history.daily_top_stories(enriched(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than a day without any capture."""
    return history.coverage_gaps(_timed_scan(spark, data_dir).select("page_dt"))


def links_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct links and top rows of each capture."""
    return history.links_per_snapshot(_timed_scan(spark, data_dir))


def pages_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct captures with link rows per day."""
    return history.pages_processed(_timed_scan(spark, data_dir))


def host_share_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct links and row share of every host in each half."""
    return shares.host_share_by_half(enriched(spark, data_dir))


def top_hosts_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten hosts with the most distinct links in each half."""
    return shares.top_hosts_by_half(enriched(spark, data_dir))


def top_story_sources_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts of the top stories and the splash in each half, against their share of all links."""
    return shares.top_story_sources_by_half(enriched(spark, data_dir))


def headline_case_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct links with all-upper-case headlines per half."""
    return shares.headline_case_by_half(enriched(spark, data_dir))


def bad_url_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct URLs per half that a strict URL parser rejects."""
    return shares.bad_url_summary(enriched(spark, data_dir))


def self_link_share_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows and links pointing to the site itself, per half."""
    return shares.self_link_share_by_half(enriched(spark, data_dir))


def half_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows filed under another half than their capture time."""
    return shares.half_mismatch_rows(scanned(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical link rows with their number of copies."""
    return shares.exact_duplicate_rows(scanned(spark, data_dir))


def approx_distinct_links_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct links and hosts per half."""
    return sketches.approx_distinct_links_by_half(enriched(spark, data_dir))


def approx_hed_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper quantiles of headline length per half."""
    return sketches.approx_hed_length_quantiles(enriched(spark, data_dir))


def approx_link_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of rows per link, with the exact maximum."""
    return sketches.approx_link_count_quantiles(classify.link_counts(cleaned(spark, data_dir)))


def approx_top_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosts holding at least one percent of their half's rows."""
    return sketches.approx_top_hosts(enriched(spark, data_dir))
