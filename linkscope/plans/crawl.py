"""Jobs over the crawler's tables: snapshot times, content gate, fetch health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscope.operators import captures, fetches
from linkscope.plans.inputs import index_pages, snapshots


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day indexes and listed captures that still lack a usable body, with the attempts made so far."""
    return captures.refetch_list(index_pages(spark, data_dir), snapshots(spark, data_dir))


def snapshot_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture time and layout of every stored snapshot URL."""
    return fetches.snapshot_times(snapshots(spark, data_dir))


def filter_has_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each fetched body contains the logo file name."""
    return fetches.filter_has_content(snapshots(spark, data_dir))


def fetch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per snapshot URL with fetch counts, status and the chosen fetch."""
    return fetches.fetch_dedup(snapshots(spark, data_dir))


def index_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive day: index fetches, good fetches and their time window."""
    return fetches.index_fetch_summary(index_pages(spark, data_dir))


def retry_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot URLs fetched more than once and whether the bodies differ."""
    return fetches.retry_fetches(snapshots(spark, data_dir))


def fetch_failures_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture day: failed fetches and snapshots with no usable body."""
    return fetches.fetch_failures_by_day(snapshots(spark, data_dir))


def body_encoding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture year: bodies that are valid UTF-8 and those needing the fallback decoding."""
    return fetches.body_encoding_check(snapshots(spark, data_dir))


def page_size_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and byte sizes of good snapshot bodies per half."""
    return fetches.page_size_by_half(snapshots(spark, data_dir))
