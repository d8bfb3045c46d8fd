"""Jobs over the legacy link files: scan, clean, enrich, hosts and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscope.operators import cleaning
from linkscope.plans.inputs import cleaned, enriched, scanned
from linkscope.sources.links import LINK_COLUMNS


def links_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All link rows of all halves with the writer's stray index column dropped."""
    return scanned(spark, data_dir)


def clean_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows with unusable protocols dropped and URLs repaired and trimmed."""
    return cleaned(spark, data_dir).select(*LINK_COLUMNS)


def enrich_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with host, flags, parsed capture time, link id and row id."""
    return enriched(spark, data_dir)


def link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host and flags of every distinct cleaned URL."""
    return cleaning.link_hosts(cleaned(spark, data_dir))


def stop_domain_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw hrefs with their network location and stop-domain flag."""
    return cleaning.stop_domain_links(scanned(spark, data_dir))

