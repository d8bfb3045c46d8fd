"""Shared inputs of the jobs: the tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscope.operators.cleaning import clean_urls, enrich_links
from linkscope.session import table_path
from linkscope.sources.crawl import read_index_pages, read_snapshots
from linkscope.sources.links import links_scan


def scanned(spark: SparkSession, data_dir: str, with_row_key: bool = False, halves=None) -> DataFrame:
    return links_scan(spark, table_path(data_dir, "links"), halves=halves, with_row_key=with_row_key)


def cleaned(spark: SparkSession, data_dir: str, with_row_key: bool = False, halves=None) -> DataFrame:
    return clean_urls(scanned(spark, data_dir, with_row_key, halves))


def enriched(spark: SparkSession, data_dir: str, halves=None) -> DataFrame:
    return enrich_links(cleaned(spark, data_dir, with_row_key=True, halves=halves))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshots(spark, table_path(data_dir, "snapshots"))


def legacy_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshots(spark, table_path(data_dir, "legacy_pages"))


def index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_index_pages(spark, table_path(data_dir, "index_pages"))
