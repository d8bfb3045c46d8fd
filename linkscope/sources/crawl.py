"""Readers of the crawler's tables: day index fetches and snapshot fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INDEX_PAGE_COLUMNS = ("fetch_id", "day", "fetched_at", "http_status", "html")
SNAPSHOT_COLUMNS = ("fetch_id", "snapshot_url", "fetched_at", "http_status", "html")


def _read(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    df = spark.read.parquet(path)
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    return df.select(*columns)


def read_index_pages(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, INDEX_PAGE_COLUMNS)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, SNAPSHOT_COLUMNS)
