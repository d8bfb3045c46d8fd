"""Streaming jobs run to completion over the stored tables, then read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkscope.plans.store import TYPED_SCHEMA
from linkscope.session import table_path, work_dir
from linkscope.sources import store
from linkscope.sources.links import LINK_SCHEMA
from linkscope.streaming import jobs


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def _kept_current(agg: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """The aggregate's rows after the whole stream has arrived."""
    out, ckpt = _dirs(agg.sparkSession, name)
    jobs.run_update(agg, keys, out, ckpt)
    return jobs.latest_rows(agg.sparkSession, out, keys, agg.columns)


def streaming_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-link row counts over the streamed link rows."""
    counts = jobs.link_counts_stream(jobs.link_stream(spark, table_path(data_dir, "links")))
    return _kept_current(counts, "stream-link-counts", ["url", "hed"])


def streaming_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest appearance of every link as capture rows stream in, late rows included."""
    seen = jobs.first_seen_stream(jobs.link_stream(spark, table_path(data_dir, "links")))
    return _kept_current(seen, "stream-first-seen", ["url", "hed"])


def streaming_half_year_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed link rows appended exactly once to a Parquet store partitioned by half."""
    out, ckpt = _dirs(spark, "stream-half-year-sink")
    jobs.run_file_sink(jobs.link_stream(spark, table_path(data_dir, "links")), out, ckpt, None)
    return store.read_parquet(spark, out, LINK_SCHEMA)


def streaming_fetch_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One usable body per snapshot URL and its fetch counts, kept current as fetches stream in."""
    chosen = jobs.fetch_dedup_stream(jobs.snapshot_stream(spark, table_path(data_dir, "snapshots")))
    cols = ["snapshot_url", "fetches", "ok_fetches", "distinct_ok_bodies", "status", "chosen_fetch_id"]
    return _kept_current(chosen, "stream-fetch-dedup", ["snapshot_url"]).select(*cols)


def streaming_content_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capture day, streamed fetches and those passing the logo content gate."""
    passed = jobs.content_gate_stream(jobs.snapshot_stream(spark, table_path(data_dir, "snapshots")))
    return _kept_current(passed, "stream-content-gate", ["day"])


def streaming_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows extracted from snapshot bodies as they arrive, read back for one fetch of each snapshot."""
    out, ckpt = _dirs(spark, "stream-snapshot-ingest")
    rows = jobs.snapshot_links_stream(jobs.snapshot_stream(spark, table_path(data_dir, "snapshots")))
    jobs.run_file_sink(rows, out, ckpt, None)
    return jobs.chosen_links(store.read_parquet(spark, out, rows.schema)).select(*TYPED_SCHEMA.fieldNames())
