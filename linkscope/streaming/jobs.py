"""Streaming jobs over link rows and snapshot fetches.

Every job reads its table as a file stream, keeps its state in the
checkpoint folder (so a stopped stream resumes without losing or repeating
rows) and applies no watermark: late rows still count, as the state of a
link or a day is small and kept for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.times import half_label, parse_page_dt, snapshot_page_dt
from linkscope.operators import discovery, regions
from linkscope.operators.cleaning import CLEANED_LINKS_SQL as _C
from linkscope.operators.cleaning import clean_urls
from linkscope.operators.cleaning import page_dt_sql as _pdt
from linkscope.operators.fetches import body_digest, has_content, usable_fetch
from linkscope.operators.fetches import snapshot_time_sql as _st
from linkscope.profile import DEFAULT_PROFILE, SiteProfile
from linkscope.sources.links import LINK_COLUMNS, LINK_SCHEMA, check_link_schema
from linkscope.streaming.sinks import latest_rows, start_update_stream


def stream_path(path: str) -> str:
    """A glob naming exactly ``path``: file streams need a folder or a pattern, not a bare file."""
    trimmed = path.rstrip("/")
    return f"{trimmed[:-1]}[{trimmed[-1]}]"


def link_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Link files as a stream: the five link columns and the half label."""
    schema = spark.read.parquet(path).schema
    check_link_schema(schema)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path)).select(*LINK_COLUMNS)


def snapshot_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(stream_path(path)).select("fetch_id", "snapshot_url", "fetched_at", "http_status", "html")


def link_counts_stream(links: DataFrame) -> DataFrame:
    return clean_urls(links).groupBy("url", "hed").agg(F.count(F.lit(1)).alias("link_count"))


def first_seen_stream(links: DataFrame) -> DataFrame:
    timed = clean_urls(links).withColumn("page_dt", parse_page_dt(F.col("page_dt"))).where(F.col("page_dt").isNotNull())
    return timed.groupBy("url", "hed").agg(F.min("page_dt").alias("first_seen"), F.max("page_dt").alias("last_seen"))


def fetch_dedup_stream(snaps: DataFrame) -> DataFrame:
    """Per URL: fetch counts, distinct good bodies (digests only) and the smallest good fetch id."""
    ok = usable_fetch()
    slim = snaps.select("snapshot_url", "fetch_id", ok.alias("ok"), F.when(ok, F.hex(body_digest(F.col("html")))).alias("digest"))
    return slim.groupBy("snapshot_url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("ok").alias("ok_fetches"),
        F.size(F.collect_set("digest")).cast("long").alias("distinct_ok_bodies"),
        F.min(F.when(F.col("ok"), F.col("fetch_id"))).alias("chosen_fetch_id"),
    ).withColumn("status", F.when(F.col("ok_fetches") > 0, F.lit("ok")).otherwise(F.lit("failed")))


def content_gate_stream(snaps: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return snaps.groupBy(F.to_date(snapshot_page_dt(F.col("snapshot_url"))).alias("day")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(has_content(F.col("html"), profile)).alias("with_content"),
    )


def snapshot_links_stream(snaps: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Link rows of every usable fetch, with its key; a page without links has one row without a URL.

    Rows can't be taken back from an append-only store when a retry with a
    smaller id arrives, so the choice between fetches is left to ``chosen_links``.
    """
    ts = snapshot_page_dt(F.col("snapshot_url"))
    pages = snaps.where(usable_fetch()).dropDuplicates(["snapshot_url", "fetch_id"]).select(
        F.to_date(ts).alias("day"), "snapshot_url", ts.alias("page_dt"), "fetch_id", "html",
        F.lit(True).alias("has_body"),
    ).where(F.col("page_dt").isNotNull())
    found = regions.with_regions(discovery.parse_pages(pages, profile), profile)
    rows = found.select("snapshot_url", "fetch_id", "page_dt", "day", F.inline_outer(regions.page_links()))
    return rows.withColumn("half", half_label(F.col("day")))


def chosen_links(rows: DataFrame) -> DataFrame:
    """The links of each snapshot's smallest usable fetch id, as the batch jobs choose it, whatever arrived first."""
    chosen = rows.groupBy("snapshot_url").agg(F.min("fetch_id").alias("fetch_id"))
    return rows.where(F.col("url").isNotNull()).join(chosen, ["snapshot_url", "fetch_id"], "left_semi")


def run_update(agg: DataFrame, keys: list[str], out_path: str, checkpoint: str, name: str | None = None) -> None:
    """Keep the aggregate, one row per ``keys``, current in the log at ``out_path``."""
    query = start_update_stream(agg, keys, out_path, checkpoint, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_file_sink(rows: DataFrame, out_path: str, checkpoint: str, name: str | None = None,
                  available_now: bool = True, batches: int | None = None) -> None:
    """Append rows to a Parquet store partitioned by half, exactly once through the sink's commit log."""
    writer = (
        rows.writeStream.format("parquet").outputMode("append")
        .partitionBy("half").option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start(out_path)
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime="0 seconds").start(out_path)
        while (query.lastProgress is None or query.lastProgress["batchId"] < (batches or 1) - 1) and query.isActive:
            query.awaitTermination(0.2)
        query.stop()
    if query.exception() is not None:
        raise query.exception()


__all__ = [
    "LINK_SCHEMA",
    "chosen_links",
    "content_gate_stream",
    "fetch_dedup_stream",
    "first_seen_stream",
    "latest_rows",
    "link_counts_stream",
    "link_stream",
    "run_file_sink",
    "run_update",
    "snapshot_links_stream",
    "snapshot_stream",
]


# Reference SQL (DuckDB) for the final state of the streaming jobs.

FIRST_SEEN_SQL = f"""
SELECT url, hed, min(ts) AS first_seen, max(ts) AS last_seen
FROM (SELECT url, hed, {_pdt('page_dt')} AS ts FROM ({_C})) WHERE ts IS NOT NULL GROUP BY url, hed"""

CONTENT_GATE_SQL = f"""
SELECT CAST({_st('snapshot_url')} AS DATE) AS day, count(*) AS fetches,
       count(*) FILTER (WHERE coalesce(regexp_matches(hex(html), '^(..)*' || hex('logo9.gif')), false)) AS with_content
FROM snapshots GROUP BY 1"""
