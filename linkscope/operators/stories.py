"""Stories: links followed through edited headlines and re-pointed URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.cleaning import ENRICHED_LINKS_SQL as _E
from linkscope.operators.components import connected_components
from linkscope.session import stored


def story_threads(enriched: DataFrame) -> DataFrame:
    """Every link with its story: links that share a URL or a headline, directly or through others.

    Rows without a time, URL or headline and links to the site itself take no
    part. A story is named by its smallest URL. Links are numbered, and each URL
    and headline stands for its smallest number, so the graph has one pair of
    numbers per link, whatever the texts' length. Every table that a hot URL or
    headline joins with is stored first, so that Spark can split its rows.
    """
    timed = enriched.where(F.col("page_dt").isNotNull() & (F.col("url") != "") & (F.col("hed") != "") & ~F.col("is_self_link"))
    seen = timed.groupBy("url", "hed").agg(F.min("page_dt").alias("first_seen"), F.max("page_dt").alias("last_seen"))
    links = stored(seen.withColumn("link", F.monotonically_increasing_id()), "story-links")
    standing = lambda text: stored(links.groupBy(text).agg(F.min("link").alias(f"{text}_link")), "story-texts")
    placed = stored(links.join(standing("url"), "url").join(standing("hed"), "hed"), "story-links")
    threads = connected_components(placed.select(F.col("url_link").alias("a"), F.col("hed_link").alias("b")))
    in_story = placed.join(threads.withColumnRenamed("node", "url_link"), "url_link", "left").select(
        "url", "hed", "first_seen", "last_seen", F.coalesce("component", "url_link").alias("thread")
    )
    in_story = stored(in_story, "story-threads")
    stories = in_story.groupBy("thread").agg(
        F.min("url").alias("story"),
        F.count(F.lit(1)).alias("story_links"),
        F.min("first_seen").alias("story_first_seen"),
        F.max("last_seen").alias("story_last_seen"),
    )
    return in_story.join(stored(stories, "stories"), "thread").select("url", "hed", *stories.columns[1:])


# Reference SQL (DuckDB) over the view ``links``: every URL and headline takes the smallest URL it can reach.
STORY_THREADS_SQL = f"""
WITH RECURSIVE l AS (
  SELECT url, hed, min(page_dt) AS first_seen, max(page_dt) AS last_seen FROM ({_E})
  WHERE page_dt IS NOT NULL AND url <> '' AND hed <> '' AND NOT is_self_link GROUP BY url, hed),
near AS (SELECT DISTINCT x.url AS a, y.url AS b FROM l x JOIN l y USING (hed)),
reached AS (SELECT a, b FROM near UNION SELECT r.a, n.b FROM reached r JOIN near n ON n.a = r.b),
named AS (SELECT a AS url, min(b) AS story FROM reached GROUP BY a),
stories AS (SELECT story, count(*) AS story_links, min(first_seen) AS story_first_seen, max(last_seen) AS story_last_seen
            FROM l JOIN named USING (url) GROUP BY story)
SELECT l.url, l.hed, story, story_links, story_first_seen, story_last_seen
FROM l JOIN named USING (url) JOIN stories USING (story)"""
