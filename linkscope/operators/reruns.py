"""Captures that a repeated run wrote again, and how to thin their copies.

A page can show a link several times, so copies alone prove nothing. But a
second write doubles every row of a capture, so the number of copies found most
often among its distinct rows tells how often it was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.times import parse_page_dt
from linkscope.operators.cleaning import page_dt_sql
from linkscope.sources.links import LINK_COLUMNS

CAPTURE = ["half", "page_dt"]


def times_written(links: DataFrame) -> DataFrame:
    """``half, page_dt, writes`` per capture: all rows with one half and one time text that parses.

    A tie goes to the smaller number. Within a capture, rows are told apart by a
    64-bit hash, so texts are not shuffled. Times are parsed once per capture.
    """
    fields = [c for c in LINK_COLUMNS if c not in CAPTURE]
    content = F.xxhash64(*fields, *[F.isnull(c) for c in fields])
    copies = links.select(*CAPTURE, content.alias("content")).groupBy(*CAPTURE, "content").agg(F.count(F.lit(1)).alias("copies"))
    found = copies.groupBy(*CAPTURE, "copies").agg(F.count(F.lit(1)).alias("rows"))
    usual = F.max(F.struct("rows", (-F.col("copies")).alias("fewer")))
    writes = found.groupBy(*CAPTURE).agg((-usual["fewer"]).alias("writes"))
    return writes.where(parse_page_dt(F.col("page_dt")).isNotNull())


def without_rerun_copies(links: DataFrame, rewritten: DataFrame) -> DataFrame:
    """``links`` with the copies of every row of a ``rewritten`` capture divided by its ``writes``, rounded up.

    Rows of all other captures pass as they are; none is grouped.
    """
    names = [F.col(c).alias(f"capture_{c}") for c in CAPTURE]
    known = rewritten.select(*names, "writes")
    same = F.col("half").eqNullSafe(F.col("capture_half")) & (F.col("page_dt") == F.col("capture_page_dt"))
    kept = links.join(known, same, "left_anti").select(*LINK_COLUMNS)
    copies = links.join(known, same).groupBy(*LINK_COLUMNS, "writes").agg(F.count(F.lit(1)).alias("copies"))
    left = F.ceil(F.col("copies") / F.col("writes")).cast("int")
    thinned = copies.select(*LINK_COLUMNS, F.explode(F.array_repeat(F.lit(0), left)).alias("copy"))
    return kept.union(thinned.select(*LINK_COLUMNS))


# Reference SQL (DuckDB) over the view ``links``.
WITHOUT_RERUN_COPIES_SQL = f"""
WITH g AS (SELECT page_dt, url, hed, is_top, is_splash, half, count(*) AS c, ({page_dt_sql('page_dt')}) IS NOT NULL AS timed
           FROM links GROUP BY ALL),
m AS (SELECT half, page_dt, c, row_number() OVER (PARTITION BY half, page_dt ORDER BY count(*) DESC, c) AS place
      FROM g WHERE timed GROUP BY half, page_dt, c),
k AS (SELECT g.*, CASE WHEN timed THEN CAST(ceil(g.c / m.c) AS BIGINT) ELSE g.c END AS n
      FROM g LEFT JOIN m ON m.place = 1 AND m.half IS NOT DISTINCT FROM g.half AND m.page_dt = g.page_dt)
SELECT page_dt, url, hed, is_top, is_splash, half FROM (SELECT *, unnest(range(n)) FROM k)"""
