"""How links live on the front page over time: lifetimes, runs, churn and digests.

All operators take enriched link rows. Rows are first reduced to distinct
(capture, link) pairs with partial aggregation, so repeated rows and hot
links shrink before any shuffle; windows then run over captures, never over
all rows of one link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.functions.times import half_label
from linkscope.operators.cleaning import ENRICHED_LINKS_SQL as _E, page_dt_sql as _pdt
from linkscope.operators.ordering import with_previous, with_running_sum
from linkscope.session import stored

LINK_KEY = ("url", "hed")
#: Captures in which one task looks for the runs of a link.
RUN_BLOCK = 4096


def _timed(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("page_dt").isNotNull())


def link_lifetimes(enriched: DataFrame) -> DataFrame:
    """First and last appearance of every link, with capture, day and row counts."""
    per_capture = _timed(enriched).groupBy(*LINK_KEY, "page_dt").agg(F.count(F.lit(1)).alias("n"))
    return per_capture.groupBy(*LINK_KEY).agg(
        F.min("page_dt").alias("first_seen"),
        F.max("page_dt").alias("last_seen"),
        F.count(F.lit(1)).alias("captures"),
        F.count_distinct(F.to_date("page_dt")).alias("days"),
        F.sum("n").alias("rows"),
    )


def capture_sequence(present: DataFrame) -> DataFrame:
    """Distinct capture times of ``present``, numbered from 1 in time order (``page_dt, seq``)."""
    return with_running_sum(present.select("page_dt").distinct(), ["page_dt"], F.lit(1), "seq")


def link_presence_runs(enriched: DataFrame) -> DataFrame:
    """Maximal runs of consecutive captures holding each link.

    Runs are found within blocks of captures, so a link that is always there is
    spread over many tasks. Only runs that touch the edge of a block are then
    joined per link: at most two for each block.
    """
    present = _timed(enriched).select(*LINK_KEY, "page_dt").distinct()
    numbered = present.join(capture_sequence(present), "page_dt").withColumn("block", F.floor(F.col("seq") / RUN_BLOCK))
    in_block = Window.partitionBy(*LINK_KEY, "block").orderBy("seq")
    runs = numbered.withColumn("island", F.col("seq") - F.row_number().over(in_block)).groupBy(*LINK_KEY, "block", "island").agg(
        F.min("page_dt").alias("run_start"),
        F.max("page_dt").alias("run_end"),
        F.count(F.lit(1)).alias("captures"),
        F.min("seq").alias("first"),
        F.max("seq").alias("last"),
    )
    at_edge = (F.col("first") % RUN_BLOCK == 0) | (F.col("last") % RUN_BLOCK == RUN_BLOCK - 1)
    placed = runs.withColumn("part", F.when(at_edge, F.lit(-1)).otherwise(F.col("block")))
    in_part = Window.partitionBy(*LINK_KEY, "part").orderBy("first")
    begins = F.coalesce(F.lag("last").over(in_part) != F.col("first") - 1, F.lit(True))
    marked = placed.withColumn("begins", begins.cast("int"))
    return marked.withColumn("run", F.sum("begins").over(in_part)).groupBy(*LINK_KEY, "part", "run").agg(
        F.min("run_start").alias("run_start"),
        F.max("run_end").alias("run_end"),
        F.sum("captures").alias("captures"),
    ).drop("part", "run")


def time_on_top(enriched: DataFrame) -> DataFrame:
    per_capture = _timed(enriched).groupBy(*LINK_KEY, "page_dt").agg(F.max("is_top").alias("top"))
    return (
        per_capture.groupBy(*LINK_KEY)
        .agg(
            F.count_if(F.col("top")).alias("top_captures"),
            F.min(F.when(F.col("top"), F.col("page_dt"))).alias("first_top"),
            F.max(F.when(F.col("top"), F.col("page_dt"))).alias("last_top"),
            F.count(F.lit(1)).alias("all_captures"),
        )
        .where(F.col("top_captures") > 0)
    )


def headline_edits(enriched: DataFrame) -> DataFrame:
    """URLs whose headline changed, one row per (url, hed) version in order of first appearance."""
    pairs = (
        _timed(enriched).where(F.col("hed") != "")
        .groupBy(*LINK_KEY).agg(F.min("page_dt").alias("first_seen"), F.max("page_dt").alias("last_seen"))
    )
    by_url = Window.partitionBy("url")
    return (
        pairs.withColumn("versions", F.count(F.lit(1)).over(by_url).cast("int"))
        .where(F.col("versions") >= 2)
        .withColumn("version_no", F.row_number().over(by_url.orderBy("first_seen", "hed")).cast("int"))
        .select("url", "hed", "version_no", "first_seen", "last_seen", "versions")
    )


def headline_edit_timing(enriched: DataFrame) -> DataFrame:
    """Each new headline of a URL: minutes since the version before, and whether the story was and stayed on top.

    The URL's latest earlier capture is looked up within a day, and beyond it in
    a table with one row per URL and day, so that no task sorts all captures of a URL.
    """
    before = Window.partitionBy("url").orderBy("version_no")
    old = F.lag(F.struct("hed", "first_seen")).over(before)
    edits = stored(
        headline_edits(enriched).withColumn("old", old).where("version_no > 1")
        .select("url", "version_no", F.col("old.hed").alias("old_hed"), "hed", F.col("first_seen").alias("edited_at"),
                (F.timestamp_diff("SECOND", F.col("old.first_seen"), F.col("first_seen")) / 60.0).alias("minutes")),
        "headline-edits",
    )
    rows = _timed(enriched).where(F.col("hed") != "").join(edits.select("url"), "url", "left_semi")
    shown = stored(rows.groupBy("url", "page_dt").agg(F.max("is_top").alias("top")), "headline-captures")
    states = with_previous(shown, ["page_dt"], within=["url"]).select(
        "url", F.col("page_dt").alias("edited_at"),
        F.coalesce(F.col("top") & F.col("previous.top"), F.lit(False)).alias("on_top"),
    )
    return edits.join(states, ["url", "edited_at"]).select(*edits.columns, "on_top")


def url_variants(enriched: DataFrame) -> DataFrame:
    """Headlines seen with more than one URL, one row per (hed, url).

    A headline such as "NEXT >" can have a new URL on every capture, so its
    URLs are counted with partial sums and joined back, never gathered.
    """
    pairs = (
        _timed(enriched).where(F.col("hed") != "")
        .groupBy("hed", "url").agg(F.min("page_dt").alias("first_seen"), F.max("page_dt").alias("last_seen"))
    )
    variants = pairs.groupBy("hed").agg(F.count(F.lit(1)).cast("int").alias("variants")).where(F.col("variants") >= 2)
    return pairs.join(variants, "hed")


def snapshot_churn(enriched: DataFrame) -> DataFrame:
    """Links added, removed and kept between each capture and the one before it.

    Each (link, capture) pair is counted for its own capture and, as 'before',
    for the next one. What a link is at a capture follows from these two marks,
    so neither a link's history nor a capture's links are ever sorted in one task.
    """
    present = _timed(enriched).select(*LINK_KEY, "page_dt").distinct()
    seq = capture_sequence(present)
    mark = lambda ahead: F.struct((F.col("seq") + ahead).alias("seq"), F.lit(not ahead).alias("here"), F.lit(bool(ahead)).alias("before"))
    marks = present.join(seq, "page_dt").select(*LINK_KEY, F.inline(F.array(mark(0), mark(1))))
    states = marks.groupBy(*LINK_KEY, "seq").agg(F.max("here").alias("here"), F.max("before").alias("before"))
    changes = states.groupBy("seq").agg(
        F.count_if(F.col("here") & ~F.col("before")).alias("added"),
        F.count_if(~F.col("here") & F.col("before")).alias("removed"),
        F.count_if(F.col("here") & F.col("before")).alias("kept"),
    )
    prev = seq.select((F.col("seq") + 1).alias("seq"), F.col("page_dt").alias("prev_page_dt"))
    return seq.join(prev, "seq").join(changes, "seq").select("page_dt", "prev_page_dt", "added", "removed", "kept")


def front_page_changes(enriched: DataFrame) -> DataFrame:
    """Every URL that appeared, left, or changed its headlines or top state at a capture.

    As in ``snapshot_churn``, each capture's state is counted for itself and, as
    'before', for the next one, so nothing is sorted per URL or per capture.
    """
    state = F.struct(F.sort_array(F.collect_set("hed")).alias("heds"), F.max("is_top").alias("top"))
    states = stored(_timed(enriched).groupBy("page_dt", "url").agg(state.alias("state")), "page-states")
    seq = stored(capture_sequence(states), "captures")
    numbered = states.join(seq, "page_dt").select("url", "seq", "state")
    nothing = F.lit(None).cast(states.schema["state"].dataType)
    marks = numbered.select("url", "seq", F.col("state").alias("now"), nothing.alias("old")).union(
        numbered.select("url", F.col("seq") + 1, nothing, "state")
    )
    both = marks.groupBy("url", "seq").agg(F.max("now").alias("now"), F.max("old").alias("old"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("now").isNull(), "removed")
        .when(F.col("old.heds") != F.col("now.heds"), "edited")
        .when(F.col("now.top") & ~F.col("old.top"), "raised")
        .when(F.col("old.top") & ~F.col("now.top"), "lowered")
    )
    heds = lambda c: F.coalesce(f"{c}.heds", F.array().cast("array<string>")).alias(f"{c}_heds".replace("now", "new"))
    top = lambda c, name: F.coalesce(f"{c}.top", F.lit(False)).alias(name)
    return both.withColumn("change", change).where(F.col("change").isNotNull()).join(seq, "seq").select(
        "page_dt", "url", "change", heds("old"), heds("now"), top("old", "was_top"), top("now", "now_top")
    )


def story_survival(enriched: DataFrame, gap_hours: int = 24) -> DataFrame:
    """Share of links still on the page after each hour since they appeared, per half-year.

    A link's first unbroken run is its stay. Stays whose start falls in a gap of
    the captures are left out; those whose end does count until they were last seen.
    """
    runs = stored(link_presence_runs(enriched), "presence-runs")
    first = runs.groupBy(*LINK_KEY).agg(F.min(F.struct("run_start", "run_end")).alias("stay")).select("stay.*")
    captures = stored(with_previous(_timed(enriched).select("page_dt").distinct(), ["page_dt"]), "captures")
    seconds = lambda a, b: F.timestamp_diff("SECOND", F.col(a), F.col(b))
    order = captures.select(F.col("previous.page_dt").alias("earlier"), F.col("page_dt").alias("later"))
    order = order.where(seconds("earlier", "later") <= gap_hours * 3600)
    known = first.join(order.select(F.col("later").alias("run_start")), "run_start", "left_semi")
    ends = known.join(order.withColumnRenamed("earlier", "run_end"), "run_end", "left").select(
        half_label(F.col("run_start")).alias("half"),
        F.col("later").isNotNull().alias("ended"),
        F.coalesce(F.ceil(seconds("run_start", "later") / 3600), F.floor(seconds("run_start", "run_end") / 3600)).alias("hours"),
    )
    lengths = ends.groupBy("half", "hours").agg(F.count(F.lit(1)).alias("stays"), F.count_if("ended").alias("ended"))
    by_half = Window.partitionBy("half")
    at_risk = lengths.withColumn("at_risk", F.sum("stays").over(by_half.orderBy(F.desc("hours"))))
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_half.orderBy("hours"))
    return at_risk.where("ended > 0").select("half", "hours", "at_risk", "ended", left.alias("share_left"))


def churn_by_hour(churn: DataFrame) -> DataFrame:
    return churn.groupBy(F.hour("page_dt").alias("hour")).agg(
        F.count(F.lit(1)).alias("transitions"),
        F.avg("added").alias("avg_added"),
        F.avg("removed").alias("avg_removed"),
        F.avg(F.timestamp_diff("SECOND", F.col("prev_page_dt"), F.col("page_dt")) / 60.0).alias("avg_gap_minutes"),
    )


def new_links_per_day(enriched: DataFrame) -> DataFrame:
    """Links whose first appearance falls on each day, and how many were on top at that first capture."""
    per_capture = _timed(enriched).groupBy(*LINK_KEY, "page_dt").agg(F.max("is_top").alias("top"))
    first = per_capture.groupBy(*LINK_KEY).agg(F.min_by(F.struct("page_dt", "top"), "page_dt").alias("f"))
    return first.groupBy(F.to_date("f.page_dt").alias("day")).agg(
        F.count(F.lit(1)).alias("new_links"),
        F.count_if(F.col("f.top")).alias("new_top_links"),
    )


def daily_top_stories(enriched: DataFrame) -> DataFrame:
    tops = _timed(enriched).where(F.col("is_top"))
    return tops.groupBy(F.to_date("page_dt").alias("day"), *LINK_KEY).agg(
        F.min("page_dt").alias("first_top"),
        F.max("page_dt").alias("last_top"),
        F.count_distinct("page_dt").alias("top_captures"),
    )


def coverage_gaps(times: DataFrame, min_gap_hours: float = 24.0) -> DataFrame:
    """Consecutive distinct capture times (``page_dt``) more than ``min_gap_hours`` apart."""
    captures = times.where(F.col("page_dt").isNotNull()).distinct()
    gaps = with_previous(captures, ["page_dt"]).select(
        F.col("previous.page_dt").alias("gap_start"), F.col("page_dt").alias("gap_end")
    )
    seconds = F.timestamp_diff("SECOND", F.col("gap_start"), F.col("gap_end"))
    return gaps.where(seconds > min_gap_hours * 3600).select(
        "gap_start", "gap_end", (seconds / 3600.0).alias("gap_hours")
    )


def links_per_snapshot(timed_links: DataFrame) -> DataFrame:
    """Rows, distinct links and top rows per capture (NULL url or hed compare equal)."""
    per_link = timed_links.groupBy("page_dt", "url", "hed").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("is_top")).alias("top_rows")
    )
    return per_link.groupBy("page_dt").agg(
        F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("links"), F.sum("top_rows").alias("top_rows")
    )


def pages_processed(timed_links: DataFrame) -> DataFrame:
    return timed_links.groupBy(F.to_date("page_dt").alias("day")).agg(
        F.count_distinct("page_dt").alias("captures")
    )


# Reference SQL (DuckDB) over the view ``links``; ``enriched`` is the
# enriched-row query without its two free-valued identities.

_TIMED = f"WITH e AS ({_E}), t AS (SELECT * FROM e WHERE page_dt IS NOT NULL)"

LINK_LIFETIMES_SQL = f"""{_TIMED}
SELECT url, hed, min(page_dt) AS first_seen, max(page_dt) AS last_seen,
       count(DISTINCT page_dt) AS captures, count(DISTINCT CAST(page_dt AS DATE)) AS days, count(*) AS rows
FROM t GROUP BY url, hed"""

LINK_PRESENCE_RUNS_SQL = f"""{_TIMED},
caps AS (SELECT page_dt, row_number() OVER (ORDER BY page_dt) AS seq FROM (SELECT DISTINCT page_dt FROM t)),
p AS (SELECT DISTINCT url, hed, page_dt FROM t),
n AS (SELECT p.url, p.hed, p.page_dt, caps.seq - row_number() OVER (PARTITION BY p.url, p.hed ORDER BY caps.seq) AS island
      FROM p JOIN caps USING (page_dt))
SELECT url, hed, min(page_dt) AS run_start, max(page_dt) AS run_end, count(*) AS captures
FROM n GROUP BY url, hed, island"""

TIME_ON_TOP_SQL = f"""{_TIMED}
SELECT url, hed, count(DISTINCT page_dt) FILTER (WHERE is_top) AS top_captures,
       min(page_dt) FILTER (WHERE is_top) AS first_top, max(page_dt) FILTER (WHERE is_top) AS last_top,
       count(DISTINCT page_dt) AS all_captures
FROM t GROUP BY url, hed HAVING count(*) FILTER (WHERE is_top) > 0"""

HEADLINE_EDITS_SQL = f"""{_TIMED},
pairs AS (SELECT url, hed, min(page_dt) AS first_seen, max(page_dt) AS last_seen FROM t WHERE hed <> '' GROUP BY url, hed),
v AS (SELECT url, hed, CAST(row_number() OVER (PARTITION BY url ORDER BY first_seen, hed) AS INTEGER) AS version_no,
             first_seen, last_seen, CAST(count(*) OVER (PARTITION BY url) AS INTEGER) AS versions FROM pairs)
SELECT * FROM v WHERE versions >= 2"""

HEADLINE_EDIT_TIMING_SQL = f"""WITH v AS ({HEADLINE_EDITS_SQL}),
o AS (SELECT *, lag(hed) OVER w AS old_hed, lag(first_seen) OVER w AS old_seen FROM v
      WINDOW w AS (PARTITION BY url ORDER BY version_no)),
s AS (SELECT url, page_dt, bool_or(is_top) AS top FROM ({_E}) WHERE page_dt IS NOT NULL AND hed <> '' GROUP BY url, page_dt),
p AS (SELECT *, lag(top) OVER (PARTITION BY url ORDER BY page_dt) AS was_top FROM s)
SELECT o.url, version_no, old_hed, hed, first_seen AS edited_at, date_diff('second', old_seen, first_seen) / 60.0 AS minutes,
       coalesce(top AND was_top, false) AS on_top
FROM o JOIN p ON p.url = o.url AND p.page_dt = o.first_seen WHERE version_no > 1"""

URL_VARIANTS_SQL = f"""{_TIMED},
pairs AS (SELECT hed, url, min(page_dt) AS first_seen, max(page_dt) AS last_seen FROM t WHERE hed <> '' GROUP BY hed, url),
v AS (SELECT *, CAST(count(*) OVER (PARTITION BY hed) AS INTEGER) AS variants FROM pairs)
SELECT * FROM v WHERE variants >= 2"""

SNAPSHOT_CHURN_SQL = f"""{_TIMED},
p AS (SELECT DISTINCT page_dt, url, hed FROM t),
caps AS (SELECT page_dt, lag(page_dt) OVER (ORDER BY page_dt) AS prev FROM (SELECT DISTINCT page_dt FROM p)),
sizes AS (SELECT page_dt, count(*) AS n FROM p GROUP BY page_dt),
both_ AS (SELECT c.page_dt, count(*) AS k FROM caps c JOIN p cur ON cur.page_dt = c.page_dt
          JOIN p old ON old.page_dt = c.prev AND old.url = cur.url AND old.hed = cur.hed GROUP BY c.page_dt)
SELECT c.page_dt, c.prev AS prev_page_dt, s.n - coalesce(b.k, 0) AS added, sp.n - coalesce(b.k, 0) AS removed,
       coalesce(b.k, 0) AS kept
FROM caps c JOIN sizes s ON s.page_dt = c.page_dt JOIN sizes sp ON sp.page_dt = c.prev
LEFT JOIN both_ b ON b.page_dt = c.page_dt
WHERE c.prev IS NOT NULL"""

FRONT_PAGE_CHANGES_SQL = f"""{_TIMED},
s AS (SELECT page_dt, url, list_sort(list_distinct(list(hed))) AS heds, bool_or(is_top) AS top FROM t GROUP BY page_dt, url),
caps AS (SELECT page_dt, row_number() OVER (ORDER BY page_dt) AS seq FROM (SELECT DISTINCT page_dt FROM s)),
n AS (SELECT s.*, seq FROM s JOIN caps USING (page_dt)),
b AS (SELECT coalesce(n.seq, o.seq + 1) AS seq, coalesce(n.url, o.url) AS url, n.heds AS new_heds, o.heds AS old_heds, n.top AS nt, o.top AS ot
      FROM n FULL JOIN n o ON o.url = n.url AND o.seq = n.seq - 1),
c AS (SELECT *, CASE WHEN old_heds IS NULL THEN 'added' WHEN new_heds IS NULL THEN 'removed' WHEN old_heds <> new_heds THEN 'edited'
                     WHEN nt AND NOT ot THEN 'raised' WHEN ot AND NOT nt THEN 'lowered' END AS change FROM b)
SELECT page_dt, url, change, coalesce(old_heds, []) AS old_heds, coalesce(new_heds, []) AS new_heds,
       coalesce(ot, false) AS was_top, coalesce(nt, false) AS now_top
FROM c JOIN caps USING (seq) WHERE change IS NOT NULL"""

STORY_SURVIVAL_SQL = f"""WITH r AS ({LINK_PRESENCE_RUNS_SQL}),
f AS (SELECT min(run_start) AS a, min_by(run_end, run_start) AS z FROM r GROUP BY url, hed),
c AS (SELECT page_dt, lag(page_dt) OVER w AS before, lead(page_dt) OVER w AS after
      FROM (SELECT DISTINCT page_dt FROM ({_E}) WHERE page_dt IS NOT NULL) WINDOW w AS (ORDER BY page_dt)),
s AS (SELECT a, z, e.after, date_diff('second', z, e.after) <= 86400 AS ended
      FROM f JOIN c b ON b.page_dt = a AND date_diff('second', b.before, a) <= 86400 JOIN c e ON e.page_dt = z),
h AS (SELECT 'H' || CASE WHEN month(a) <= 6 THEN 1 ELSE 2 END || 'Y' || year(a) AS half, coalesce(ended, false) AS ended,
             CAST(CASE WHEN ended THEN ceil(date_diff('second', a, after) / 3600.0) ELSE floor(date_diff('second', a, z) / 3600.0) END AS BIGINT) AS hours
      FROM s),
g AS (SELECT half, hours, count(*) AS n, count(*) FILTER (WHERE ended) AS ended FROM h GROUP BY half, hours),
k AS (SELECT half, hours, CAST(sum(n) OVER (PARTITION BY half ORDER BY hours DESC) AS BIGINT) AS at_risk, ended FROM g)
SELECT half, hours, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY half ORDER BY hours) AS share_left
FROM k WHERE ended > 0"""

CHURN_BY_HOUR_SQL = f"""WITH churn AS ({SNAPSHOT_CHURN_SQL})
SELECT CAST(hour(page_dt) AS INTEGER) AS hour, count(*) AS transitions, avg(added) AS avg_added,
       avg(removed) AS avg_removed, avg(date_diff('second', prev_page_dt, page_dt) / 60.0) AS avg_gap_minutes
FROM churn GROUP BY 1"""

NEW_LINKS_PER_DAY_SQL = f"""{_TIMED},
f AS (SELECT url, hed, min(page_dt) AS first_dt FROM t GROUP BY url, hed),
tp AS (SELECT DISTINCT url, hed, page_dt FROM t WHERE is_top)
SELECT CAST(f.first_dt AS DATE) AS day, count(*) AS new_links, count(tp.url) AS new_top_links
FROM f LEFT JOIN tp ON tp.url = f.url AND tp.hed = f.hed AND tp.page_dt = f.first_dt
GROUP BY 1"""

DAILY_TOP_STORIES_SQL = f"""{_TIMED}
SELECT CAST(page_dt AS DATE) AS day, url, hed, min(page_dt) AS first_top, max(page_dt) AS last_top,
       count(DISTINCT page_dt) AS top_captures
FROM t WHERE is_top GROUP BY 1, url, hed"""

_SCAN_TIMED = f"WITH s AS (SELECT *, {_pdt('page_dt')} AS ts FROM links), st AS (SELECT * FROM s WHERE ts IS NOT NULL)"

COVERAGE_GAPS_SQL = f"""{_SCAN_TIMED},
o AS (SELECT ts, lead(ts) OVER (ORDER BY ts) AS nxt FROM (SELECT DISTINCT ts FROM st))
SELECT ts AS gap_start, nxt AS gap_end, date_diff('second', ts, nxt) / 3600.0 AS gap_hours
FROM o WHERE nxt IS NOT NULL AND date_diff('second', ts, nxt) > 86400"""

LINKS_PER_SNAPSHOT_SQL = f"""{_SCAN_TIMED},
r AS (SELECT ts, count(*) AS rows, count(*) FILTER (WHERE is_top) AS top_rows FROM st GROUP BY ts),
l AS (SELECT ts, count(*) AS links FROM (SELECT DISTINCT ts, url, hed FROM st) GROUP BY ts)
SELECT r.ts AS page_dt, r.rows, l.links, r.top_rows FROM r JOIN l USING (ts)"""

PAGES_PROCESSED_SQL = f"""{_SCAN_TIMED}
SELECT CAST(ts AS DATE) AS day, count(DISTINCT ts) AS captures FROM st GROUP BY 1"""
