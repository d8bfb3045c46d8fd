"""Approximate and Python-checked queries against exact brute-force results."""

import bisect

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from linkscope.operators.cleaning import ENRICHED_LINKS_SQL
from linkscope.plans import analytics, classify, crawl


@pytest.fixture(scope="module")
def enriched_rows(sf_mid):
    return duck(sf_mid, ENRICHED_LINKS_SQL)


def _rank_ok(sorted_vals, value, p, slack):
    lo = bisect.bisect_left(sorted_vals, value)
    hi = bisect.bisect_right(sorted_vals, value)
    target = p * len(sorted_vals)
    return hi > lo and (lo - slack <= target <= hi + slack)


def test_distinct_estimates(spark, sf_mid, enriched_rows):
    exact = enriched_rows.groupby("half").agg(
        links=("url", lambda s: len(set(zip(enriched_rows.loc[s.index, "hed"], s)))),
        hosts=("host", "nunique"))
    got = {r.half: r for r in analytics.approx_distinct_links_by_half(spark, sf_mid).collect()}
    assert set(got) == set(exact.index)
    for half, row in exact.iterrows():
        assert abs(got[half].approx_links - row.links) <= 0.05 * row.links
        assert abs(got[half].approx_hosts - row.hosts) <= 0.05 * row.hosts


def test_headline_length_quantiles(spark, sf_mid, enriched_rows):
    rows = enriched_rows[enriched_rows.hed != ""]
    got = {r.half: r for r in analytics.approx_hed_length_quantiles(spark, sf_mid).collect()}
    for half, group in rows.groupby("half"):
        lengths = sorted(group.hed.map(len))
        r = got[half]
        assert r.n == len(lengths)
        for p, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert _rank_ok(lengths, v, p, 0.01 * len(lengths))


def test_link_count_quantiles(spark, sf_mid):
    counts = sorted(r.link_count for r in classify.link_counts(spark, sf_mid).collect())
    r = analytics.approx_link_count_quantiles(spark, sf_mid).first()
    assert r.links == len(counts) and r.max_count == counts[-1]
    for p, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99), (0.999, r.q999)):
        assert _rank_ok(counts, v, p, 0.001 * len(counts))


def test_heavy_hosts(spark, sf_mid, enriched_rows):
    got = {(r.half, r.host): r for r in analytics.approx_top_hosts(spark, sf_mid).collect()}
    for half, group in enriched_rows.groupby("half"):
        total = len(group)
        for host, n in group.host.value_counts().items():
            if n >= 0.01 * total:
                r = got[(half, host)]
                assert abs(r.approx_rows - n) <= 0.005 * total and r.half_rows == total
            elif n < 0.005 * total:
                assert (half, host) not in got


def test_utf8_check(spark, sf_mid):
    import datetime as dt
    import re

    def strict(b):
        try:
            b.decode("utf-8", errors="strict")
            return True
        except UnicodeDecodeError:
            return False

    snaps = spark.read.parquet(f"{sf_mid}/snapshots.parquet").select("snapshot_url", "html").collect()
    expected = {}
    for url, html in snaps:
        if html is None or len(html) == 0:
            continue
        m = re.fullmatch(r"(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})\.htm", url.rsplit("/", 1)[-1])
        year = None
        if m:
            try:
                year = dt.datetime(*map(int, m.groups())).year
            except ValueError:
                year = None
        b, u = expected.get(year, (0, 0))
        expected[year] = (b + 1, u + strict(bytes(html)))
    got = {r.year: (r.bodies, r.utf8_bodies, r.other_bodies) for r in crawl.body_encoding_check(spark, sf_mid).collect()}
    assert got == {y: (b, u, b - u) for y, (b, u) in expected.items()}


def test_utf8_edge_bytes(spark):
    # Made-up byte strings: overlong form, surrogate, above U+10FFFF, valid two- and four-byte forms.
    cases = [b"\xc0\x80", b"\xed\xa0\x80", b"\xf4\x90\x80\x80", b"\xc3\xa9", b"\xf0\x9f\x98\x80", b"ascii"]
    df = spark.createDataFrame([(c,) for c in cases], "html binary")
    got = [r.v for r in df.select(F.is_valid_utf8(F.col("html").cast("string")).alias("v")).collect()]
    assert got == [False, False, False, True, True, True]


LINK_FEATURES_SQL = f"""
WITH c AS (SELECT * FROM ({ENRICHED_LINKS_SQL})), n AS (SELECT url, hed, count(*) AS link_count FROM c GROUP BY url, hed)
SELECT c.page_dt, c.url, c.hed, n.link_count, CAST(length(c.url) AS INTEGER) AS url_length,
       CAST(length(c.hed) AS INTEGER) AS hed_length, length(c.url) * length(c.hed) AS length_product
FROM c JOIN n USING (url, hed)"""


def test_link_features(spark, sf_mid):
    got = classify.link_features(spark, sf_mid)
    assert_same_rows(got.drop("hed_upper_share"), duck(sf_mid, LINK_FEATURES_SQL))
    assert got.where((F.col("hed_length") == 0) != F.col("hed_upper_share").isNull()).count() == 0
