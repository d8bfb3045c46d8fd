import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from linkscope.functions.urls import url_host
from linkscope.operators import cleaning
from linkscope.plans import links as jobs


@pytest.mark.parametrize("job,sql", [
    (jobs.clean_urls, cleaning.CLEANED_LINKS_SQL),
    (jobs.link_hosts, cleaning.LINK_HOSTS_SQL),
    (jobs.stop_domain_links, cleaning.STOP_DOMAIN_LINKS_SQL),
])
def test_against_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid), duck(sf_mid, sql))


def test_enrich_matches_sql_and_ids(spark, sf_mid):
    got = jobs.enrich_links(spark, sf_mid)
    assert_same_rows(got.drop("link_id", "link_instance_id"), duck(sf_mid, cleaning.ENRICHED_LINKS_SQL))
    assert got.select("link_instance_id").distinct().count() == got.count()
    pairs = got.select("url", "hed").distinct().count()
    assert got.select("link_id").distinct().count() == pairs
    assert got.select("link_id", "url", "hed").distinct().count() == pairs


# Made-up URLs shaped like the awkward hrefs of archived pages.
URL_CASES = [
    ("http://www.TheNation.com", "www.thenation.com"),
    ("http://a.example/x|y", "a.example"),
    ("http://a.example/x?q=a b", "a.example"),
    ("http://a.example/x\n", "a.example"),
    ("https://u:p@Host.example:8080/x", "host.example"),
    ("top", "BAD URL"), ("/rel", "BAD URL"), ("//a.example/x", "BAD URL"), ("", "BAD URL"), (None, "BAD URL"),
    ("ttp://a.example", "BAD URL"), ("rtsp://a.example/x", "BAD URL"), ("JavaScript:void(0)", "BAD URL"),
    ("http://a.example:abc/", "BAD URL"),
    ("MAILTO:x@y.example", ""), ("file:///tmp/x", ""), ("http:/one.example", ""),
    ("http://a_b.example/", "a_b.example"),
    ("http://a@b@c.example/", ""),
    ("url:HTTP://X.example", "x.example"),
    ("http://[::1]:80/x", "[::1]"),
]


def test_url_host_cases(spark):
    df = spark.createDataFrame(URL_CASES, "url string, expected string")
    rows = df.select("url", "expected", url_host(F.col("url")).alias("host")).collect()
    bad = [(r.url, r.expected, r.host) for r in rows if r.expected != r.host]
    assert not bad


def test_clean_rules(spark):
    rows = [(" mailto:x",), ("MAILTO:x",), ("mailto:x",), ("javascript:1",), ("<A HREF=",), ("hhttp://a",),
            ("tp://a",), ("p://a",), ("ttp://a",), (" tp://a",), ("\thttp://a ",), (None,)]
    df = spark.createDataFrame([("2010-01-01 00:00:00", u, None, False, False, "H1Y2010") for (u,) in rows],
                               "page_dt string, url string, hed string, is_top boolean, is_splash boolean, half string")
    got = sorted(r.url for r in cleaning.clean_urls(df).collect())
    assert got == sorted(["mailto:x", "MAILTO:x", "http://a", "http://a", "http://a", "ttp://a", "tp://a", "\thttp://a"])
    assert {r.hed for r in cleaning.clean_urls(df).collect()} == {""}


def test_case_edits_equals_levenshtein(spark, sf_mid):
    from linkscope.operators.classify import case_edits
    from linkscope.plans.inputs import cleaned
    # Made-up headlines with case changes, non-ASCII letters and a length-changing lower case.
    extra = spark.createDataFrame([("ÀBC déF",), ("İstanbul",), ("ΣΑΣ",), ("",), ("abc",), ("A\nB",), ("𐐀x",)], "hed string")
    heds = cleaned(spark, sf_mid).select("hed").distinct().unionByName(extra)
    bad = heds.where(case_edits(F.col("hed")) != F.levenshtein("hed", F.lower("hed")))
    assert bad.count() == 0


def test_link_ids_separate_fields(spark):
    from linkscope.functions.ids import legacy_link_id, link_id

    # Made-up pairs whose concatenations are equal.
    df = spark.createDataFrame([("ab", "c"), ("a", "bc")], "hed string, url string")
    ids = df.select(link_id(F.col("hed"), F.col("url")).alias("new"), legacy_link_id(F.col("hed"), F.col("url")).alias("old")).collect()
    assert ids[0].new != ids[1].new
    assert ids[0].old == ids[1].old
