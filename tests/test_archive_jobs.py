"""Numbers for links, the crawler's work list and the whole archive; all rows are made up for the tests."""

import datetime as dt

from linkscope.operators import classify, dictionary

INDEX = "fetch_id long, day date, fetched_at timestamp_ntz, http_status int, html binary"


def test_link_numbers_are_dense_and_stay(spark):
    rows = [(f"u{i % 40}", f"h{i % 7}", f"H{1 + i % 2}Y{2010 + i % 3}") for i in range(300)]
    table = lambda some: spark.createDataFrame(some, "url string, hed string, half string").repartition(6)
    first = dictionary.extended(None, table(rows)).cache()
    year = lambda half: (half[3:], half[:2])
    firsts = {k: min((h for *key, h in rows if tuple(key) == k), key=year) for k in {r[:2] for r in rows}}
    found = sorted(first.collect(), key=lambda r: r.link_no)
    assert [r.link_no for r in found] == list(range(1, len(firsts) + 1))
    assert [year(r.first_half) for r in found] == sorted(map(year, firsts.values()))
    assert all(r.first_half == firsts[r.url, r.hed] and r.rows == [x[:2] for x in rows].count((r.url, r.hed)) for r in found)
    newer = [("u0", "h0", "H1Y2020"), ("new", "b", "H2Y2020"), ("new", "a", "H1Y2020")]
    more = {(r.url, r.hed): r for r in dictionary.extended(first, table(newer)).collect()}
    assert all((more[r.url, r.hed].link_no, more[r.url, r.hed].first_half) == (r.link_no, r.first_half) for r in found)
    assert [more["new", h].link_no - len(found) for h in "ab"] == [1, 2]
    assert more["u0", "h0"].rows == [x[:2] for x in rows].count(("u0", "h0")) + 1


def test_typed_rows_are_not_sorted(spark, capsys):
    rows = spark.createDataFrame([("u", "h")] * 3 + [("v", "h")], "url string, hed string")
    typed = classify.classify_rows(rows)
    typed.explain()
    assert "SortMergeJoin" not in capsys.readouterr().out and typed.count() == 4


def test_link_rows_are_counted_before_anything_is_sorted(spark, capsys):
    rows = spark.createDataFrame([("u", "h", "H2Y2009"), ("u", "h", "H1Y2010"), ("u", "h", "H1Y2010")], "url string, hed string, half string")
    entries = dictionary.link_entries(rows)
    entries.explain()
    aggregates = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line]
    assert "HashAggregate" in aggregates[-1]
    assert [tuple(r) for r in entries.collect()] == [("u", "h", "H2Y2009", 3)]
