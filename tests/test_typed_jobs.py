"""Jobs that follow from the typed links, recounted with pandas from the tables they are built on."""

import pandas as pd
import pytest

from linkscope.operators import classify as operators
from linkscope.plans import analytics, classify, pages

KEY = ["url", "hed"]


def year_first(half):
    return half[3:], half[:2]


@pytest.fixture(scope="module")
def typed(spark, sf_small):
    return classify.classified_links(spark, sf_small).toPandas()


def test_preview_is_the_head_of_the_sorted_rows(spark, sf_small, typed):
    order = ["page_dt", *KEY, "is_top", "is_splash", "half"]
    columns = [*order, "host", "link_type"]
    head = typed.sort_values(order, na_position="first", kind="stable").head(5)[columns]
    found = classify.classified_preview(spark, sf_small).toPandas()[columns]
    pd.testing.assert_frame_equal(found, head.reset_index(drop=True))


def test_directory_and_shares_follow_from_the_types(spark, sf_small, typed):
    longs = typed[typed.link_type == "l"]
    life = analytics.link_lifetimes(spark, sf_small).toPandas().set_index(KEY)
    found = classify.long_term_directory(spark, sf_small).toPandas().set_index(KEY)
    assert len(found) and set(found.index) == set(longs.set_index(KEY).index)
    assert found.host.to_dict() == longs.drop_duplicates(KEY).set_index(KEY).host.to_dict()
    assert found.captures.dropna().to_dict() == life.captures[life.index.isin(found.index)].to_dict()
    shares = classify.link_type_share_by_half(spark, sf_small).toPandas().set_index("half")
    for half, rows in typed.groupby("half"):
        is_long = rows.link_type == "l"
        links = [len(rows[side].drop_duplicates(KEY)) for side in (is_long, ~is_long)]
        assert shares.loc[half].tolist() == [len(rows), is_long.sum(), (~is_long).sum(), *links, pytest.approx(is_long.mean())]


def test_stability_counts_the_types_of_each_half(spark, sf_small):
    by_half = classify.link_types_by_half(spark, sf_small).toPandas()
    expected = {}
    for key, rows in by_half.groupby(KEY):
        if len(rows) > 1:
            n, halves = (rows.link_type == "l").sum(), sorted(rows.half, key=year_first)
            expected[key] = (len(rows), n, 0 < n < len(rows), halves[0], halves[-1])
    found = classify.link_type_stability(spark, sf_small).toPandas().set_index(KEY)
    assert expected and {k: tuple(v) for k, v in zip(found.index, found.itertuples(index=False))} == expected


def test_correction_moves_mixed_case_headlines(spark, monkeypatch):
    model = operators.LinkModel((1.0, 0.0, 0.0), (0.0, 0.5, 0.5))  # links with many rows are long-term
    monkeypatch.setattr(operators, "fit_link_model", lambda points: model)
    links = [("http://a", "UPPER"), ("http://b", "Mixed"), ("http://FrontPage", "Self"), ("http://x/buycytotec", "Kept"), ("http://x/buycytotec/", "Moved")]
    rows = spark.createDataFrame([x for x in links for _ in range(99)] + [("http://c", "Rare")], "url string, hed string")
    found = {(r.hed, r.link_count): r.outcome for r in operators.corrected_links(rows).collect()}
    assert found == {("Mixed", 99): "moved", ("Self", 99): "kept_self", ("Kept", 99): "kept_pattern", ("Moved", 99): "moved"}


def test_discovered_snapshots_are_limited_and_scanned(spark, sf_small):
    found = pages.snapshot_discovery(spark, sf_small).toPandas()
    some = pages.snapshot_limit(spark, sf_small, 2).toPandas()
    first = found.sort_values(["day", "page_dt", "snapshot_url"]).groupby("day").head(2)
    assert len(first) < len(found) and set(some.snapshot_url) == set(first.snapshot_url) and len(some) == len(first)
    stored = spark.read.parquet(f"{sf_small}/snapshots.parquet").where("http_status = 200 AND length(html) > 0").toPandas()
    best = stored.assign(url=stored.snapshot_url.str.replace("HTTP://WWW", "http://www")).groupby("url").fetch_id.min()
    scanned = pages.snapshot_scan(spark, sf_small).toPandas()
    assert len(scanned) == len(found) and set(scanned.body_status) == {"found", "missing"}
    for row in scanned.itertuples():
        assert (row.body_status == "found") == (row.snapshot_url in best.index)
        assert row.body_status == "missing" or row.fetch_id == best[row.snapshot_url]
    anchors = pages.extract_anchors(spark, sf_small).toPandas().groupby("snapshot_url").pos
    assert (anchors.max() + 1 == anchors.count()).all() and set(anchors.groups) <= set(stored.snapshot_url)
