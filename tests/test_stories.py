"""Stories, edits and keywords on small link tables; all links are made up for the tests."""

import datetime as dt
import math
import random

import pytest

from linkscope.operators.feature_sets import points_of, silhouette, two_centres
from linkscope.operators.history import front_page_changes, headline_edit_timing, story_survival
from linkscope.operators.keywords import headline_keywords_by_half
from linkscope.operators.stories import story_threads

ROWS = "page_dt timestamp_ntz, url string, hed string, is_top boolean, is_self_link boolean, half string"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2012, 6, 30, 22) + dt.timedelta(minutes=minute)


def links(spark, rows):
    """``rows`` of (minute, url, hed) with an optional top flag."""
    full = [(at(m) if m is not None else None, url, hed, any(top), False, "H1Y2012") for m, url, hed, *top in rows]
    return spark.createDataFrame(full, ROWS)


def test_a_long_chain_is_one_story(spark):
    numbers = list(range(500))
    random.Random(1).shuffle(numbers)
    chain = [(i, f"u{n}", f"h{m}") for i, (a, b) in enumerate(zip(numbers, numbers[1:])) for n, m in ((a, a), (a, b))]
    found = story_threads(links(spark, [*chain, (7, "z", "alone")])).collect()
    assert {(r.story, r.story_links) for r in found} == {("u0" if numbers[-1] else "u1", 998), ("z", 1)}
    assert {(r.story_first_seen, r.story_last_seen) for r in found} == {(at(0), at(498)), (at(7), at(7))}


def test_a_very_common_headline_joins_its_links(spark):
    rows = [(i, f"u{i:04}", "NEXT >") for i in range(3000)] + [(1, "u2999", "other"), (2, "v", "NEXT > "), (3, "v", "Other")]
    found = story_threads(links(spark, rows)).collect()
    assert len(found) == 3003
    assert {(r.story, r.story_links) for r in found} == {("u0000", 3001), ("v", 2)}


def test_links_without_text_or_time_take_no_part(spark):
    assert story_threads(links(spark, [(None, "a", "b"), (1, "", "b"), (1, "a", "")])).count() == 0


def test_edit_timing_looks_at_the_capture_before_the_edit(spark):
    rows = [
        (0, "a", "one", 1), (130, "a", "one", 1), (130, "a", "one", 0), (150, "a", "two", 1),  # across midnight
        (155, "a", "one", 1), (160, "a", "three", 0), (170, "a", "four", 1),
        (5, "b", "x", 1), (5, "b", "y", 1),  # both from the start
        (5, "c", "x", 1), (9, "c", "x", 0), (9, "c", "", 1), (11, "c", "y", 1),
        (5, "d", "x", 1),
    ]
    found = {(r.url, r.version_no): (r.old_hed, r.hed, r.edited_at, r.minutes, r.on_top) for r in headline_edit_timing(links(spark, rows)).collect()}
    assert found == {
        ("a", 2): ("one", "two", at(150), 150.0, True),
        ("a", 3): ("two", "three", at(160), 10.0, False),
        ("a", 4): ("three", "four", at(170), 10.0, False),
        ("b", 2): ("x", "y", at(5), 0.0, False),
        ("c", 2): ("x", "y", at(11), 6.0, False),
    }


def test_keywords_count_links_and_know_all_scripts(spark):
    rows = [("H1Y2012", "Été 24 в Москве"), ("H1Y2012", "ÉTÉ été"), ("H1Y2012", "42"), ("H2Y2012", "été"), ("H2Y2012", "x")]
    table = spark.createDataFrame([(h, hed, str(i % 4)) for i, (h, hed) in enumerate([*rows, rows[0]])], "half string, hed string, url string")
    found = {(r.half, r.word): (r.links, r.other_links, r.keyness) for r in headline_keywords_by_half(table).collect()}
    assert set(found) == {("H1Y2012", w) for w in ("été", "в", "москве")} | {("H2Y2012", w) for w in ("été", "x")}
    ratio = lambda a, b, n, m: 2 * sum(k * math.log(k / (s * (a + b) / (n + m))) for k, s in ((a, n), (b, m)) if k)
    assert found["H1Y2012", "été"] == (3, 1, pytest.approx(ratio(3, 1, 4, 2), abs=6e-4))
    assert found["H2Y2012", "été"] == (1, 3, pytest.approx(-ratio(1, 3, 2, 4), abs=6e-4))
    assert found["H2Y2012", "x"] == (1, 0, pytest.approx(ratio(1, 0, 2, 4), abs=6e-4))


def test_silhouette_equals_comparing_all_pairs(spark):
    rng = random.Random(8)
    made = [(rng.randint(1, 9), rng.randint(5, 60), rng.randint(0, 40)) for _ in range(60)] + [(500, 20, 9)] * 5
    points = points_of(spark.createDataFrame(made, "link_count long, url_length int, hed_length int"), ["link_count", "url_length", "hed_length"])
    long, short = two_centres(points)
    assert long[0] > short[0]
    xs = [[v / sum(row) for v in row] for row in made]
    apart = lambda p, q: sum((a - b) ** 2 for a, b in zip(p, q))
    side = [apart(x, long) < apart(x, short) for x in xs]
    scores = []
    for i, x in enumerate(xs):
        own = [apart(x, y) for j, y in enumerate(xs) if side[j] == side[i] and j != i]
        other = [apart(x, y) for j, y in enumerate(xs) if side[j] != side[i]]
        a, b = sum(own) / max(1, len(own)), sum(other) / len(other)
        scores.append((b - a) / max(a, b) if own and max(a, b) else 0)
    n, mean = silhouette(points, long, short)
    assert n == 65 and mean == pytest.approx(sum(scores) / 65, abs=1e-9)
    assert two_centres(points.limit(1)) is None and two_centres(points.limit(0)) is None


def test_survival_leaves_out_unknown_starts_and_counts_unknown_ends(spark):
    hours = [0, 1, 3, 5, 40, 41, 42, 43]  # a gap of more than a day after the fourth capture
    seen = {"always": hours, "new": [1, 3], "late": [3, 5], "short": [1], "after gap": [40], "back": [41, 43], "last": [42, 43]}
    rows = [(60 * h - 1320, url, "h") for url, at_hours in seen.items() for h in at_hours]  # from 00:00 on 30 June
    found = {(r.half, r.hours): (r.at_risk, r.ended, pytest.approx(r.share_left)) for r in story_survival(links(spark, rows)).collect()}
    # Stays that count: short 2 h, new 4 h, back 1 h; late (2 h) and last (1 h) end unseen.
    assert found == {("H1Y2012", 2): (3, 1, 2 / 3), ("H1Y2012", 4): (1, 1, 0.0), ("H2Y2012", 1): (2, 1, 0.5)}


def test_changes_rebuild_the_page(spark):
    rng = random.Random(12)
    rows = [(30 * i, f"u{rng.randrange(5)}", rng.choice(["", "a", "b"]), rng.random() < 0.5) for i in range(12) for _ in range(rng.randrange(7) + 1)]
    changes = sorted(front_page_changes(links(spark, rows)).collect(), key=lambda r: r.page_dt)
    state = {}
    for minute in sorted({r[0] for r in rows}):
        for c in changes:
            if c.page_dt == at(minute):
                assert state.get(c.url, ([], False)) == (c.old_heds, c.was_top)
                state[c.url] = (c.new_heds, c.now_top)
        now = {url: (sorted({h for m, u, h, _ in rows if (m, u) == (minute, url)}), any(t for m, u, _, t in rows if (m, u) == (minute, url)))
               for m, url, *_ in rows if m == minute}
        assert {u: s for u, s in state.items() if s[0]} == now
