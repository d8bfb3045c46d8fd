import datetime as dt
import random

from pyspark.sql import functions as F

from linkscope.operators import history
from linkscope.operators.ordering import with_previous, with_running_sum


def test_order_over_days_equals_one_list(spark):
    pick = random.Random(7)
    start = dt.datetime(2011, 2, 27, 20)
    rows = sorted({(start + dt.timedelta(hours=pick.randrange(400)), f"u{pick.randrange(3)}") for _ in range(120)})
    df = spark.createDataFrame(rows, "at timestamp_ntz, name string").repartition(5)
    got = sorted((r.at, r.name, r.previous and tuple(r.previous)) for r in with_previous(df, ["at", "name"]).collect())
    assert got == [(*row, before) for row, before in zip(rows, [None, *rows])]
    summed = with_running_sum(df, ["at", "name"], F.length("name"), "total").collect()
    assert sorted(r.total for r in summed) == [2 * (i + 1) for i in range(len(rows))]


def test_runs_join_at_block_edges(spark, monkeypatch):
    monkeypatch.setattr(history, "RUN_BLOCK", 4)
    pick = random.Random(3)
    times = [dt.datetime(2012, 1, 1) + dt.timedelta(hours=7 * i) for i in range(30)]
    held = {"always": set(range(30)), "often": {i for i in range(30) if pick.random() < 0.8}, "rare": {4, 8, 9, 29}}
    rows = [(url, "", times[i]) for url, at in held.items() for i in at]
    expected = set()
    for url, at in held.items():
        for i in at:
            if i - 1 not in at:
                n = next(n for n in range(1, 31) if i + n not in at)
                expected.add((url, times[i], times[i + n - 1], n))
    found = history.link_presence_runs(spark.createDataFrame(rows, "url string, hed string, page_dt timestamp_ntz"))
    assert sorted((r.url, r.run_start, r.run_end, r.captures) for r in found.collect()) == sorted(expected)
