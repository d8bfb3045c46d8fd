import os
import tempfile

import pyarrow.parquet as pq
import pytest

from conftest import assert_same_rows, duck
from linkscope.operators.classify import LINK_COUNTS_SQL
from linkscope.operators.fetches import FETCH_DEDUP_SQL
from linkscope.plans import pages, streams
from linkscope.sources.links import LINK_ROWS_SQL, LINK_SCHEMA
from linkscope.streaming import jobs, sinks

CASES = [
    (streams.streaming_link_counts, LINK_COUNTS_SQL),
    (streams.streaming_first_seen, jobs.FIRST_SEEN_SQL),
    (streams.streaming_half_year_sink, LINK_ROWS_SQL),
    (streams.streaming_fetch_dedup, FETCH_DEDUP_SQL),
    (streams.streaming_content_gate, jobs.CONTENT_GATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_final_state_matches_batch(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), duck(odd_dir, sql))


def _split(src: str, parts: int) -> tuple[str, list[str]]:
    """Cut one table into ``parts`` files, newest captures first, so rows arrive out of time order."""
    table = pq.read_table(src)
    order = sorted(range(table.num_rows), key=lambda i: str(table.column("page_dt")[i].as_py()), reverse=True)
    table = table.take(order)
    stage = tempfile.mkdtemp(prefix="linkscope-stream-src-")
    size = -(-table.num_rows // parts)
    files = []
    for k in range(parts):
        path = os.path.join(stage, f"part-{k}.parquet")
        pq.write_table(table.slice(k * size, size), path)
        files.append(path)
    return stage, files


def test_counts_survive_restart(spark, sf_small):
    src = os.path.join(sf_small, "links.parquet")
    stage, files = _split(src, 4)
    live = tempfile.mkdtemp(prefix="linkscope-stream-in-")
    out, ckpt = tempfile.mkdtemp(prefix="linkscope-stream-out-") + "/o", tempfile.mkdtemp(prefix="linkscope-ck-") + "/c"
    schema = spark.read.parquet(src).schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(live)
        jobs.run_update(jobs.link_counts_stream(stream.select(*LINK_SCHEMA.fieldNames())), ["url", "hed"], out, ckpt)

    for f in files[:2]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    run()
    for f in files[2:]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    run()
    got = jobs.latest_rows(spark, out, ["url", "hed"], ["url", "hed", "link_count"])
    assert_same_rows(got, duck(sf_small, LINK_COUNTS_SQL))


def test_readers_need_few_folders_of_a_long_log():
    assert sinks.covering_batches(0, 9) == [8, 7]
    assert sinks.covering_batches(56, 63) == [62, 61, 60, 59, 58, 57, 56]
    assert sinks.covering_batches(0, 64) == [63]
    assert max(len(sinks.covering_batches(0, n)) for n in range(8**4)) == 28


def test_log_keeps_the_latest_row_of_every_key(spark, tmp_path):
    """Batches past two merges, one of them replayed; keys may be NULL and skip batches."""
    write, expected = sinks.changelog_writer(str(tmp_path / "log"), ["key"]), {}
    for batch_id in [*range(8), 7, *range(8, 17)]:
        rows = {None if k == 2 else k: batch_id for k in range(20) if (k + batch_id) % 5 == 0 or k == 3 + batch_id}
        write(spark.createDataFrame(list(rows.items()), "key int, value int").coalesce(1), batch_id)
        expected |= rows
    found = sinks.latest_rows(spark, str(tmp_path / "log"), ["key"], ["key", "value"]).collect()
    assert sorted(map(str, found)) == sorted(f"Row(key={k}, value={v})" for k, v in expected.items())


def test_snapshot_ingest_matches_batch_extraction(spark, sf_mid):
    cols = ["page_dt", "url", "hed", "is_top", "is_splash", "half"]
    streamed = streams.streaming_snapshot_ingest(spark, sf_mid).select(*cols)
    batch = pages.page_links(spark, sf_mid).select(*cols)
    assert batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_a_retry_with_a_smaller_id_replaces_the_links_of_the_first_to_arrive(spark):
    """Stored rows made up for the test: page a was fetched again, page b again without links."""
    stored = [("a", 7, "late"), ("a", 3, "early"), ("a", 3, "early"), ("b", 9, "dropped"), ("b", 2, None), ("c", 5, "only")]
    rows = spark.createDataFrame(stored, "snapshot_url string, fetch_id long, url string")
    assert sorted(r.url for r in jobs.chosen_links(rows).collect()) == ["early", "early", "only"]
