"""Archives are read back as they were written; the pages are made up for the tests."""

import gzip
from hashlib import sha1

import pytest

from linkscope.llm.web_archive import payload_chunks, read_archives, read_record, write_archives

LONG, OTHER = "é<p>\r\n\r\nWARC/1.1\r\n" * 120, "x" * 999
PAGES = [
    (1, "http://a.example/ \r\nWARC-Type: revisit", LONG), (9, None, LONG), (5, "http://b.example/é", LONG), (5, "http://b.example/é", LONG),
    (2, "u", OTHER), (3, "u", OTHER), (4, "u", "y" * 1000), (6, "u", None), (7, "", ""), (1 << 60, "u", "y" * 1001),
    (None, "u", "z" * 1000), (None, "u", "z" * 1000),
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string")
    return write_archives(payload_chunks(pages.repartition(3), chunk_bytes=64), str(tmp_path_factory.mktemp("warc"))).cache()


@pytest.mark.parametrize("chunk_bytes", [1, 7, 100_000])
def test_pages_are_read_back_in_chunks(index, chunk_bytes):
    payloads, ends = {}, []
    for r in sorted(read_archives(index.select("file").distinct(), chunk_bytes=chunk_bytes).collect(), key=lambda r: r.chunk):
        so_far = payloads[r.page_id, r.record_type] = payloads.get((r.page_id, r.record_type), b"") + (r.data or b"")
        if r.record_type == "response" and r.page_id is not None:
            assert (r.payload_bytes, r.payload_digest) == (len(so_far), sha1(so_far).hexdigest())
        if r.is_last:
            ends.append((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to))
    whole = [(i, (html or "").encode()) for i, _, html in PAGES]
    assert sorted(ends, key=str) == sorted(
        ((str(i), len(data), sha1(data).hexdigest(), *(("revisit", 9) if data == LONG.encode() and i != 9 else ("response", None))) for i, data in whole),
        key=str,
    )
    assert payloads[9, "response"] == LONG.encode() and payloads[5, "revisit"] == b""


def test_a_record_is_found_by_its_offset(index):
    place = index.where("page_id = 9").first()
    with open(place.file.removeprefix("file:"), "rb") as archive:
        archive.seek(place.offset)
        with gzip.GzipFile(fileobj=archive) as source:
            assert b"".join(row[5] for row in read_record(source)) == LONG.encode()


def test_damage_is_noticed(index, tmp_path):
    place = index.where("page_id = 4").first()
    plain = gzip.open(place.file.removeprefix("file:")).read().replace(b"yyyy", b"yyyx")
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(plain))
    files = index.sparkSession.createDataFrame([(str(tmp_path / "damaged.warc.gz"),)], "file string")
    with pytest.raises(Exception, match="damaged payload"):
        read_archives(files).collect()


def test_no_pages_make_no_archive(spark, tmp_path):
    empty = write_archives(payload_chunks(spark.createDataFrame([], "page_id long, url string, html string")), str(tmp_path))
    assert empty.count() == 0 and read_archives(empty).count() == 0
