"""Web pages in WARC archives, moved as a table of chunks so that no task holds a whole record.

A payload travels as rows of a record and a chunk number, on the way into an
archive and out of it. Chunks read back carry the size and SHA-1 digest of the
payload up to their end, so the last one proves the whole. Of large equal
payloads only the one with the largest page id is stored, and the others revisit it.

Every record is a gzip member of its own, so it can be read by its offset alone.
"""

from __future__ import annotations

import base64
import gzip
import uuid
import zlib
from collections.abc import Iterator
from hashlib import sha1
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.files import open_store
from linkscope.llm.streams import map_rows
from linkscope.llm.tables import read, stored
from linkscope.session import work_dir

CHUNK_BYTES = 1 << 20
#: Smaller payloads are stored each, as a reference would save little.
SMALLEST_SHARED = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID = "urn:x-page:"
INDEX = "file string, offset long, page_id long"
CHUNKS = (
    "page_id long, url string, record_type string, refers_to long, chunk int, data binary, "
    "payload_bytes long, payload_digest string, is_last boolean"
)


def record_head(page_id: int | None, url: str | None, size: int, digest: str, original: int | None) -> bytes:
    """Everything before the payload: the WARC header and the HTTP header with the payload's size."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    name = lambda i: f"<{PAGE_ID}{'' if i is None else i}>"
    revisit = original is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": "1970-01-01T00:00:00Z",  # the pages carry no time of capture
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": PROFILE if revisit else None,
        "WARC-Refers-To": name(original) if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else size),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n{http}".encode()


def payload_chunks(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``pages`` (``page_id, url, html``) as chunk rows in record order, with what a record's header needs.

    ``original`` is the page that a revisit refers to; a revisit has one chunk without data.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    known = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"size": F.octet_length("payload").cast("long"), "digest": F.sha1("payload"), "check": F.xxhash64("payload")}
    )
    same = ["digest", "size", "check"]
    copies = known.where(F.col("size") >= SMALLEST_SHARED).groupBy(*same).agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
    marked = known.join(stored(copies.where("n > 1").drop("n"), "archive-copies"), same, "left")
    original = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    data = F.when(original.isNotNull(), F.array(F.lit(None).cast("binary"))).otherwise(
        F.transform(
            F.sequence(F.lit(0), F.floor(F.greatest(F.col("size") - 1, F.lit(0)) / chunk_bytes).cast("int")),
            lambda i: F.substring(F.col("payload"), i * chunk_bytes + 1, F.lit(chunk_bytes)),
        )
    )
    return marked.select("page_id", "url", "size", "digest", original.alias("original"), F.posexplode(data).alias("chunk", "data"))


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write chunk rows as archives under ``folder``; returns the stored index, ``file, offset, page_id``.

    Every attempt of a task writes a file with a name of its own, and the index
    names only those of attempts that finished.
    """

    def write(rows: Iterator[tuple]) -> Iterator[tuple]:
        first = next(rows, None)
        if first is None:
            return
        uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        store, path = open_store(uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        with store.open_output_stream(path, compression=None) as out:
            member, offset, row = None, 0, first
            while row is not None:
                page_id, url, size, digest, original, chunk, data = row
                if chunk == 0:
                    member, offset = zlib.compressobj(6, zlib.DEFLATED, 31), out.tell()
                    out.write(member.compress(record_head(page_id, url, size, digest, original)))
                out.write(member.compress(data or b""))
                row = next(rows, None)
                if row is None or row[5] == 0:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
                    yield uri, offset, page_id

    return stored(map_rows(chunks, write, INDEX), "archive-index")


def _header(source: BinaryIO) -> tuple[str, dict[str, str]]:
    """The first line of a header and its fields; the line is empty at the end of a file."""
    first, fields = source.readline().decode().strip(), {}
    while line := source.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return first, fields


def read_record(source: BinaryIO, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """The chunk rows of the next record of an unpacked archive; none at its end. Damage raises ValueError."""
    version, fields = _header(source)
    if not version:
        return
    if not version.startswith("WARC/"):
        raise ValueError(f"not a WARC record: {version[:40]!r}")
    number = lambda name: int(text) if (text := fields.get(name, "").strip("<>").removeprefix(PAGE_ID)) else None
    begins = (number("warc-record-id"), fields.get("warc-target-uri"), fields["warc-type"], number("warc-refers-to"))
    _, http = _header(source)
    size, digest = int(http["content-length"]), base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    if fields["warc-type"] == "revisit":
        yield *begins, 0, None, size, digest, True
    else:
        so_far, done, chunk = sha1(), 0, 0
        while chunk == 0 or done < size:
            data = source.read(min(chunk_bytes, size - done))
            so_far.update(data)
            done += len(data)
            if (done == size and so_far.hexdigest() != digest) or (not data and done < size):
                raise ValueError(f"damaged payload of {fields['warc-record-id']}")
            yield *begins, chunk, data if with_data else None, done, so_far.hexdigest(), done == size
            chunk += 1
    if source.read(4) != b"\r\n\r\n":
        raise ValueError(f"no end of {fields['warc-record-id']}")


def read_archives(files: DataFrame, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk rows of whole archives, given by ``file``; without their bytes unless ``with_data``."""

    def chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (uri,) in rows:
            store, path = open_store(uri)
            with store.open_input_stream(path, compression=None, buffer_size=1 << 20) as packed, gzip.GzipFile(fileobj=packed) as source:
                while record := next(found := read_record(source, with_data, chunk_bytes), None):
                    yield record
                    yield from found

    return map_rows(files.select("file"), chunks, CHUNKS, batch_rows=16 if with_data else 1000)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report every record."""
    index = write_archives(payload_chunks(read(spark, data_dir, "pages")), work_dir(spark, "web-archive"))
    files = index.select("file").distinct().repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return read_archives(files, with_data=False).where("is_last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
