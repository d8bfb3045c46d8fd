"""Token ids in binary record files, with a separate index for reads in any order.

A record is framed as::

    length   u32   bytes of the body
    check    u32   masked CRC-32 of the length
    body           doc_id i64, then the ids, 2 bytes each (4 for large vocabularies)
    check    u32   masked CRC-32 of the body

All numbers are little-endian. Checks are masked (rotated and offset), so that a
file holding framed records inside a record still tells them apart. The index
has a row per record with its file and byte offset.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkscope.llm.encoding import encoder, tokenizer_path
from linkscope.llm.files import open_store
from linkscope.llm.tables import map_documents, read, stored
from linkscope.session import work_dir

END_ID = 2
#: Stands for a NULL doc_id in a record.
NO_ID = -(1 << 63)
ID_TYPES = {2: "<u2", 4: "<u4"}
INDEX_SCHEMA = "part int, file string, offset long, doc_id long, n_tokens long"


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray, width: int) -> bytes:
    """One record; an id that needs more than ``width`` bytes raises ValueError."""
    if len(ids) and int(ids.max()) >> 8 * width:
        raise ValueError(f"token id {ids.max()} needs more than {width} bytes")
    doc_id = NO_ID if doc_id is None else doc_id
    body = struct.pack("<q", doc_id) + ids.astype(ID_TYPES[width]).tobytes()
    size = struct.pack("<I", len(body))
    return b"".join((size, struct.pack("<I", masked_crc(size)), body, struct.pack("<I", masked_crc(body))))


def read_record(source: BinaryIO, width: int) -> tuple[int | None, np.ndarray] | None:
    """The next ``(doc_id, ids)``, or None at the end of the file; damage raises ValueError."""
    head = source.read(8)
    if not head:
        return None
    if len(head) < 8 or masked_crc(head[:4]) != struct.unpack("<I", head[4:])[0]:
        raise ValueError("damaged record length")
    size = struct.unpack("<I", head[:4])[0]
    body, check = source.read(size), source.read(4)
    if len(body) < size or len(check) < 4 or masked_crc(body) != struct.unpack("<I", check)[0]:
        raise ValueError("damaged record body")
    (doc_id,) = struct.unpack("<q", body[:8])
    return None if doc_id == NO_ID else doc_id, np.frombuffer(body, ID_TYPES[width], offset=8)


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, width: int = 2) -> DataFrame:
    """Encode ``doc_id, text`` in ascending ``doc_id`` order into record files under ``folder``.

    Returns the index, stored as a table. A NULL text is empty and has only the
    end id; repeated ids keep a record each, and NULL ids come first. Every attempt of a task writes a
    file with a name of its own, and the index names only files of attempts
    that finished, so a lost executor leaves at most an unused file.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        store, path = open_store(f"{folder}/{part:06d}-{uuid.uuid4().hex}.records")
        out, offset = None, 0
        for batch in batches:
            if out is None and len(batch):
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(path)
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder(tokenizer_file).encode(batch["text"]), strict=True):
                record = frame(None if doc_id is None else int(doc_id), tokens := np.append(np.frombuffer(ids, "<u4"), END_ID), width)
                out.write(record)
                rows.append((part, f"{folder}/{path.rpartition('/')[2]}", offset, doc_id, len(tokens)))
                offset += len(record)
            yield pd.DataFrame(rows, columns=["part", "file", "offset", "doc_id", "n_tokens"])
        if out:
            out.close()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(map_documents(ordered, write, INDEX_SCHEMA), "token-index")


def read_files(files: DataFrame, width: int = 2) -> DataFrame:
    """Read whole record files, given as ``file, start`` with the ids before each file.

    Returns per record ``doc_id, start, n_tokens, ids_crc32``.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for uri, start in zip(batch["file"], batch["start"], strict=True):
                store, path = open_store(uri)
                rows = []
                with store.open_input_stream(path, buffer_size=1 << 20) as source:
                    while record := read_record(source, width):
                        doc_id, ids = record
                        rows.append((None if doc_id is None else str(doc_id), start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        start += len(ids)
                yield pd.DataFrame(rows, columns=["doc_id", "start", "n_tokens", "ids_crc32"])

    found = files.select("file", "start").mapInPandas(digest, "doc_id string, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def read_at(places: Iterable[tuple[str, int]], width: int = 2) -> Iterator[tuple[int, np.ndarray]]:
    """Single records by the ``(file, offset)`` pairs of the index, in the order asked for."""
    for uri, offset in places:
        store, path = open_store(uri)
        with store.open_input_file(path) as source:
            source.seek(offset)
            yield read_record(source, width)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records and report every record as read back."""
    folder = work_dir(spark, "token-records")
    index = write_records(read(spark, data_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    files = index.groupBy("part", "file").agg(F.sum("n_tokens").alias("held"))
    before = F.sum("held").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select("file", F.coalesce(before, F.lit(0)).alias("start"))
    return read_files(starts.repartition(spark.sparkContext.defaultParallelism * 4, "file"))
