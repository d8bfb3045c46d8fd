"""Identities of links and link rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def link_id(hed: Column, url: Column) -> Column:
    """64-bit identity of a (headline, URL) pair.

    Each field is hashed on its own and chained, so ('ab', 'c') and
    ('a', 'bc') differ. Joins and groupings in this package use the
    (url, hed) pair itself, so a hash collision can never merge the counts
    or types of two links; the id is a compact label for output.
    """
    return F.xxhash64(hed, url)


def row_key(file_path: Column, row_index: Column) -> Column:
    """Deterministic identity of a stored row: its file and position in it.

    Read from the Parquet scan's hidden metadata, it needs no shuffle and is
    the same when a lost task is recomputed.
    """
    return F.concat(F.lower(F.hex(F.xxhash64(file_path))), F.lit(":"), row_index.cast("string"))


def legacy_link_id(hed: Column, url: Column) -> Column:
    """The older 32-bit id: Murmur3 ``hash`` of headline and URL concatenated without a separator.

    Only for matching ids in outputs written the old way: ('ab', 'c') and
    ('a', 'bc') share it, and 32 bits collide often at archive scale.
    """
    return F.hash(F.concat(hed, url))
