"""Reader of the legacy half-year link files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkscope.functions.ids import row_key
from linkscope.functions.times import page_dt_text

LINK_COLUMNS = ("page_dt", "url", "hed", "is_top", "is_splash", "half")
ROW_KEY = "_row_key"

LINK_SCHEMA = T.StructType(
    [
        T.StructField("page_dt", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("hed", T.StringType()),
        T.StructField("is_top", T.BooleanType()),
        T.StructField("is_splash", T.BooleanType()),
        T.StructField("half", T.StringType()),
    ]
)

_TEXT_TIME = (T.TimestampType, T.TimestampNTZType)


def check_link_schema(schema: T.StructType) -> None:
    """Raise when a link column is missing or has a type the reader cannot use."""
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for field in LINK_SCHEMA.fields:
        have = fields.get(field.name)
        if have is None:
            problems.append(f"missing column {field.name}")
        elif field.name == "page_dt":
            if not isinstance(have, (T.StringType, *_TEXT_TIME)):
                problems.append(f"page_dt must be text or a timestamp, found {have.simpleString()}")
        elif have != field.dataType:
            problems.append(f"{field.name} must be {field.dataType.simpleString()}, found {have.simpleString()}")
    if problems:
        raise ValueError("not a link table: " + "; ".join(problems))


def links_scan(
    spark: SparkSession,
    path: str | list[str],
    halves: Iterable[str] | None = None,
    with_row_key: bool = False,
) -> DataFrame:
    """Read link files, keep the five link columns and the half label.

    ``halves`` restricts the read to those labels; on a store partitioned by
    ``half`` that prunes whole folders, on flat files it is pushed into the
    Parquet scan. The writer's stray row-number column is dropped. With
    ``with_row_key`` the rows carry ``_row_key``, a deterministic identity
    taken from the file and row position.
    """
    paths = [path] if isinstance(path, str) else list(path)
    if not paths:
        raise ValueError("no link files given")
    # Each root is read on its own, so stores partitioned by half and flat
    # files can be combined; the union keeps every row, duplicates included.
    parts = [_scan_one(spark, p, halves, with_row_key) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _scan_one(spark: SparkSession, path: str, halves: Iterable[str] | None, with_row_key: bool) -> DataFrame:
    raw = spark.read.parquet(path)
    check_link_schema(raw.schema)
    if halves is not None:
        raw = raw.filter(F.col("half").isin(list(halves)))
    page_dt = F.col("page_dt")
    if isinstance(raw.schema["page_dt"].dataType, _TEXT_TIME):
        page_dt = page_dt_text(page_dt.cast("timestamp_ntz"))
    cols = [page_dt.alias("page_dt")] + [F.col(c) for c in LINK_COLUMNS[1:]]
    if with_row_key:
        cols.append(row_key(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias(ROW_KEY))
    return raw.select(*cols)


# Reference SQL (DuckDB) over the view ``links``: the scanned link rows.
LINK_ROWS_SQL = "SELECT page_dt, url, hed, is_top, is_splash, half FROM links"
