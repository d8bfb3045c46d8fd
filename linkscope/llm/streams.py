"""Rows in and out of Python tasks, as plain tuples: whole numbers and NULLs stay exact."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def map_rows(df: DataFrame, function, schema: str, batch_rows: int = 1000) -> DataFrame:
    """Apply ``function``, from an iterator of row tuples to one of result tuples, to every partition of ``df``."""
    result = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = iter(function(rows_of(batches)))
        while some := list(islice(found, batch_rows)):
            columns = zip(*some, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, result, strict=True)], schema=result)

    return df.mapInArrow(run, schema)
