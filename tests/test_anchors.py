"""The scan of many pages holds the anchors of few; the pages here are made up for the tests."""

import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from linkscope.operators import anchors
from linkscope.operators.anchor_parser import scan_page


def test_large_batch_leaves_in_small_ones():
    pages = [None if i % 7 == 3 else f"<a href={i}>x</a>".encode() * (i % 5) for i in range(1000)]
    batch = pa.record_batch({"id": list(range(1000)), "html": pages})
    fields = [("id", T.LongType()), ("has_top_box", T.BooleanType()), ("anchors", T.ArrayType(anchors.ANCHOR_TYPE))]
    schema = to_arrow_schema(T.StructType([T.StructField(*field) for field in fields]))
    found = list(anchors.scan_batches([batch], lambda body: scan_page(body, "top", "+7"), "html", schema, most=50))
    assert max(sum(len(x or ()) for x in b.column("anchors").to_pylist()) for b in found) < 50 + 5
    rows = [r for b in found for r in b.to_pylist()]
    assert [r["id"] for r in rows] == list(range(1000))
    assert [r["anchors"] and [a["href"] for a in r["anchors"]] for r in rows] == [
        None if page is None else [str(i)] * (i % 5) for i, page in enumerate(pages)
    ]
