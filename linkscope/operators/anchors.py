"""Anchor extraction: page bodies to ordered anchor arrays, in Arrow batches.

This is the one step that runs Python: ``mapInArrow`` hands each task
Arrow batches of bodies and gets back one anchor array per page. Only the
key columns and the body enter the Python worker; everything after it
(logo, boundary, regions, status, link rows) is native Spark expressions
over the array, so the page never leaves the JVM again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from linkscope.operators import anchor_parser
from linkscope.profile import DEFAULT_PROFILE, SiteProfile

# Workers need not have this package installed: the scanner travels with the task.
cloudpickle.register_pickle_by_value(anchor_parser)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ANCHOR_TYPE = T.StructType(
    [
        T.StructField("pos", T.IntegerType()),
        T.StructField("href", T.StringType()),
        T.StructField("hed", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("sole_img_src", T.StringType()),
        T.StructField("in_top_box", T.BooleanType()),
        T.StructField("in_page_splash", T.BooleanType()),
        T.StructField("in_box_splash", T.BooleanType()),
    ]
)

#: Anchors that a Python task holds before it hands them on; those of one page stay together.
HELD_ANCHORS = 5000


def scan_batches(
    batches: Iterable[pa.RecordBatch], scan: Callable, html_col: str, schema: pa.Schema, most: int = HELD_ANCHORS
) -> Iterator[pa.RecordBatch]:
    """Put what ``scan`` finds in place of ``html_col``, in batches of about ``most`` anchors.

    As Python objects, anchors take many times the memory of their pages. So
    bodies are read one by one, and a large batch leaves as many small ones.
    """
    names, anchors_type = schema.names[:-2], schema.types[-1]
    for batch in batches:
        bodies = batch.column(html_col)
        start, held, boxes, lists = 0, 0, [], []
        for end, body in enumerate(bodies, 1):
            box, anchors = (None, None) if not body.is_valid else scan(body.as_py())
            boxes.append(box)
            lists.append(anchors)
            held += len(anchors or ())
            if held >= most or end == len(bodies):
                arrays = [batch.column(n).slice(start, end - start) for n in names]
                arrays += [pa.array(boxes, pa.bool_()), pa.array(lists, type=anchors_type)]
                yield pa.RecordBatch.from_arrays(arrays, schema=schema)
                start, held, boxes, lists = end, 0, [], []


def scan_anchors(pages: DataFrame, profile: SiteProfile = DEFAULT_PROFILE, html_col: str = "html") -> DataFrame:
    """Replace ``html_col`` by ``has_top_box`` and ``anchors`` (NULL where the body is NULL or cannot be read).

    Select only the columns needed before calling: nothing is pruned across
    the Python boundary.
    """
    keep = [f for f in pages.schema.fields if f.name != html_col]
    out_schema = T.StructType(
        keep
        + [
            T.StructField("has_top_box", T.BooleanType()),
            T.StructField("anchors", T.ArrayType(ANCHOR_TYPE)),
        ]
    )
    arrow_schema = to_arrow_schema(out_schema)
    names = [f.name for f in keep]
    site = profile.top_box_id, profile.splash_font_size, profile.adopt_after_empty_font
    scan = anchor_parser.scan_page

    def run(batches):
        return scan_batches(batches, lambda body: scan(body, *site), html_col, arrow_schema)

    return pages.select(*names, html_col).mapInArrow(run, out_schema)


def anchor_rows(scanned: DataFrame, keys: list[str]) -> DataFrame:
    """One row per anchor: ``keys`` then the anchor fields."""
    return scanned.select(*keys, F.inline("anchors"))
