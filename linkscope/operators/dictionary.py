"""One permanent number per link, given out without a task that sees all links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.functions.times import half_order
from linkscope.session import stored

LINK_KEY = ["url", "hed"]


def numbered(rows: DataFrame, order: list[str], name: str, start: int = 1) -> DataFrame:
    """``rows`` with ``name``, their place by ``order`` counted from ``start``.

    Rows are sorted over many tasks; a table with one row per task tells where
    each task's numbers begin.
    """
    ordered = stored(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "numbered"
    )
    part = F.shiftright("row", 33).alias("part")
    held = ordered.groupBy(part).agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + start
    joined = ordered.withColumn("part", part).join(held.select("part", shift.alias("shift")), "part")
    return joined.select(*rows.columns, (F.col("row") + F.col("shift")).alias(name))


def link_entries(rows: DataFrame) -> DataFrame:
    """``url, hed, first_half, rows`` of every link; halves are compared by year, then H1 before H2.

    Rows are counted per half first, by hashing; only these counts are sorted to find the first half.
    """
    first = F.min(F.struct(half_order(F.col("half")), "half"))["half"]
    per_half = rows.groupBy(*LINK_KEY, "half").agg(F.count(F.lit(1)).alias("rows"))
    return per_half.groupBy(*LINK_KEY).agg(first.alias("first_half"), F.sum("rows").alias("rows"))


def extended(dictionary: DataFrame | None, rows: DataFrame) -> DataFrame:
    """``url, hed, link_no, first_half, rows``: the stored ``dictionary`` with the links of newer halves added.

    Known links keep their number and first half and count the new rows too; new
    ones get the next numbers, those of earlier halves first. None starts a dictionary.
    """
    entries = stored(link_entries(rows), "link-entries")
    columns = [*LINK_KEY, "link_no", "first_half", "rows"]
    fresh = entries if dictionary is None else entries.join(dictionary, LINK_KEY, "left_anti")
    last = (dictionary.agg(F.max("link_no")).first()[0] or 0) if dictionary is not None else 0
    by_half = fresh.withColumn("half_order", half_order(F.col("first_half")))
    added = numbered(by_half, ["half_order", *LINK_KEY], "link_no", last + 1).select(*columns)
    if dictionary is None:
        return added
    more = entries.select(*LINK_KEY, F.col("rows").alias("more"))
    known = dictionary.join(more, LINK_KEY, "left").withColumn("rows", F.col("rows") + F.coalesce("more", F.lit(0)))
    return known.select(*columns).union(added)
