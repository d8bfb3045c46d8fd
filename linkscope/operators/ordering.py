"""Values that follow from the order of all captures, without one task that sees them all.

Windows run within a day; a table with one row per day carries values across
midnight. That table grows with the calendar, not with the captures. Both
operators read ``rows`` twice, so rows that are costly to make should be stored
first. The first column of ``order`` is a timestamp without NULLs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, order: list[str], within: list[str] | None = None) -> DataFrame:
    """Add ``previous``, the row before as a struct; NULL for the first row.

    With ``within``, rows are ordered among those that share these columns,
    which hold no NULL.
    """
    keys = within or []
    whole = F.struct(*order, *[c for c in rows.columns if c not in order])
    dated = rows.withColumns({"order_day": F.to_date(order[0]), "order_row": whole})
    last = dated.groupBy(*keys, "order_day").agg(F.max("order_row").alias("last"))
    days = Window.partitionBy(*keys).orderBy("order_day")
    carried = last.select(*keys, "order_day", F.lag("last").over(days).alias("carried"))
    before = F.lag("order_row").over(Window.partitionBy(*keys, "order_day").orderBy("order_row"))
    joined = dated.withColumn("before", before).join(carried, [*keys, "order_day"])
    return joined.select(*rows.columns, F.coalesce("before", "carried").alias("previous"))


def with_running_sum(rows: DataFrame, order: list[str], amount: Column, name: str) -> DataFrame:
    """Add ``name``, the sum of ``amount`` over all rows up to and including this one."""
    dated = rows.withColumns({"order_day": F.to_date(order[0]), "amount": amount})
    totals = dated.groupBy("order_day").agg(F.sum("amount").alias("total"))
    earlier_days = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("order_day", F.coalesce(F.sum("total").over(earlier_days), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("order_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = dated.withColumn("within", F.sum("amount").over(so_far)).join(before, "order_day")
    return joined.select(*rows.columns, (F.col("within") + F.col("before")).alias(name))
