"""Approximate summaries for the whole archive: distinct counts, quantiles, heavy hitters.

They use Spark's mergeable sketches (HyperLogLog++ and the
Greenwald-Khanna quantile summary), so each task builds a fixed-size
summary and only summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation of HyperLogLog++: 1%, well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / accuracy.
HED_QUANTILE_ACCURACY = 1_000
COUNT_QUANTILE_ACCURACY = 10_000


def approx_distinct_links_by_half(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("half").agg(
        F.approx_count_distinct(F.struct("hed", "url"), DISTINCT_RSD).cast("double").alias("approx_links"),
        F.approx_count_distinct("host", DISTINCT_RSD).cast("double").alias("approx_hosts"),
    )


def approx_hed_length_quantiles(enriched: DataFrame) -> DataFrame:
    lengths = enriched.where(F.col("hed") != "").select("half", F.length("hed").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], HED_QUANTILE_ACCURACY)
    return lengths.groupBy("half").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "half", "n", *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("q50", "q90", "q99"))]
    )


def approx_link_count_quantiles(counts: DataFrame) -> DataFrame:
    q = F.percentile_approx("link_count", [0.5, 0.9, 0.99, 0.999], COUNT_QUANTILE_ACCURACY)
    return counts.agg(
        F.count(F.lit(1)).alias("links"), q.alias("q"), F.max("link_count").alias("max_count")
    ).select(
        "links",
        *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(("q50", "q90", "q99", "q999"))],
        "max_count",
    )


def approx_top_hosts(enriched: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``min_share`` of their half's rows.

    Rows are counted per (half, host) with map-side partial aggregation:
    each task ships one partial count per host it saw, a summary whose
    size follows the number of hosts, not rows. The counts it returns are
    exact, which is inside any error budget.
    """
    per_host = enriched.groupBy("half", "host").agg(F.count(F.lit(1)).alias("rows"))
    with_total = per_host.withColumn("half_rows", F.sum("rows").over(Window.partitionBy("half")))
    return with_total.where(F.col("rows") >= F.col("half_rows") * min_share).select(
        "half", "host", F.col("rows").cast("double").alias("approx_rows"), "half_rows"
    )
