"""Feature sets for the link-type clustering, compared by how well they separate links.

The silhouette is exact without comparing pairs of links: the mean squared
distance from a point to a cluster follows from the cluster's size, the sum of
its points and the sum of their squared lengths.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.operators.classify import MAX_ITER, SEED, TOLERANCE, case_edits, link_counts
from linkscope.session import stored

BASE = ("link_count", "url_length", "hed_length")
FEATURE_SETS = {"base": BASE, "product": (*BASE, "length_product"), "upper": (*BASE, "hed_upper_share")}
SCORES = "feature_set string, long_centre array<double>, short_centre array<double>, links bigint, silhouette double"


def features_by_link(cleaned: DataFrame) -> DataFrame:
    """One row per link with every feature of ``FEATURE_SETS``; the upper-case share of an empty headline is 0."""
    url, hed = F.length("url"), F.length("hed")
    share = F.coalesce(F.try_divide(case_edits(F.col("hed")), hed), F.lit(0.0))
    return link_counts(cleaned).select(
        "link_count", url.alias("url_length"), hed.alias("hed_length"),
        (url.cast("long") * hed).alias("length_product"), share.alias("hed_upper_share"),
    )


def points_of(links: DataFrame, features: Sequence[str]) -> DataFrame:
    """``link_count, point``: each link's features divided by their sum."""
    values = [F.col(f).cast("double") for f in features]
    return links.select("link_count", F.array(*[v / sum(values[1:], values[0]) for v in values]).alias("point"))


def squared_distance(centre: Sequence[float]) -> Column:
    return sum(((F.col("point")[i] - float(c)) ** 2 for i, c in enumerate(centre)), F.lit(0.0))


def two_centres(points: DataFrame) -> tuple[list[float], list[float]] | None:
    """The long-term and the short-term centre; None without two distinct ones."""
    low, high = points.agg(F.min("point"), F.max("point")).first()
    if low == high:
        return None
    weighted = points.select(F.col("link_count").cast("double").alias("weight"), array_to_vector("point").alias("features"))
    model = KMeans(k=2, seed=SEED, weightCol="weight", maxIter=MAX_ITER, tol=TOLERANCE).fit(weighted)
    centres = sorted((c.tolist() for c in model.clusterCenters()), key=lambda c: -c[0])
    return (centres[0], centres[1]) if len(centres) == 2 else None


def silhouette(points: DataFrame, long: Sequence[float], short: Sequence[float]) -> tuple[int, float]:
    """Number of points, and the mean silhouette when each joins its nearer centre, ties the short-term one.

    Coordinates are taken relative to the long-term centre, which keeps the sums small.
    """
    moved = [F.col("point")[i] - float(c) for i, c in enumerate(long)]
    near = points.select(
        (squared_distance(long) < squared_distance(short)).alias("is_long"),
        F.array(*moved).alias("x"), sum((m * m for m in moved), F.lit(0.0)).alias("length"),
    )
    width = range(len(long))
    sums = near.groupBy("is_long").agg(
        F.count(F.lit(1)).alias("n"), F.sum("length").alias("q"), *[F.sum(F.col("x")[i]).alias(f"s{i}") for i in width]
    )
    cluster = {r["is_long"]: r for r in sums.collect()}
    if len(cluster) < 2:
        return sum(r["n"] for r in cluster.values()), 0.0

    def total(to: bool) -> Column:
        """Sum of squared distances from a point to all points of one cluster."""
        c = cluster[to]
        across = sum((F.col("x")[i] * float(c[f"s{i}"]) for i in width), F.lit(0.0))
        return F.greatest(c["n"] * F.col("length") - 2 * across + float(c["q"]), F.lit(0.0))

    def score(own: bool) -> Column:
        n_own, n_other = cluster[own]["n"], cluster[not own]["n"]
        if n_own == 1:
            return F.lit(0.0)
        a, b = total(own) / float(n_own - 1), total(not own) / float(n_other)
        return F.coalesce(F.try_divide(b - a, F.greatest(a, b)), F.lit(0.0))

    mean = F.avg(F.when(F.col("is_long"), score(True)).otherwise(score(False)))
    return sum(r["n"] for r in cluster.values()), near.agg(mean).first()[0]


def feature_set_scores(cleaned: DataFrame) -> DataFrame:
    """One row per feature set that can be fitted: its centres, the number of links and their mean silhouette.

    Links are fitted with their number of rows as weight, and scored once each.
    """
    links = stored(features_by_link(cleaned), "link-features")
    rows = []
    for name, features in FEATURE_SETS.items():
        points = stored(points_of(links, features), "feature-points")
        if centres := two_centres(points):
            rows.append((name, *centres, *silhouette(points, *centres)))
    return cleaned.sparkSession.createDataFrame(rows, SCORES)
