"""Weighted two-means fitted separately within each group, all groups at once.

Types depend on the range loaded, so links are also classified within each
half-year. Rather than one MLlib fit per group, every Lloyd round updates
all groups in one pass: points join their group's two centres (one small row
per group) and a grouped
aggregate gives the new weighted means. Only the centres reach the Spark
driver, to test convergence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.operators.classify import MAX_ITER, TOLERANCE

_A = ("ax", "ay", "az")
_B = ("bx", "by", "bz")


def _dist(cols: tuple[str, ...]) -> Column:
    return sum(((F.col(p) - F.col(c)) ** 2 for p, c in zip("xyz", cols)), F.lit(0.0))


def fit_grouped(points: DataFrame, group: str, weight: str = "link_count",
                max_iter: int = MAX_ITER, tol: float = TOLERANCE) -> DataFrame:
    """Per ``group``: long-term centre (lx, ly, lz) and short-term centre (sx, sy, sz).

    ``points`` holds ``group``, ``weight`` and coordinates x, y, z, and
    should be materialised. Groups with fewer than two distinct points get
    no row. Centres start at each group's largest and smallest point in
    (x, y, z) order and move by weighted Lloyd rounds until no centre moves
    more than ``tol`` or ``max_iter`` rounds pass.
    """
    spark = points.sparkSession
    xyz = F.struct("x", "y", "z")
    init = (
        points.groupBy(group)
        .agg(F.max(xyz).alias("a"), F.min(xyz).alias("b"))
        .where(F.col("a") != F.col("b"))
        .select(group, *[F.col(f"a.{c}").alias(a) for c, a in zip("xyz", _A)],
                *[F.col(f"b.{c}").alias(b) for c, b in zip("xyz", _B)])
    )
    rows = [tuple(r) for r in init.collect()]
    schema = init.schema
    if not rows:
        return spark.createDataFrame([], f"{group} string, lx double, ly double, lz double, sx double, sy double, sz double")
    w = F.col(weight).cast("double")
    for _ in range(max_iter):
        centres = spark.createDataFrame(rows, schema)
        assigned = points.join(centres, group).withColumn("near_a", _dist(_A) <= _dist(_B))
        means = assigned.groupBy(group, "near_a").agg(
            *[(F.sum(w * F.col(c)) / F.sum(w)).alias(c) for c in "xyz"]
        )
        found = {(r[group], r["near_a"]): (r["x"], r["y"], r["z"]) for r in means.collect()}
        moved = 0.0
        updated = []
        for r in rows:
            g = r[0]
            old_a, old_b = r[1:4], r[4:7]
            new_a = found.get((g, True), old_a)
            new_b = found.get((g, False), old_b)
            moved = max(moved, sum((p - q) ** 2 for p, q in zip(old_a, new_a)) ** 0.5,
                        sum((p - q) ** 2 for p, q in zip(old_b, new_b)) ** 0.5)
            updated.append((g, *new_a, *new_b))
        rows = updated
        if moved <= tol:
            break
    ordered = [
        (g, *a, *b) if a[0] > b[0] else (g, *b, *a)
        for g, *rest in rows
        for a, b in [(tuple(rest[0:3]), tuple(rest[3:6]))]
    ]
    return spark.createDataFrame(
        ordered, f"{group} {schema[group].dataType.simpleString()}, lx double, ly double, lz double, sx double, sy double, sz double"
    )


def nearer_long(points: DataFrame, models: DataFrame, group: str) -> DataFrame:
    """Add ``is_long``: strictly nearer its group's long-term centre (ties and unfitted groups: False)."""
    d_long = _dist(("lx", "ly", "lz"))
    d_short = _dist(("sx", "sy", "sz"))
    return points.join(models, group, "left").withColumn(
        "is_long", F.coalesce(d_long < d_short, F.lit(False))
    ).drop("lx", "ly", "lz", "sx", "sy", "sz")
