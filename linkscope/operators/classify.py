"""Link classification: permanent directory links (l) versus news stories (s).

A link is a distinct (hed, url) pair. Its point is (rows, URL length,
headline length) divided by their sum, weighted by its row count. Two-means
separates the points; the centre with the larger count share is long-term.
A long-term link with a mixed-case headline moves to short-term unless its
URL points to the site itself or matches the keep-long pattern.

The fit runs on one weighted point per link rather than one per row, which
has the same objective and shrinks the training set from rows to links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.functions.times import parse_page_dt
from linkscope.profile import DEFAULT_PROFILE, SiteProfile
from linkscope.session import cut_lineage
from linkscope.operators.cleaning import CLEANED_LINKS_SQL as _C

LINK_KEY = ("url", "hed")
MAX_ITER = 20
TOLERANCE = 1e-4
SEED = 1


def link_counts(cleaned: DataFrame) -> DataFrame:
    """Rows per link (url, hed), repeats included. Partial aggregation absorbs hot links."""
    return cleaned.groupBy(*LINK_KEY).agg(F.count(F.lit(1)).alias("link_count"))


def link_features(cleaned: DataFrame) -> DataFrame:
    """One row per cleaned row with its link's count, lengths, their product and upper-case share.

    All features are computed once per link and stored, then joined to the
    rows. The stored side has one row per key, so adaptive execution can split
    a hot link's rows over many tasks.
    """
    hed_len, url_len = F.length("hed"), F.length("url")
    per_link = link_counts(cleaned).select(
        *LINK_KEY,
        "link_count",
        url_len.alias("url_length"),
        hed_len.alias("hed_length"),
        (hed_len.cast("long") * url_len).alias("length_product"),
        F.try_divide(case_edits(F.col("hed")), hed_len).alias("hed_upper_share"),
    )
    rows = cleaned.select(parse_page_dt(F.col("page_dt")).alias("page_dt"), *LINK_KEY)
    joined = rows.join(cut_lineage(per_link), list(LINK_KEY))
    return joined.select("page_dt", *per_link.columns)


def case_edits(hed: Column) -> Column:
    """Edit distance between a headline and its lower-case form, in characters.

    When lower-casing keeps the length, the distance is the number of
    positions that change: every character of the lower-cased text is its
    own lower case, so a changed character can match nothing and costs one
    edit, and substitutions alone reach that bound. That count is linear in
    the headline; the quadratic ``levenshtein`` runs only for the rare
    headlines whose lower case changes length.
    """
    low = F.lower(hed)
    chars = F.regexp_extract_all(hed, F.lit("(?s)."), 0)
    low_chars = F.regexp_extract_all(low, F.lit("(?s)."), 0)
    changed = F.size(F.filter(F.zip_with(chars, low_chars, lambda a, b: a != b), lambda d: d))
    return F.when(hed == low, F.lit(0)).when(F.length(hed) == F.length(low), changed).otherwise(
        F.levenshtein(hed, low)
    )


def link_points(counts: DataFrame) -> DataFrame:
    """Add the L1-normalised coordinates (x, y, z) of each link's point."""
    n = F.col("link_count").cast("double")
    lu = F.length("url").cast("double")
    lh = F.length("hed").cast("double")
    s = n + lu + lh
    return counts.withColumns({"x": n / s, "y": lu / s, "z": lh / s})


@dataclass(frozen=True)
class LinkModel:
    """Two fitted centres, or none when the input had fewer than two distinct points."""

    long_centre: tuple[float, float, float] | None
    short_centre: tuple[float, float, float] | None

    @property
    def fitted(self) -> bool:
        return self.long_centre is not None and self.short_centre is not None

    @staticmethod
    def from_centres(centres: list[tuple[float, float, float]]) -> LinkModel:
        if len(centres) < 2:
            return LinkModel(None, None)
        a, b = centres[0], centres[1]
        return LinkModel(a, b) if a[0] > b[0] else LinkModel(b, a)

    def distance(self, centre: tuple[float, float, float]) -> Column:
        return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip("xyz", centre)), F.lit(0.0))

    def is_long(self) -> Column:
        """True when the point is strictly nearer the long-term centre; ties go to short-term."""
        if not self.fitted:
            return F.lit(False)
        return self.distance(self.long_centre) < self.distance(self.short_centre)


def has_two_points(points: DataFrame) -> bool:
    """Whether the points hold at least two distinct values (one small aggregate)."""
    row = points.agg(
        *[F.min(c).alias(f"lo_{c}") for c in "xyz"], *[F.max(c).alias(f"hi_{c}") for c in "xyz"]
    ).first()
    if row is None or row["lo_x"] is None:
        return False
    return any(row[f"lo_{c}"] != row[f"hi_{c}"] for c in "xyz")


def fit_link_model(points: DataFrame, seed: int = SEED) -> LinkModel:
    """Weighted two-means with MLlib (k-means||, seed 1, 20 rounds, tolerance 1e-4).

    ``points`` needs link_count, url and hed; only the two centres reach the
    Spark driver.
    """
    if not has_two_points(points):
        return LinkModel(None, None)
    features = points.select(
        F.col("link_count").cast("double").alias("count"),
        F.length("url").cast("double").alias("url_length"),
        F.length("hed").cast("double").alias("hed_length"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["count", "url_length", "hed_length"], outputCol="raw"),
            Normalizer(p=1.0, inputCol="raw", outputCol="features"),
            KMeans(k=2, seed=seed, weightCol="count", featuresCol="features", maxIter=MAX_ITER, tol=TOLERANCE),
        ]
    )
    model = pipeline.fit(features)
    centres = [tuple(float(v) for v in c) for c in model.stages[-1].clusterCenters()]
    return LinkModel.from_centres(centres)


def corrected_type(is_long: Column, profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    """'l' for a long-term link that keeps its type after the headline-case rule, else 's'."""
    hed, url = F.col("hed"), F.col("url")
    keeps = (hed == F.upper(hed)) | F.lower(url).contains(profile.self_token) | url.like(profile.keep_long_like)
    return F.when(is_long & keeps, F.lit("l")).otherwise(F.lit("s"))


def correction_outcome(profile: SiteProfile = DEFAULT_PROFILE) -> Column:
    url = F.col("url")
    return (
        F.when(F.lower(url).contains(profile.self_token), F.lit("kept_self"))
        .when(url.like(profile.keep_long_like), F.lit("kept_pattern"))
        .otherwise(F.lit("moved"))
    )


def prepared_points(cleaned: DataFrame) -> DataFrame:
    """Per-link points, written to the shared checkpoint folder: the fit reads them many times."""
    return cut_lineage(link_points(link_counts(cleaned)))


def label_points(points: DataFrame, model: LinkModel, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    return points.withColumn("link_type", corrected_type(model.is_long(), profile))


def link_types(cleaned: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per link with its row count and corrected type."""
    points = prepared_points(cleaned)
    model = fit_link_model(points)
    return label_points(points, model, profile).select("url", "hed", "link_count", "link_type")


def centre_summary(points: DataFrame, model: LinkModel) -> DataFrame:
    """Both centres with member count, total weight and weighted cost; no rows without a fit."""
    spark = points.sparkSession
    schema = "cluster string, c_count double, c_url double, c_hed double, links bigint, weight bigint, cost double"
    if not model.fitted:
        return spark.createDataFrame([], schema)
    is_long = model.is_long()
    d_long, d_short = model.distance(model.long_centre), model.distance(model.short_centre)
    n = F.col("link_count")
    stats = points.agg(
        F.count_if(is_long).alias("long_links"),
        F.sum(F.when(is_long, n).otherwise(0)).alias("long_weight"),
        F.sum(F.when(is_long, n * d_long).otherwise(0.0)).alias("long_cost"),
        F.count_if(~is_long).alias("short_links"),
        F.sum(F.when(~is_long, n).otherwise(0)).alias("short_weight"),
        F.sum(F.when(~is_long, n * d_short).otherwise(0.0)).alias("short_cost"),
    )

    def one(name: str, centre: tuple[float, float, float], prefix: str) -> DataFrame:
        return stats.select(
            F.lit(name).alias("cluster"),
            *[F.lit(float(v)).alias(c) for c, v in zip(("c_count", "c_url", "c_hed"), centre)],
            F.col(f"{prefix}_links").cast("long").alias("links"),
            F.col(f"{prefix}_weight").cast("long").alias("weight"),
            F.col(f"{prefix}_cost").cast("double").alias("cost"),
        )

    return one("long", model.long_centre, "long").unionByName(one("short", model.short_centre, "short"))


def cluster_centres(cleaned: DataFrame) -> DataFrame:
    points = prepared_points(cleaned)
    return centre_summary(points, fit_link_model(points))


def corrected_links(cleaned: DataFrame, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Long-term-cluster links with a mixed-case headline, and what the correction did with them."""
    points = prepared_points(cleaned)
    model = fit_link_model(points)
    return points.where(model.is_long() & (F.col("hed") != F.upper("hed"))).select(
        "url", "hed", "link_count", correction_outcome(profile).alias("outcome")
    )


def classify_rows(cleaned_rows: DataFrame, cleaned: DataFrame | None = None,
                  profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Attach each row's link type, from one fit over ``cleaned`` (default: the rows themselves).

    The per-link types are joined back on (url, hed), never on the hashed
    id, so two links can never share a type by collision. They are looked up in
    a hash table, one row per link, so that the rows need no sort.
    """
    types = link_types(cleaned if cleaned is not None else cleaned_rows, profile).select("url", "hed", "link_type")
    return cleaned_rows.join(types.hint("shuffle_hash"), list(LINK_KEY), "left").withColumn(
        "link_type", F.coalesce(F.col("link_type"), F.lit("s"))
    )


def save_link_model(model: LinkModel, path: str, spark, first_half: str | None, last_half: str | None) -> None:
    """Store the fitted centres with the range of halves they were trained on."""
    rows = []
    if model.fitted:
        for name, c in (("long", model.long_centre), ("short", model.short_centre)):
            rows.append((name, *c, first_half, last_half))
    schema = "cluster string, c_count double, c_url double, c_hed double, train_first_half string, train_last_half string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("errorifexists").parquet(path)


def load_link_model(spark, path: str) -> LinkModel:
    rows = {r["cluster"]: (r["c_count"], r["c_url"], r["c_hed"]) for r in spark.read.parquet(path).collect()}
    return LinkModel(rows.get("long"), rows.get("short"))


def apply_link_model(cleaned: DataFrame, model: LinkModel, profile: SiteProfile = DEFAULT_PROFILE) -> DataFrame:
    """Type the links of ``cleaned`` with stored centres, without refitting.

    Points come from ``cleaned`` alone; a link joins the strictly nearer
    centre (ties go to short-term), then the headline-case correction runs.
    """
    points = link_points(link_counts(cleaned))
    return label_points(points, model, profile).select("url", "hed", "link_count", "link_type")



# Reference SQL (DuckDB): rows per (url, hed) link of the cleaned rows.
LINK_COUNTS_SQL = f"SELECT url, hed, count(*) AS link_count FROM ({_C}) GROUP BY url, hed"
