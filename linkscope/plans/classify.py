"""Classification jobs: counts, features, the two-means fit and everything typed by it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.times import half_order
from linkscope.functions.urls import url_host
from linkscope.operators import classify, feature_sets, history, shares
from linkscope.operators.cleaning import ENRICHED_COLUMNS, enrich_links
from linkscope.operators.grouped_kmeans import fit_grouped, nearer_long
from linkscope.plans.inputs import cleaned, enriched
from linkscope.session import cut_lineage, work_dir

CLASSIFIED_COLUMNS = ENRICHED_COLUMNS + ("link_type",)


def link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct (url, hed) link over all halves."""
    return classify.link_counts(cleaned(spark, data_dir))


def link_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cleaned row: its link's count, lengths, their product and the headline's upper-case share."""
    return classify.link_features(cleaned(spark, data_dir))


def link_types(spark: SparkSession, data_dir: str, halves: list[str] | None = None) -> DataFrame:
    """Every distinct link typed long-term (l) or short-term (s) by one fit over the chosen halves (default all)."""
    return classify.link_types(cleaned(spark, data_dir, halves=halves))


def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two fitted centres with member count, weight and cost."""
    return classify.cluster_centres(cleaned(spark, data_dir))


def feature_set_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature set separates permanent links from news, with its fitted centres."""
    return feature_sets.feature_set_scores(cleaned(spark, data_dir))


def corrected_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-term-cluster links with mixed-case headlines and the correction's outcome for each."""
    return classify.corrected_links(cleaned(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str, halves: list[str] | None = None) -> DataFrame:
    rows = enrich_links(cleaned(spark, data_dir, with_row_key=True, halves=halves))
    return classify.classify_rows(rows, cleaned(spark, data_dir, halves=halves)).select(*CLASSIFIED_COLUMNS)


def classified_links(spark: SparkSession, data_dir: str, halves: list[str] | None = None) -> DataFrame:
    """Main job: every cleaned, enriched link row with its link's type from one fit over the input.

    ``halves`` restricts the input (and so the fit) to some half-year labels,
    for example one half at a time as the archive grows; default all.
    """
    return _classified(spark, data_dir, halves)


def classified_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` classified rows by capture time (NULL first), url, hed, flags and half.

    The top rows are picked before typing (a top-k, not a sort), so only
    those ``n`` rows are joined with the fitted types.
    """
    order = [F.col("page_dt").asc_nulls_first(), "url", "hed", "is_top", "is_splash", "half"]
    top = enriched(spark, data_dir).orderBy(*order).limit(n)
    types = classify.link_types(cleaned(spark, data_dir)).select("url", "hed", "link_type")
    return (
        F.broadcast(top).join(types, ["url", "hed"], "inner")
        .select(*CLASSIFIED_COLUMNS)
        .orderBy(*order)
    )


def long_term_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links typed long-term, with host and active period."""
    longs = classify.link_types(cleaned(spark, data_dir)).where(F.col("link_type") == "l")
    life = history.link_lifetimes(enriched(spark, data_dir))
    return longs.join(life, ["url", "hed"], "left").select(
        "url", "hed", url_host(F.col("url")).alias("host"), "first_seen", "last_seen", "captures"
    )


def link_type_share_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and links per half typed long-term and short-term, from one fit over all halves."""
    return shares.link_type_share_by_half(_classified(spark, data_dir))


def _types_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = cleaned(spark, data_dir).groupBy("half", "url", "hed").agg(F.count(F.lit(1)).alias("link_count"))
    points = cut_lineage(classify.link_points(counts))
    models = fit_grouped(points, "half")
    labelled = nearer_long(points, models, "half")
    return labelled.select(
        "half", "url", "hed", "link_count", classify.corrected_type(F.col("is_long")).alias("link_type")
    )


def link_types_by_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links typed by a separate fit within each half-year."""
    return _types_by_half(spark, data_dir)


def link_type_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links present in two or more halves, and whether their per-half type changes."""
    typed = _types_by_half(spark, data_dir).withColumn("order", half_order(F.col("half")))
    return (
        typed.groupBy("url", "hed")
        .agg(
            F.count(F.lit(1)).cast("int").alias("halves"),
            F.count_if(F.col("link_type") == "l").cast("int").alias("long_halves"),
            F.min_by("half", "order").alias("first_half"),
            F.max_by("half", "order").alias("last_half"),
        )
        .where(F.col("halves") >= 2)
        .withColumn("changed", (F.col("long_halves") > 0) & (F.col("long_halves") < F.col("halves")))
        .select("url", "hed", "halves", "long_halves", "changed", "first_half", "last_half")
    )


def apply_link_model(spark: SparkSession, data_dir: str, last_training_year: int = 2009) -> DataFrame:
    """Fit on halves up to ``last_training_year``, store the centres, type later halves with them.

    Rows whose half label names no year belong to neither side.
    """
    rows = cleaned(spark, data_dir)
    year = F.substring("half", 4, 4).try_cast("int")
    train = rows.where(year <= last_training_year)
    later = rows.where(year > last_training_year)
    points = classify.prepared_points(train)
    model = classify.fit_link_model(points)
    span = train.agg(F.min_by("half", half_order(F.col("half"))), F.max_by("half", half_order(F.col("half")))).first()
    path = work_dir(spark, "link-model")
    classify.save_link_model(model, path, spark, span[0], span[1])
    stored = classify.load_link_model(spark, path)
    return classify.apply_link_model(later, stored)
