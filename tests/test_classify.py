import pytest
from pyspark.sql import functions as F

from linkscope.operators import classify
from linkscope.operators.grouped_kmeans import fit_grouped, nearer_long
from linkscope.plans import classify as jobs
from linkscope.plans.inputs import cleaned

LINK_ROW = "page_dt string, url string, hed string, is_top boolean, is_splash boolean, half string"


def _members(points, model):
    pts = points.select("x", "y", "z", "link_count", model.is_long().alias("is_long")).collect()
    return pts


def _check_fixed_point(pts, long_c, short_c, tol=2e-3):
    for flag, centre in ((True, long_c), (False, short_c)):
        members = [p for p in pts if p[4] == flag]
        assert members, "empty cluster"
        w = sum(p[3] for p in members)
        mean = [sum(p[i] * p[3] for p in members) / w for i in range(3)]
        assert max(abs(a - b) for a, b in zip(mean, centre)) < tol
    for p in pts:
        d = [sum((p[i] - c[i]) ** 2 for i in range(3)) for c in (long_c, short_c)]
        assert (d[0] < d[1]) == p[4] or abs(d[0] - d[1]) < 1e-9


def test_global_fit_is_fixed_point(spark, sf_mid):
    points = classify.prepared_points(cleaned(spark, sf_mid))
    model = classify.fit_link_model(points)
    assert model.fitted and model.long_centre[0] > model.short_centre[0]
    _check_fixed_point(_members(points, model), model.long_centre, model.short_centre)
    centres = {r.cluster: r for r in jobs.cluster_centres(spark, sf_mid).collect()}
    assert set(centres) == {"long", "short"}
    total = points.agg(F.sum("link_count")).first()[0]
    assert centres["long"].weight + centres["short"].weight == total


def test_per_half_fits_are_fixed_points(spark, sf_mid):
    counts = cleaned(spark, sf_mid).groupBy("half", "url", "hed").agg(F.count(F.lit(1)).alias("link_count"))
    points = classify.link_points(counts).cache()
    models = fit_grouped(points, "half").collect()
    assert len(models) == points.select("half").distinct().count()
    labelled = nearer_long(points, spark.createDataFrame(models), "half")
    by_half = {}
    for r in labelled.select("half", "x", "y", "z", "link_count", "is_long").collect():
        by_half.setdefault(r.half, []).append((r.x, r.y, r.z, r.link_count, r.is_long))
    for m in models:
        _check_fixed_point(by_half[m.half], (m.lx, m.ly, m.lz), (m.sx, m.sy, m.sz))


def test_correction_rules(spark):
    model = classify.LinkModel((1.0, 0.0, 0.0), (0.0, 0.5, 0.5))
    # Made-up links: (url, hed, count) chosen so all land in the long-term cluster.
    rows = [("http://a.example/x", "AP WORLD", 1000), ("http://a.example/y", "", 1000),
            ("http://news.example/a", "Some story", 1000), ("http://WWW.FRONTPAGE.example/z", "Some story", 1000),
            ("http://b.example/buycytotec", "Some story", 1000), ("http://b.example/buycytotec/x", "Some story", 1000)]
    df = classify.link_points(spark.createDataFrame(rows, "url string, hed string, link_count bigint"))
    got = {r.url: r.link_type for r in classify.label_points(df, model).collect()}
    assert got == {"http://a.example/x": "l", "http://a.example/y": "l", "http://news.example/a": "s",
                   "http://WWW.FRONTPAGE.example/z": "l", "http://b.example/buycytotec": "l",
                   "http://b.example/buycytotec/x": "s"}
    short = classify.LinkModel((1.0, 0.0, 0.0), (0.0, 0.0, 0.0))
    far = classify.link_points(spark.createDataFrame([("http://a.example/q", "AP", 1)], "url string, hed string, link_count bigint"))
    assert classify.label_points(far, short).first().link_type == "s"


@pytest.mark.parametrize("rows", [[], [("2010-01-01 00:00:00", "http://a.example/", "A", False, False, "H1Y2010")] * 3])
def test_degenerate_inputs(spark, rows):
    df = spark.createDataFrame(rows, LINK_ROW)
    types = classify.link_types(df).collect()
    assert all(r.link_type == "s" for r in types)
    assert classify.cluster_centres(df).count() == 0


def test_classified_rows_consistent(spark, sf_mid):
    rows = jobs.classified_links(spark, sf_mid)
    assert rows.count() == cleaned(spark, sf_mid).count()
    assert rows.groupBy("url", "hed").agg(F.count_distinct("link_type").alias("n")).where("n > 1").count() == 0
    types = jobs.link_types(spark, sf_mid).withColumnRenamed("link_type", "fitted")
    joined = rows.select("url", "hed", "link_type").distinct().join(types, ["url", "hed"])
    assert joined.count() == types.count()
    assert joined.where(F.col("link_type") != F.col("fitted")).count() == 0
    preview = jobs.classified_preview(spark, sf_mid).collect()
    assert len(preview) == 5


def test_apply_model_uses_stored_centres(spark, sf_mid):
    applied = jobs.apply_link_model(spark, sf_mid)
    later = cleaned(spark, sf_mid).where(F.substring("half", 4, 4).cast("int") >= 2010)
    assert applied.count() == later.select("url", "hed").distinct().count()
    assert set(r.link_type for r in applied.select("link_type").distinct().collect()) <= {"l", "s"}


def test_one_half_classification(spark, sf_mid):
    one = jobs.classified_links(spark, sf_mid, halves=["H2Y2010"])
    assert one.count() == cleaned(spark, sf_mid).where(F.col("half") == "H2Y2010").count()
    assert {r.half for r in one.select("half").distinct().collect()} == {"H2Y2010"}
    types = jobs.link_types(spark, sf_mid, halves=["H2Y2010"])
    assert types.count() == one.select("url", "hed").distinct().count()


def test_fit_stable_under_repartitioning(spark, sf_mid):
    base = classify.link_points(classify.link_counts(cleaned(spark, sf_mid))).cache()
    models = [classify.fit_link_model(base.repartition(n)) for n in (1, 4, 7)]
    for m in models[1:]:
        assert max(abs(a - b) for a, b in zip(m.long_centre, models[0].long_centre)) < 1e-3
        assert max(abs(a - b) for a, b in zip(m.short_centre, models[0].short_centre)) < 1e-3
    typed = [
        {(r.url, r.hed): r.link_type for r in classify.label_points(base, m).collect()} for m in models
    ]
    assert typed[0] == typed[1] == typed[2]


def test_model_store_round_trip(spark):
    import tempfile

    path = tempfile.mkdtemp(prefix="linkscope-model-") + "/m"
    model = classify.LinkModel((0.9, 0.05, 0.05), (0.01, 0.6, 0.39))
    classify.save_link_model(model, path, spark, "H2Y2001", "H2Y2009")
    assert classify.load_link_model(spark, path) == model
    stored = spark.read.parquet(path).select("train_first_half", "train_last_half").distinct().collect()
    assert [tuple(r) for r in stored] == [("H2Y2001", "H2Y2009")]
    empty = tempfile.mkdtemp(prefix="linkscope-model-") + "/m"
    classify.save_link_model(classify.LinkModel(None, None), empty, spark, None, None)
    assert not classify.load_link_model(spark, empty).fitted


def test_malformed_half_labels_have_no_order(spark):
    from linkscope.functions.times import half_order

    rows = spark.createDataFrame([("H2Y2010",), ("",), ("unknown",), (None,)], "half string")
    assert [r[0] for r in rows.select(half_order(rows["half"])).collect()] == [4021, None, None, None]
