"""Results of sketch and model jobs against plain counts over the same rows."""

import os

import pytest
from pyspark.sql import functions as F

from riskframe.operators import models
from riskframe.plans import maps, sites, study, training


def plain_auc(rows):
    """Share of (positive, negative) pairs that the probability puts in order, ties as half."""
    good = [r.probability for r in rows if r.label == 1]
    bad = [r.probability for r in rows if r.label == 0]
    return sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad))


@pytest.fixture()
def own_storage(spark, scratch):
    spark.conf.set("spark.riskframe.storage", scratch)
    yield scratch
    spark.conf.unset("spark.riskframe.storage")


def test_factor_quantiles_have_the_right_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    current = sites.current_sites(spark, data_dir).toPandas()
    found = sites.approx_factor_quantiles(spark, data_dir).collect()
    assert len(found) == 7 * len(sites.QUANTILE_PROBS)
    for r in found:
        values = current[r.factor].dropna()
        assert r.n == len(values)
        slack = 1e-4 + 1 / r.n
        assert (values < r.value).mean() - slack <= r.p <= (values <= r.value).mean() + slack


def test_distinct_sites_are_close(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    valid = sites.valid_surveys(spark, data_dir)
    exact = {
        r.district_id: r
        for r in valid.groupBy("district_id").agg(F.countDistinct("survey_id").alias("surveys"), F.countDistinct("site_id").alias("sites")).collect()
    }
    found = sites.approx_distinct_sites_by_district(spark, data_dir).collect()
    assert {r.district_id for r in found} == set(exact)
    for r in found:
        assert r.surveys == exact[r.district_id].surveys
        assert abs(r.approx_sites - exact[r.district_id].sites) <= max(1, 0.05 * exact[r.district_id].sites)


def test_boosted_trees_evaluated_and_applied(spark, data_root, own_storage, monkeypatch):
    monkeypatch.setattr(training, "BASE_PARAMS", models.BoostParams(n_trees=15, max_depth=3))
    data_dir = os.path.join(data_root, "sf0.01")
    tested = training.fit_boosted_trees(spark, data_dir).collect()
    auc = plain_auc(tested)
    assert auc >= 0.75
    report = {r["class"]: r for r in training.boosted_test_evaluation(spark, data_dir).collect()}
    for label in (0, 1):
        r = report[str(label)]
        assert r.tp == sum(t.label == label and t.predicted == label for t in tested)
        assert r.fp == sum(t.label != label and t.predicted == label for t in tested)
        assert r.fn == sum(t.label == label and t.predicted != label for t in tested)
        assert r.auc == pytest.approx(auc)
        assert r.accuracy == pytest.approx(sum(t.label == t.predicted for t in tested) / len(tested))
    applied = {r.site_id: r for r in training.predict_site_probability(spark, data_dir).collect()}
    for t in tested:
        assert applied[t.site_id].probability == pytest.approx(t.probability)
        assert applied[t.site_id].landslide == t.label


def test_forest_separates_the_classes(spark, data_root, own_storage, monkeypatch):
    monkeypatch.setattr(training, "FOREST_PARAMS", models.ForestParams(n_trees=20, max_depth=8, min_split=2))
    tested = training.fit_random_forest(spark, os.path.join(data_root, "sf0.01")).collect()
    assert plain_auc(tested) >= 0.75
    assert all(t.predicted == (t.probability > 0.5) for t in tested)


def test_study_stores_every_result(spark, data_root, own_storage):
    data_dir = os.path.join(data_root, "sf0.001")
    small = {"feature_sampling": (1.0,), "learning_rate": (0.1,), "max_depth": (2,), "n_trees": (1, 2), "row_sampling": (1.0,)}
    stored = study.run_study(spark, data_dir, "basic", small, folds=2, base_params=models.BoostParams(n_trees=2, max_depth=2))
    rows = {r.result: r for r in stored.collect()}
    assert rows["training_set"].rows == rows["balanced"].rows
    assert (rows["search"].rows, rows["search_folds"].rows, rows["comparison"].rows) == (2, 4, 3)
    assert rows["grid_map"].rows == maps.tile_grid_nodes(spark, data_dir).count()
    split = spark.read.parquet(rows["training_set"].path).where("split = 'test'").count()
    assert rows["base_predictions"].rows == split
    classes = spark.read.parquet(rows["balanced"].path).groupBy("label").count().collect()
    assert len({r["count"] for r in classes}) == 1 and len(classes) == 2
