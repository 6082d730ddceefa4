"""The coarse search ends with a useful model that later jobs apply."""

import os
import threading

from pyspark.sql import functions as F

from riskframe.operators import models
from riskframe.plans import maps, training
from riskframe.storage import input_version


def test_coarse_search_to_scored_map(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    ranked = training.coarse_boosted_search(spark, data_dir).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 9))
    assert ranked[0].mean_auc == max(r.mean_auc for r in ranked)

    winner = training.coarse_search_winner(spark, data_dir).first()
    assert (winner.n_trees, winner.max_depth, winner.learning_rate) == (ranked[0].n_trees, ranked[0].max_depth, ranked[0].learning_rate)
    assert winner.cv_auc == ranked[0].mean_auc
    assert winner.test_auc >= 0.75

    cells = training.map_cells_coarse_winner(spark, data_dir)
    assert cells.count() == maps.cleaned_cells(spark, data_dir).count()
    assert cells.where(~F.col("probability").between(0, 1)).isEmpty()
    assert not cells.where("probability is not null").isEmpty()


def test_winner_compared_on_the_same_rows(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(training, "BASE_PARAMS", models.BoostParams(n_trees=2, max_depth=2))
    one = {"feature_sampling": (1.0,), "learning_rate": (0.1,), "max_depth": (2,), "n_trees": (2,), "row_sampling": (1.0,)}
    monkeypatch.setitem(training.SEARCHES, "coarse", one)
    spark.conf.set("spark.riskframe.storage", scratch)
    try:
        rows = {r.scorer: r for r in training.compare_base_and_coarse_winner(spark, os.path.join(data_root, "sf0.001")).collect()}
    finally:
        spark.conf.unset("spark.riskframe.storage")
    assert set(rows) == {"scorecard", "base", "tuned"}
    assert len({r.n for r in rows.values()}) == 1
    assert all(0 <= r.auc <= 1 for r in rows.values())


def test_missing_models_are_fitted_side_by_side(spark, data_root, scratch, monkeypatch):
    both = threading.Barrier(2, timeout=30)

    def fitted(*_):
        both.wait()
        return "model", {}

    monkeypatch.setattr(training, "base_model", fitted)
    monkeypatch.setattr(training, "_tuned_model", fitted)
    monkeypatch.setattr(training, "compare_with_models", lambda test, card, found: found)
    spark.conf.set("spark.riskframe.storage", scratch)
    try:
        found = training.compare_base_and_coarse_winner(spark, os.path.join(data_root, "sf0.001"))
    finally:
        spark.conf.unset("spark.riskframe.storage")
    assert found == {"base": "model", "tuned": "model"}


def test_input_version_only_lists_files(spark, scratch):
    # Made-up files that no Parquet reader could open, in a folder whose name looks like a pattern.
    folder = os.path.join(scratch, "t 1{a}")
    os.mkdir(folder)
    table = lambda: spark.read.schema("a int").parquet(folder.replace("{", "\\{").replace("}", "\\}"))
    names = []
    for i in range(3):
        with open(os.path.join(folder, f"part-{i % 2}.parquet"), "w") as f:
            f.write("x" * (i + 1))
        names.append(input_version(table()))
        assert names[-1] == input_version(table())
    assert len(set(names)) == 3
