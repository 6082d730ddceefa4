"""Jobs on the model's reliability, against plain counts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskframe.functions.scorecard import at_base_rate
from riskframe.operators import models
from riskframe.operators.validation import hold_out_groups
from riskframe.plans import maps, reliability, sites, training


@pytest.fixture()
def small_model(spark, scratch, monkeypatch):
    monkeypatch.setattr(training, "BASE_PARAMS", models.BoostParams(n_trees=5, max_depth=3))
    spark.conf.set("spark.riskframe.storage", scratch)
    yield
    spark.conf.unset("spark.riskframe.storage")


def test_importance_is_the_mean_gain_per_split(spark):
    # Made-up nodes of two trees: "rare" splits once with a large gain, "often" three times with small ones.
    nodes = [(0, 0, 0, 100, 0.5), (0, 1, 1, 60, 0.1), (0, 2, None, 40, -1.0), (1, 0, 1, 100, 0.12), (1, 1, 1, 20, 0.9)]
    df = spark.createDataFrame(nodes, "tree int, node int, feature int, rows long, gain double")
    found = {r.feature: (r.importance, r["rank"]) for r in models.importance_table(df, ["rare", "often", "unused"]).collect()}
    total = 50 + (6 + 12 + 18) / 3
    assert found == {"rare": (pytest.approx(50 / total), 1), "often": (pytest.approx(12 / total), 2), "unused": (0, 3)}
    assert {r.importance for r in models.importance_table(df.limit(0), ["a", "b"]).collect()} == {0}


def test_saved_nodes_hold_the_rows_of_their_children(spark, scratch):
    df = spark.range(500).select((F.col("id") % 2).alias("label"), (F.col("id") % 7).cast("double").alias("x"), F.col("id").cast("double").alias("y"))
    model = models.fit_pipeline(df, ["x", "y"], models.BoostParams(n_trees=2, max_depth=2, row_sampling=1.0).estimator())
    models.save_model(spark, model, scratch, {})
    nodes = models.tree_nodes(spark, scratch).collect()
    assert {n.tree for n in nodes} == {0, 1}
    assert all(n.rows == 500 for n in nodes if n.node == 0)
    assert sum(n.feature is not None for n in nodes) == sum(t.numNodes // 2 for t in model.stages[-1].trees)


def test_no_row_trains_the_model_of_its_own_group(spark):
    # Made up for the test: in each region another value of "site" gives the label away.
    rows = [(i, f"r{i % 3}", int(i % 2), float(i % 2) if i % 3 else 1.0 - i % 2, "A" if i % 3 else "B") for i in range(600)]
    df = spark.createDataFrame(rows, "id long, region string, y int, x double, kind string")
    predicted, sizes = hold_out_groups(df, "region", ["r0", "r1", "r2"], models.BoostParams(n_trees=3, max_depth=1), "id", "y", ["x"], "kind")
    right = predicted.select("region", ((F.col("probability") > 0.5) == (F.col("y") == 1)).alias("right"))
    shares = {r.region: r.share for r in right.groupBy("region").agg(F.avg(F.col("right").cast("int")).alias("share")).collect()}
    # Region r0 contradicts what the others teach; a model that had seen it would do better there.
    assert shares["r0"] == 0
    assert {r.region: r.train_rows for r in sizes.collect()} == {"r0": 400, "r1": 400, "r2": 400}


def test_provinces_are_judged_whole(spark, data_root, small_model):
    data_dir = os.path.join(data_root, "sf0.01")
    found = {r.province: r for r in reliability.province_holdout_validation(spark, data_dir).collect()}
    provinces = spark.read.parquet(f"{data_dir}/districts.parquet")
    assert set(found) == {r.province for r in provinces.select("province").distinct().collect()}
    surveyed = training.eligible_sites(spark, data_dir, ("district_id",)).join(provinces, "district_id").toPandas()
    for name, r in found.items():
        own, others = surveyed[surveyed.province == name], surveyed[surveyed.province != name]
        assert (r.test_sites, r.landslides) == (len(own), own.landslide.sum())
        assert r.train_sites == 2 * others.landslide.value_counts().min()
        assert r.auc > 0.7


def test_model_of_the_past_meets_only_new_sites(spark, data_root, small_model):
    data_dir = os.path.join(data_root, "sf0.01")
    cutoff = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = sites.valid_surveys(spark, data_dir).select("site_id", F.greatest("surveyed_at", F.lit(cutoff)).alias("made"), F.greatest("loaded_at", F.lit(cutoff)).alias("came"))
    # A site is new if none of its surveys was made or delivered by the cutoff.
    new = rows.groupBy("site_id").agg(F.min("made").alias("made"), F.min("came").alias("came")).where((F.col("made") > F.lit(cutoff)) & (F.col("came") > F.lit(cutoff)))
    new = training.eligible_sites(spark, data_dir, ("surveyed_at",)).join(new, "site_id").toPandas()
    found = {r.year: r for r in reliability.model_aging_by_year(spark, data_dir, cutoff).collect()}
    years = new.groupby(new.surveyed_at.dt.year).landslide.agg(["size", "sum"])
    assert {y: (r.test_sites, r.landslides) for y, r in found.items()} == {y: tuple(v) for y, v in years.iterrows()}
    past = sites.site_history(spark, data_dir).where((F.col("known_from") <= F.lit(cutoff)) & (F.col("known_to").isNull() | (F.col("known_to") > F.lit(cutoff))))
    classes = past.where(training.complete_factors() & F.col("landslide").isin(0, 1)).groupBy("landslide").count().collect()
    assert {r.train_sites for r in found.values()} == {2 * min(c["count"] for c in classes)}
    assert all(r.auc > 0.65 and r.scorecard_auc > 0.65 for r in found.values() if r.test_sites > 500)


def test_uncertain_cells(spark, data_root, small_model):
    data_dir = os.path.join(data_root, "sf0.001")
    found = reliability.map_model_uncertainty(spark, data_dir).toPandas()
    assert len(found) == maps.cleaned_cells(spark, data_dir).count()
    known = found.dropna()
    assert len(known) == maps.cleaned_cells(spark, data_dir).where(training.complete_factors()).count()
    low, mean, high = known.min_probability, known.mean_probability, known.max_probability
    assert (0 <= low).all() and (low <= mean + 1e-9).all() and (mean <= high + 1e-9).all() and (high <= 1).all() and (low < high).any()
    assert ((known.high_votes == 5) == (low > 0.5)).all() and ((known.high_votes == 0) == (high <= 0.5)).all()


def test_response_follows_the_planted_factors(spark, data_root, small_model):
    data_dir = os.path.join(data_root, "sf0.01")
    found = reliability.factor_response_curves(spark, data_dir).toPandas()
    eligible = training.eligible_sites(spark, data_dir).toPandas()
    for factor, curve in found[found.factor != "lithology"].groupby("factor"):
        values = eligible[factor].sort_values().tolist()
        assert sorted(curve.value) == sorted({values[-(-k * len(values) // 10) - 1] for k in range(1, 10)})
    rain = found[found.factor == "rainfall"].sort_values("value").mean_probability.tolist()
    rock = found[found.factor == "lithology"].set_index("lithology").mean_probability
    assert rain[-1] > rain[0] and rock["Mudstone"] > rock["Granite"]


def test_base_rate_correction(spark, data_root, small_model):
    assert spark.range(1).select(at_base_rate(F.lit(0.5), F.lit(0.75))).first()[0] == 0.75
    data_dir = os.path.join(data_root, "sf0.001")
    cells = reliability.base_rate_corrected_map(spark, data_dir).toPandas()
    assert len(cells) == maps.cleaned_cells(spark, data_dir).count()
    complete = maps.cleaned_cells(spark, data_dir).where(training.complete_factors()).count()
    assert cells.probability.notna().sum() == cells.raw_probability.notna().sum() == complete
    known = cells.dropna().sort_values(["raw_probability", "probability"])
    assert known.probability.is_monotonic_increasing and known.probability.between(0, 1).all()
    assert cells.base_rate.nunique() == 1 and 0.5 < cells.base_rate[0] < 1


def test_class_breaks_have_the_right_rank_on_every_tile(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    cells = maps.scored_cells(spark, data_dir).select("tile_id", "probability").toPandas()
    found = maps.tile_class_breaks(spark, data_dir).toPandas().set_index("tile_id")
    assert set(found.index) == set(cells.tile_id)
    for tile, own in cells.groupby("tile_id").probability:
        own = own.dropna()
        assert found.scored[tile] == len(own)
        for name, p in maps.CLASS_BREAKS.items():
            b = found[name][tile]
            assert (own <= b).mean() >= p - 0.01 and (own < b).mean() <= p + 0.01
        assert found.loc[tile, list(maps.CLASS_BREAKS)].is_monotonic_increasing
