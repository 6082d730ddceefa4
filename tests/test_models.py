import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.operators import boosting, curves, models, sampling
from riskframe.plans import training

FEATURES = ["x1", "x2", "x3"]


@pytest.fixture(scope="module")
def planted(spark):
    # Made-up rows with a planted signal: label depends on x1 and x2, x3 is noise.
    df = spark.range(3000).select(
        F.col("id").alias("site_id"),
        F.rand(1).alias("x1"),
        F.rand(2).alias("x2"),
        F.rand(3).alias("x3"),
        F.rand(4).alias("noise"),
    )
    df = df.withColumn("label", ((F.col("x1") + F.col("x2") + 0.6 * F.col("noise")) > 1.3).cast("int"))
    split = sampling.stratified_split(df, "site_id", "label", 0.3, 42)
    return split.cache()


def test_boosted_recovers_signal(spark, planted, scratch):
    train = planted.where("split = 'train'")
    test = planted.where("split = 'test'")
    model = models.fit_pipeline(train, FEATURES, models.BoostParams(n_trees=15, max_depth=3).estimator())
    pred = models.predict_probability(model, test, ["site_id", "label"])
    assert pred.count() == test.count()
    assert pred.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert curves.roc_auc(pred, "label", "probability").first().auc > 0.85
    models.save_model(spark, model, scratch, {})
    imp = {r.feature: r for r in models.importance_table(models.tree_nodes(spark, scratch), FEATURES).collect()}
    assert sum(r.importance for r in imp.values()) == pytest.approx(1.0)
    assert imp["x3"].rank == 3


def test_shuffled_labels_near_chance(spark, planted):
    shuffled = sampling.shuffle_rows(planted, "site_id", 9, "pos")
    # Pair each row with the label of another row: label taken from the row at the next position.
    lab = shuffled.select(((F.col("pos") + 1) % 3000).alias("pos"), F.col("label").alias("other"))
    mixed = shuffled.join(lab, "pos").drop("label").withColumnRenamed("other", "label")
    train = mixed.where("split = 'train'")
    test = mixed.where("split = 'test'")
    model = models.fit_pipeline(train, FEATURES, models.BoostParams(n_trees=10, max_depth=3).estimator())
    auc = curves.roc_auc(models.predict_probability(model, test, ["label"]), "label", "probability").first().auc
    assert abs(auc - 0.5) < 0.08


def test_forest(spark, planted):
    train = planted.where("split = 'train'")
    test = planted.where("split = 'test'")
    model = models.fit_pipeline(train, FEATURES, models.ForestParams(n_trees=20, max_depth=8).estimator())
    pred = models.predict_probability(model, test, ["label"])
    assert curves.roc_auc(pred, "label", "probability").first().auc > 0.85


def test_unseen_level_encodes_as_zeros(spark):
    layout = {"features": ["slope", "lithology_granite", "lithology_shale"], "levels": ["Granite", "Shale"]}
    df = spark.createDataFrame([(1, 5.0, "Granite"), (2, 6.0, "Marble"), (3, 7.0, None)], "site_id long, slope double, lithology string")
    got = {r.site_id: r for r in training.encode_like_training(df, layout, ["site_id"]).collect()}
    assert (got[1].lithology_granite, got[1].lithology_shale) == (1, 0)
    assert (got[2].lithology_granite, got[2].lithology_shale) == (0, 0)
    assert (got[3].lithology_granite, got[3].lithology_shale) == (0, 0)
    with pytest.raises(ValueError, match="twi"):
        training.encode_like_training(df, {"features": ["slope", "twi"], "levels": []}, ["site_id"])


def test_models_grown_together_equal_those_grown_alone(spark, planted):
    data = models.assembler(FEATURES).transform(planted).select("features", "label").coalesce(2).cache()
    both = [models.BoostParams(10, 2, 0.1, 0.8, 0.8), models.BoostParams(3, 3, 0.3, 1.0, 1.0)]
    passes = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("together", "two models")
    together = boosting.fit_together(data, [p.estimator() for p in both])
    # Preparing the rows included, these are fewer jobs than the levels of all trees.
    assert len(passes.getJobIdsForGroup("together")) < 10 * 2 + 3 * 3
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for params, model in zip(both, together):
        alone = params.estimator().fit(data)
        assert model.getOrDefault("nodes") == alone.getOrDefault("nodes")
        assert len(model.trees) == params.n_trees


def test_rows_are_weighed_once_per_tree(spark, planted, monkeypatch):
    data = models.assembler(FEATURES).transform(planted).select("features", "label").coalesce(1).cache()
    blocks, weigh = spark.sparkContext.accumulator(0), boosting._row_weights

    def counted(*args):
        blocks.add(1)
        return weigh(*args)

    monkeypatch.setattr(boosting, "_row_weights", counted)
    model = models.BoostParams(n_trees=3, max_depth=3).estimator().fit(data)
    assert all(tree.numNodes > 7 for tree in model.trees)
    # All rows are in one block, and every tree takes three passes over it.
    assert blocks.value == 3


def test_few_rows_take_one_task_per_pass(spark, planted):
    data = models.assembler(FEATURES).transform(planted).select("features", "label").repartition(4).cache()
    spark.sparkContext.setJobGroup("few rows", "one model")
    models.BoostParams(1, 1).estimator().fit(data)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    last = tracker.getJobInfo(max(tracker.getJobIdsForGroup("few rows")))
    assert tracker.getStageInfo(max(last.stageIds)).numTasks == 1


def test_rows_reach_the_leaves_that_a_walk_finds():
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 8, (3, 500)).astype(np.uint8)
    # Made-up trees with leaves at every depth.
    for depth in (1, 3, 9):
        tree = np.zeros((2 << depth) - 1, boosting.NODE)
        tree["feature"] = -1
        tree["rows"][0] = 1
        for i in range((1 << depth) - 1):
            if tree["rows"][i] and rng.random() < 0.8:
                tree["feature"][i], tree["cut"][i] = rng.integers(3), rng.integers(7)
                tree["rows"][2 * i + 1 : 2 * i + 3] = 1
        tree["value"] = rng.random(len(tree))

        def walk(row):
            i = 0
            while tree["feature"][i] >= 0:
                i = 2 * i + 1 + int(row[tree["feature"][i]] > tree["cut"][i])
            return tree["value"][i]

        assert boosting.margins(codes, [tree], 500).tolist() == [walk(row) for row in codes.T]
        fixed = [codes[0], 3, codes[2]]
        assert boosting.margins(fixed, [tree], 500).tolist() == [walk((a, 3, c)) for a, c in zip(codes[0], codes[2])]


def test_features_counted_together_have_the_sums_of_each():
    rng = np.random.default_rng(6)
    bins = [32, 32, 5, 2, 2, 1]
    codes = np.stack([rng.integers(0, b, 4000) for b in bins]).astype(np.uint8)
    labels = rng.choice(np.array([-1, 1], np.int8), 4000)
    # Two numeric features and three others fit one count each, so a pass makes fewer counts than there are features.
    packs = boosting._packs(bins)
    assert len(packs) < len(bins) and sorted(f for p in packs for f in p) == list(range(len(bins)))
    tree = np.zeros(7, boosting.NODE)
    tree["feature"] = [0, -1, -1, -1, -1, -1, -1]
    tree["cut"][0] = 15
    ((rows, residuals),) = next(boosting._level_sums(0, iter([(codes, labels, np.zeros((1, 4000)))]), [(0, [], tree, 1.0, [1])], 1, True, bins))
    for f, width in enumerate(bins):
        for node in (0, 1):
            for b in range(width):
                here = (codes[f] == b) & ((codes[0] > 15) == node)
                assert (rows[f, node, b], residuals[f, node, b] * boosting.UNIT) == (here.sum(), labels[here].sum(dtype=int))


def test_responses_are_the_means_of_changed_rows(spark, planted):
    model = models.fit_pipeline(planted, FEATURES, models.BoostParams(n_trees=6, max_depth=3).estimator())
    settings = [{"x1": 0.2}, {"x1": 0.9}, {"x2": 0.5, "x3": 1.0}, {}]
    found = {r.setting: r.mean_probability for r in models.mean_responses(model, planted, settings).collect()}
    for i, given in enumerate(settings):
        changed = planted.withColumns({f: F.lit(v) for f, v in given.items()}) if given else planted
        assert found[i] == pytest.approx(models.predict_probability(model, changed, []).agg(F.avg("probability")).first()[0])
