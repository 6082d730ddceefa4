"""The susceptibility study end to end, for the four- and eight-factor presets.

One call runs every step and stores each result table under
``<storage>/study_<preset>/``:

1. balance the labelled current sites with complete preset factors,
   one-hot encode lithology and split 70/30 (``training_set``);
2. fit the base boosted trees and evaluate them on the test split
   (``base_predictions``, ``base_report``, ``base_confusion``, ``base_roc``,
   ``importance``);
3. tune by five-fold cross-validated AUC over the study grid
   (``search``, ``search_folds``), refit the best candidate and compare
   scorecard, base and tuned models on the test rows (``comparison``);
4. score the synthetic grid layers of every valid map tile with the tuned
   model (``grid_map``);
5. compute the factor correlations of the balanced sites with the
   collinear relief factor (``correlations``).

It returns one row per stored table with its path and row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scorecard import PRESETS
from riskframe.operators import curves, metrics, models, sampling, tuning
from riskframe.operators.correlation import correlation_matrix
from riskframe.operators.features import derive_affine, distinct_levels, indicator_columns
from riskframe.operators.grid import susceptibility_map
from riskframe.plans import maps as map_jobs
from riskframe.plans.sites import current_sites
from riskframe.plans.training import compare_with_models
from riskframe.sources import surveys
from riskframe.storage import materialize, table_path, write_table

SEED = 42

# Numeric model factors of each preset; lithology is added as indicators.
PRESET_FACTORS = {
    "basic": ("slope", "rainfall", "fault_distance"),
    "extended": ("slope", "rainfall", "fault_distance", "twi", "river_distance", "road_distance", "curvature"),
}


def run_study(
    spark: SparkSession,
    data_dir: str,
    preset: str,
    grid: dict | None = None,
    folds: int = 5,
    parallelism: int | None = None,
    base_params: models.BoostParams = models.BoostParams(seed=SEED),
) -> DataFrame:
    card = PRESETS[preset]
    numeric = list(PRESET_FACTORS[preset])
    grid = tuning.BOOST_GRID if grid is None else grid
    root = table_path(spark, data_dir, f"study_{preset}")
    stored: list[tuple[str, str, int]] = []

    def store(name: str, df: DataFrame, **kw) -> DataFrame:
        out = write_table(df, f"{root}/{name}", **kw)
        stored.append((name, f"{root}/{name}", out.count()))
        return out

    complete = F.lit(True)
    for f in numeric:
        complete = complete & F.col(f).isNotNull()
    cols = tuple(numeric) + ("lithology", "landslide")
    eligible = materialize(surveys.labelled(current_sites(spark, data_dir, cols)).where(complete))
    balanced = sampling.balance_classes(eligible, "site_id", "landslide", SEED)
    balanced = store("balanced", balanced.select("site_id", F.col("landslide").alias("label"), *numeric, "lithology"))

    levels = distinct_levels(balanced, "lithology")
    encoded = balanced.select("site_id", "label", *numeric, "lithology", *indicator_columns("lithology", levels))
    features = numeric + [f"lithology_{lv.lower()}" for lv in levels]
    layout = {"features": features, "levels": levels, "numeric": numeric}
    table = store("training_set", sampling.stratified_split(encoded, "site_id", "label", 0.3, SEED), cluster_by=["site_id"])
    train = table.where(F.col("split") == "train")
    test = table.where(F.col("split") == "test")

    base = models.fit_pipeline(train, features, base_params.estimator())
    models.save_model(spark, base, f"{root}/models/base", layout)
    pred = store("base_predictions", models.predict_probability(base, test, ["site_id", "label"]))
    counts = metrics.confusion_counts(pred, "label", "predicted")
    store("base_report", metrics.classification_report(counts))
    store("base_confusion", metrics.confusion_matrix(counts))
    store("base_roc", curves.roc_curve(pred, "label", "probability"))
    store("importance", models.importance_table(models.tree_nodes(spark, f"{root}/models/base"), features))

    folded = sampling.stratified_folds(train, "site_id", "label", folds, SEED)
    candidates = tuning.grid_candidates(grid, models.BoostParams)
    scores = store("search_folds", tuning.boosted_search(folded, features, candidates, parallelism=parallelism))
    ranked = store("search", tuning.rank_candidates(scores, tuning.candidate_table(spark, candidates)))
    best = ranked.where(F.col("rank") == 1).first()
    params = models.BoostParams(
        int(best["n_trees"]), int(best["max_depth"]), float(best["learning_rate"]),
        float(best["row_sampling"]), float(best["feature_sampling"]), SEED,
    )
    tuned = models.fit_pipeline(train, features, params.estimator())
    models.save_model(spark, tuned, f"{root}/models/tuned", layout)

    store("comparison", compare_with_models(test, card, {"base": base, "tuned": tuned}))

    grid_layers = map_jobs.tile_grid_layers(spark, data_dir)
    grid_map = susceptibility_map(grid_layers, tuned, ["tile_id", "node", "row", "col", "x", "y"], layout)
    store("grid_map", grid_map, cluster_by=["tile_id"], sort_by=["tile_id", "node"])

    with_relief = derive_affine(balanced.select(*numeric), "relief", "slope", 2.0, 0.0)
    store("correlations", correlation_matrix(materialize(with_relief), numeric + ["relief"]))

    return spark.createDataFrame(stored, "result string, path string, rows bigint")


def study_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four-factor study end to end; one row per stored result table."""
    return run_study(spark, data_dir, "basic")


def study_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-factor study end to end; one row per stored result table."""
    return run_study(spark, data_dir, "extended")
