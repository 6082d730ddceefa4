"""Model jobs: training table, boosted trees, random forest, tuning and model maps.

``prepare_training_set`` stores the model table and its layout (feature
order and lithology levels).  Model jobs store their fitted models beside
it; downstream jobs (prediction, comparison, model maps) load the stored
model when it exists and fit it otherwise, as a scheduled pipeline would.

Balancing precedes the split, as in the study, so test metrics and model
probabilities assume a 50 % base rate.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from riskframe.functions.scorecard import EXTENDED, Scorecard
from riskframe.operators import curves, metrics, models, sampling, tuning
from riskframe.operators.compare import compare_models
from riskframe.operators.features import align_features, distinct_levels, indicator_columns, indicator_name
from riskframe.operators.grid import susceptibility_map
from riskframe.plans import maps as map_jobs
from riskframe.plans.sites import current_sites
from riskframe.sources import surveys, tables
from riskframe.sources.schemas import NUMERIC_FACTORS
from riskframe.storage import input_version, materialize, table_path, write_table

SEED = 42
BASE_PARAMS = models.BoostParams(n_trees=200, max_depth=4, learning_rate=0.1, row_sampling=0.8, feature_sampling=0.8, seed=SEED)
FOREST_PARAMS = models.ForestParams(n_trees=100, max_depth=30, min_split=2, seed=SEED)


def complete_factors() -> F.Column:
    cond = None
    for f in NUMERIC_FACTORS:
        c = F.col(f).isNotNull()
        cond = c if cond is None else (cond & c)
    return cond


# ------------------------------------------------------------ training table


def eligible_sites(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Labelled current sites with complete numeric factors, with ``columns`` beside factors and label."""
    cols = NUMERIC_FACTORS + ("lithology", "landslide") + columns
    return materialize(surveys.labelled(current_sites(spark, data_dir, cols)).where(complete_factors()))


def build_training_set(spark: SparkSession, data_dir: str, seed: int = SEED, test_size: float = 0.3) -> tuple[DataFrame, dict]:
    """Balanced, encoded and split model table (lazy) and its layout."""
    eligible = tables.factor_table(eligible_sites(spark, data_dir), "site_id", NUMERIC_FACTORS, ["lithology"], "landslide")
    balanced = sampling.balance_classes(eligible, "site_id", "landslide", seed)
    balanced = materialize(balanced.select("site_id", F.col("landslide").alias("label"), *NUMERIC_FACTORS, "lithology"))
    levels = distinct_levels(balanced, "lithology")
    encoded = balanced.select("site_id", "label", *NUMERIC_FACTORS, *indicator_columns("lithology", levels))
    split = sampling.stratified_split(encoded, "site_id", "label", test_size, seed)
    indicators = [f"lithology_{lv.lower()}" for lv in levels]
    layout = {"features": list(NUMERIC_FACTORS) + indicators, "levels": levels, "numeric": list(NUMERIC_FACTORS)}
    return split, layout


def artefact_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where something learned from the surveys is stored; changed surveys get a new place, so nothing outdated is used."""
    return f"{table_path(spark, data_dir, name)}/{input_version(tables.site_surveys(spark, data_dir))}"


def prepare_training_set(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Store the model table (one row per balanced site with its split) and its layout."""
    table, layout = build_training_set(spark, data_dir, seed)
    stored = write_table(table, artefact_path(spark, data_dir, "training_set"), cluster_by=["site_id"])
    spark.createDataFrame([(layout["features"], layout["levels"])], "features array<string>, levels array<string>").coalesce(
        1
    ).write.mode("overwrite").json(artefact_path(spark, data_dir, "training_layout"))
    return stored


def training_set(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict]:
    """The stored model table and layout, built first when missing."""
    try:
        table = spark.read.parquet(artefact_path(spark, data_dir, "training_set"))
        row = spark.read.json(artefact_path(spark, data_dir, "training_layout")).first()
        levels = list(row["levels"])
        layout = {"features": list(row["features"]), "levels": levels, "numeric": list(NUMERIC_FACTORS)}
        return table, layout
    except AnalysisException:
        prepare_training_set(spark, data_dir)
        return training_set(spark, data_dir)


def encode_like_training(df: DataFrame, layout: dict, keys: list[str]) -> DataFrame:
    """Training layout for new rows: training levels only, unseen or NULL as all zeros."""
    enc = df.select(*[c for c in df.columns if c != "lithology"], *indicator_columns("lithology", layout["levels"]))
    return align_features(enc, layout["features"], keys)


def align_cells_to_training_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned map cells in the training table's feature layout."""
    _, layout = training_set(spark, data_dir)
    return encode_like_training(map_jobs.cleaned_cells(spark, data_dir), layout, ["cell_id"])


# ------------------------------------------------------------ boosted trees


def _model_dir(spark, data_dir, name):
    return artefact_path(spark, data_dir, f"models/{name}")


def fit_model(spark: SparkSession, data_dir: str, name: str, estimator) -> tuple:
    table, layout = training_set(spark, data_dir)
    train = table.where(F.col("split") == "train")
    model = models.fit_pipeline(train, layout["features"], estimator)
    models.save_model(spark, model, _model_dir(spark, data_dir, name), layout)
    return model, layout, table


def stored_model(spark: SparkSession, data_dir: str, name: str, fit) -> tuple:
    """Load a saved model, fitting and saving it first when missing."""
    try:
        model, layout = models.load_model(spark, _model_dir(spark, data_dir, name))
    except AnalysisException:
        fit(spark, data_dir)
        model, layout = models.load_model(spark, _model_dir(spark, data_dir, name))
    return model, layout


def _test_predictions(model, table: DataFrame) -> DataFrame:
    test = table.where(F.col("split") == "test")
    return models.predict_probability(model, test, ["site_id", "label"])


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the base boosted trees on the train split, save them, predict the test split."""
    model, _, table = fit_model(spark, data_dir, "boosted_base", BASE_PARAMS.estimator())
    return _test_predictions(model, table)


def base_model(spark: SparkSession, data_dir: str) -> tuple:
    return stored_model(spark, data_dir, "boosted_base", fit_boosted_trees)


def boosted_test_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class confusion counts and report, with accuracy and AUC, of the base model."""
    model, _ = base_model(spark, data_dir)
    table, _ = training_set(spark, data_dir)
    # Read several times below; the model is applied once.
    pred = materialize(_test_predictions(model, table))
    counts = metrics.confusion_counts(pred, "label", "predicted")
    per_class = metrics.per_class_table(counts.withColumn("_k", F.lit(1)))
    overall = counts.select(F.lit(1).alias("_k"), metrics.accuracy_columns()[2])
    auc = curves.roc_auc(pred, "label", "probability").select(F.lit(1).alias("_k"), "auc")
    out = per_class.join(overall, "_k").join(auc, "_k")
    return out.select("class", "tp", "fp", "fn", "tn", "precision", "recall", "f1", "support", "accuracy", "auc")


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance share and rank of every model feature of the base model."""
    _, layout = base_model(spark, data_dir)
    return models.importance_table(models.tree_nodes(spark, _model_dir(spark, data_dir, "boosted_base")), layout["features"])


def predict_site_probability(spark: SparkSession, data_dir: str, model_name: str = "boosted_base") -> DataFrame:
    """Apply a saved model to every current site with complete factors."""
    fit = fit_boosted_trees if model_name == "boosted_base" else best_search_candidate
    model, layout = stored_model(spark, data_dir, model_name, fit)
    cur = current_sites(spark, data_dir, NUMERIC_FACTORS + ("lithology", "landslide")).where(complete_factors())
    rows = encode_like_training(cur, layout, ["site_id", "landslide"])
    return models.predict_probability(model, rows, ["site_id", "landslide"])


# ------------------------------------------------------------------ tuning


def _search_rows(spark, data_dir, k: int = 5, seed: int = SEED):
    table, layout = training_set(spark, data_dir)
    train = table.where(F.col("split") == "train")
    return sampling.stratified_folds(train, "site_id", "label", k, seed), layout


#: Candidates of each boosted-tree search; results and winners are stored under its name.
SEARCHES = {"boosted": tuning.BOOST_GRID, "coarse": tuning.COARSE_GRID}


def boosted_grid_search(spark: SparkSession, data_dir: str, search: str = "boosted", parallelism: int | None = None) -> DataFrame:
    """Five-fold cross-validated AUC of a search's candidates (108 in the full one), stored with fold scores.

    Every finished fit is recorded, so a search that was stopped goes on where it ended.
    """
    folded, layout = _search_rows(spark, data_dir)
    candidates = tuning.grid_candidates(SEARCHES[search], models.BoostParams)
    record = artefact_path(spark, data_dir, f"{search}_search_fits")
    scores = tuning.boosted_search(folded, layout["features"], candidates, parallelism=parallelism, record=record)
    scores = write_table(scores, artefact_path(spark, data_dir, f"{search}_search_folds"))
    ranked = tuning.rank_candidates(scores, tuning.candidate_table(spark, candidates))
    out = ranked.select(
        F.col("n_trees").cast("int"),
        F.col("max_depth").cast("int"),
        F.col("learning_rate").cast("double"),
        F.col("row_sampling").cast("double"),
        F.col("feature_sampling").cast("double"),
        "mean_auc",
        "rank",
    )
    return write_table(out, artefact_path(spark, data_dir, f"{search}_search"))


def _search_result(spark, data_dir, search) -> DataFrame:
    try:
        return spark.read.parquet(artefact_path(spark, data_dir, f"{search}_search"))
    except AnalysisException:
        return boosted_grid_search(spark, data_dir, search)


def best_search_candidate(spark: SparkSession, data_dir: str, search: str = "boosted") -> DataFrame:
    """Refit the best search candidate on all train rows, save it, evaluate it on the test split."""
    best = _search_result(spark, data_dir, search).where(F.col("rank") == 1).first()
    params = models.BoostParams(
        best["n_trees"], best["max_depth"], best["learning_rate"], best["row_sampling"], best["feature_sampling"], SEED
    )
    model, _, table = fit_model(spark, data_dir, f"{search}_tuned", params.estimator())
    # Read several times below; the model is applied once.
    pred = materialize(_test_predictions(model, table))
    counts = metrics.confusion_counts(pred, "label", "predicted").select(
        F.lit(1).alias("_k"), metrics.accuracy_columns()[2].alias("test_accuracy"), metrics.kappa_columns()[3].alias("test_kappa")
    )
    auc = curves.roc_auc(pred, "label", "probability").select(F.lit(1).alias("_k"), F.col("auc").alias("test_auc"))
    head = spark.range(1).select(
        F.lit(1).alias("_k"),
        F.lit(params.n_trees).cast("int").alias("n_trees"),
        F.lit(params.max_depth).cast("int").alias("max_depth"),
        F.lit(params.learning_rate).cast("double").alias("learning_rate"),
        F.lit(params.row_sampling).cast("double").alias("row_sampling"),
        F.lit(params.feature_sampling).cast("double").alias("feature_sampling"),
        F.lit(best["mean_auc"]).cast("double").alias("cv_auc"),
    )
    out = head.join(counts, "_k").join(auc, "_k")
    return out.select(
        "n_trees", "max_depth", "learning_rate", "row_sampling", "feature_sampling", "cv_auc", "test_accuracy", "test_auc", "test_kappa"
    )


def _tuned_model(spark, data_dir, search):
    return stored_model(spark, data_dir, f"{search}_tuned", lambda *where: best_search_candidate(*where, search))


def compare_base_and_tuned(spark: SparkSession, data_dir: str, search: str = "boosted") -> DataFrame:
    """Scorecard, base model and tuned model on exactly the same test rows."""
    table, layout = training_set(spark, data_dir)
    # The scorecard needs the rock name, which the model table holds as indicators.
    named = [F.when(F.col(indicator_name("lithology", lv)) == 1, F.lit(lv)) for lv in layout["levels"]]
    test = table.where(F.col("split") == "test").withColumn("lithology", F.coalesce(*named, F.lit(None).cast("string")))
    # Missing models are fitted side by side: each takes many short passes, which leave most cores idle.
    with ThreadPoolExecutor(max_workers=2) as pool:
        fitted = [pool.submit(base_model, spark, data_dir), pool.submit(_tuned_model, spark, data_dir, search)]
        (base, _), (tuned, _) = [f.result() for f in fitted]
    return compare_with_models(test, EXTENDED, {"base": base, "tuned": tuned})


def compare_with_models(test: DataFrame, card: Scorecard, fitted: dict) -> DataFrame:
    """A scorecard and fitted models on the same labelled rows, which carry both factors and indicators."""
    scored = test.withColumn("s_card", card.score()).withColumn("p_card", card.probability("s_card"))
    scorers = {"scorecard": ("s_card", "p_card")}
    for name, model in fitted.items():
        scored = models.predict_probability(model, scored, scored.columns).drop("predicted").withColumnRenamed("probability", f"p_{name}")
        scorers[name] = (f"p_{name}", f"p_{name}")
    return compare_models(scored, "label", scorers)


def map_cells_model_scores(spark: SparkSession, data_dir: str, search: str = "boosted") -> DataFrame:
    """Tuned-model probability of every cell with complete layers, stored by tile."""
    model, layout = _tuned_model(spark, data_dir, search)
    out = susceptibility_map(map_jobs.cleaned_cells(spark, data_dir), model, ["cell_id", "tile_id", "row", "col"], layout)
    # Ordering the rows by tile reads them twice; the model is applied once.
    return write_table(materialize(out), table_path(spark, data_dir, f"{search}_cell_scores"), cluster_by=["tile_id"], sort_by=["tile_id", "row", "col"])


def search_fold_scores(spark: SparkSession, data_dir: str, search: str = "boosted") -> DataFrame:
    """Held-out AUC of every candidate of a search on every fold, with the fold's class sizes."""
    _search_result(spark, data_dir, search)
    scores = spark.read.parquet(artefact_path(spark, data_dir, f"{search}_search_folds"))
    candidates = tuning.candidate_table(spark, tuning.grid_candidates(SEARCHES[search], models.BoostParams))
    folded, _ = _search_rows(spark, data_dir)
    sizes = folded.groupBy("fold").agg(F.count_if(F.col("label") == 1).alias("positives"), F.count_if(F.col("label") == 0).alias("negatives"))
    return scores.join(candidates, "candidate").join(sizes, "fold").select(
        F.col("n_trees").cast("int"), F.col("max_depth").cast("int"), "learning_rate", "row_sampling", "feature_sampling",
        "fold", "positives", "negatives", "auc",
    )


def coarse_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold scores of the coarse search, to see how stable its ranking is."""
    return search_fold_scores(spark, data_dir, "coarse")


def coarse_boosted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depths and learning rates compared with short ensembles on all training rows, in minutes instead of hours."""
    return boosted_grid_search(spark, data_dir, "coarse")


def coarse_search_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coarse search's best candidate, refitted on all train rows and judged on the test rows."""
    return best_search_candidate(spark, data_dir, "coarse")


def compare_base_and_coarse_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard, base model and the coarse search's winner on exactly the same test rows."""
    return compare_base_and_tuned(spark, data_dir, "coarse")


def map_cells_coarse_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map cells scored by the coarse search's winner."""
    return map_cells_model_scores(spark, data_dir, "coarse")


# ----------------------------------------------------------- random forest


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the alternative random forest on the train split, save it, predict the test split."""
    model, _, table = fit_model(spark, data_dir, "forest_base", FOREST_PARAMS.estimator())
    return _test_predictions(model, table)


def forest_grid_search(spark: SparkSession, data_dir: str, parallelism: int | None = None) -> DataFrame:
    """Five-fold cross-validated AUC of the 27 forest candidates."""
    folded, layout = _search_rows(spark, data_dir)
    candidates = tuning.grid_candidates(tuning.FOREST_GRID, models.ForestParams)
    scores = tuning.forest_search(folded, layout["features"], candidates, parallelism=parallelism)
    scores = write_table(scores, artefact_path(spark, data_dir, "forest_search_folds"))
    ranked = tuning.rank_candidates(scores, tuning.candidate_table(spark, candidates))
    return ranked.select(
        F.col("n_trees").cast("int"), F.col("max_depth").cast("int"), F.col("min_split").cast("int"), "mean_auc", "rank"
    )

