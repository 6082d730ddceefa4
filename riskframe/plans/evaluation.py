"""How well the scorecards separate landslide sites from safe ones.

Evaluation rows are the current sites with a 0/1 landslide label and a
non-NULL probability; the prediction is ``probability > 0.5``.  Threshold
metrics come from one pass of confusion counts and ranking metrics from the
exact distributed ROC steps of :mod:`riskframe.operators.curves`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scorecard import BASIC, EXTENDED, predict_class
from riskframe.operators import curves, metrics
from riskframe.operators.compare import compare_models
from riskframe.plans.sites import current_sites, scored_sites
from riskframe.sources import tables
from riskframe.storage import materialize


def evaluation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    r = scored_sites(spark, data_dir, EXTENDED)
    r = r.where(F.col("landslide").isin(0, 1) & F.col("probability").isNotNull())
    return r.select(
        "site_id",
        "district_id",
        F.col("landslide").alias("label"),
        "score",
        "probability",
        predict_class("probability").alias("predicted"),
    )


def _counts(spark, data_dir, group_cols=()) -> DataFrame:
    return metrics.confusion_counts(evaluation_rows(spark, data_dir), "label", "predicted", group_cols)


def scorecard_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-by-two confusion matrix of the extended scorecard, empty cells included."""
    return metrics.confusion_matrix(_counts(spark, data_dir))


def scorecard_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of evaluation rows predicted correctly."""
    return _counts(spark, data_dir).select(*metrics.accuracy_columns())


def scorecard_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and averages."""
    return metrics.classification_report(_counts(spark, data_dir))


def scorecard_kappa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohen's kappa of the extended scorecard's predictions."""
    return _counts(spark, data_dir).select(*metrics.kappa_columns())


def scorecard_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the extended score, intermediate collinear points dropped."""
    rows = materialize(evaluation_rows(spark, data_dir).select("label", "score"))
    return curves.roc_curve(rows, "label", "score")


def scorecard_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of the extended score, ties counted half."""
    rows = materialize(evaluation_rows(spark, data_dir).select("label", "score"))
    return curves.roc_auc(rows, "label", "score")


def approx_scorecard_auc(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """AUC from at most ``bins`` quantile bins of the score; counts exact."""
    rows = materialize(evaluation_rows(spark, data_dir).select("label", "score"))
    return curves.binned_auc(rows, "label", "score", bins)


def compare_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic versus extended scorecard on exactly the same labelled sites."""
    cur = current_sites(spark, data_dir, ("landslide",) + EXTENDED.factors)
    cards = {"basic": BASIC, "extended": EXTENDED}
    scored = cur.select("landslide", *[card.score().alias(name) for name, card in cards.items()])
    scored = scored.withColumns({f"p_{name}": card.probability(name) for name, card in cards.items()})
    return compare_models(scored, "landslide", {name: (name, f"p_{name}") for name in cards})


def district_scorecard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, AUC and kappa of the extended scorecard within each district."""
    rows = materialize(evaluation_rows(spark, data_dir).select("district_id", "label", "score", "predicted"))
    counts = metrics.confusion_counts(rows, "label", "predicted", ["district_id"])
    thr = counts.select(
        "district_id",
        *metrics.accuracy_columns(),
        (F.col("fn") + F.col("tp")).alias("positives"),
        metrics.kappa_columns()[3],
    )
    auc = curves.roc_auc(rows, "label", "score", ["district_id"]).select("district_id", "auc")
    per = thr.join(auc, on="district_id", how="left")
    d = tables.districts(spark, data_dir).select("district_id", "district_name")
    j = d.join(per, on="district_id", how="left")
    has = F.coalesce(F.col("n"), F.lit(0)) > 0
    return j.select(
        "district_id",
        "district_name",
        F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
        F.coalesce("positives", F.lit(0).cast("bigint")).alias("positives"),
        F.when(has, F.col("accuracy")).alias("accuracy"),
        F.when(has, F.col("auc")).alias("auc"),
        F.when(has, F.col("kappa")).alias("kappa"),
    )


def rainfall_warning_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rock type, the rainfall above which landslides are best told from safe sites, as a threshold for warnings.

    Sites of unknown rock type form their own row.
    """
    cur = current_sites(spark, data_dir, ("landslide", "rainfall", "lithology"))
    rows = materialize(cur.where(F.col("landslide").isin(0, 1) & F.col("rainfall").isNotNull()).drop("site_id"))
    return curves.best_cut(rows, "landslide", "rainfall", ["lithology"])
