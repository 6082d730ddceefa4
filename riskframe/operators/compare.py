"""Side-by-side quality of several scorers on exactly the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.scorecard import predict_class
from riskframe.operators import curves, metrics
from riskframe.storage import materialize


def compare_models(df: DataFrame, label: str, scorers: dict[str, tuple[str, str]], threshold: float = 0.5) -> DataFrame:
    """One row per scorer: n, accuracy, AUC and kappa.

    ``scorers`` maps a name to its ``(score column, probability column)`` in
    ``df``; AUC ranks on the score and the prediction thresholds the
    probability.  Rows where any scorer has no probability are left out, so
    every scorer sees the same rows.
    """
    complete = F.lit(True)
    for score, prob in scorers.values():
        complete = complete & F.col(score).isNotNull() & F.col(prob).isNotNull()
    rows = df.where(F.col(label).isin(0, 1) & complete)
    entries = F.array(
        *[
            F.struct(F.lit(name).alias("scorer"), F.col(score).cast("double").alias("score"), predict_class(prob, threshold).alias("predicted"))
            for name, (score, prob) in scorers.items()
        ]
    )
    long = materialize(rows.select(F.col(label).alias("label"), F.inline(entries)))
    counts = metrics.confusion_counts(long, "label", "predicted", ["scorer"])
    thr = counts.select("scorer", *metrics.accuracy_columns(), metrics.kappa_columns()[3])
    auc = curves.roc_auc(long, "label", "score", ["scorer"]).select("scorer", "auc")
    return thr.join(auc, on="scorer", how="left").select("scorer", "n", "accuracy", "auc", "kappa")
