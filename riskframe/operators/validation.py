"""Validation on groups of rows that the model has never seen."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators import models, sampling
from riskframe.operators.features import concat_tables, distinct_levels, indicator_name, one_hot
from riskframe.storage import materialize


def fit_balanced(
    rows: DataFrame, params: models.BoostParams, key: str, label: str, numeric: list[str] | tuple[str, ...], category: str, seed: int = 42
) -> tuple[PipelineModel | None, dict, int]:
    """A model of the balanced ``rows``, its layout, and their number; no model if a class is missing.

    The levels of ``category`` are those of the balanced rows.
    """
    train = materialize(sampling.balance_classes(rows, key, label, seed))
    n = train.count()
    levels = distinct_levels(train, category)
    layout = {"features": [*numeric, *(indicator_name(category, level) for level in levels)], "levels": levels, "numeric": list(numeric)}
    model = models.fit_pipeline(one_hot(train, category, levels), layout["features"], params.estimator(label)) if n else None
    return model, layout, n


def hold_out_groups(
    rows: DataFrame,
    group: str,
    values: list,
    params: models.BoostParams,
    key: str,
    label: str,
    numeric: list[str] | tuple[str, ...],
    category: str,
    seed: int = 42,
) -> tuple[DataFrame, DataFrame]:
    """Predict every group with a model that is trained on all other groups only.

    Balancing and the levels of ``category`` come from the training part of each
    group, so nothing is learned from the rows that are held out.  Returns the
    predictions (``group``, ``label``, ``probability``) and the number of balanced
    training rows per group.  A group whose training part lacks a class has no
    predictions.  ``rows`` must be materialized and without NULL in ``group``.
    """
    spark = rows.sparkSession

    def run(value):
        others = rows.where(F.col(group) != F.lit(value))
        model, layout, n = fit_balanced(others, params, key, label, numeric, category, seed)
        if model is None:
            return value, n, None
        held_out = one_hot(rows.where(F.col(group) == F.lit(value)), category, layout["levels"])
        return value, n, materialize(models.predict_probability(model, held_out, [group, label]).drop("predicted"))

    with ThreadPoolExecutor(max_workers=max(1, spark.sparkContext.defaultParallelism)) as pool:
        done = list(pool.map(run, values))
    none = rows.select(group, label, F.lit(None).cast("double").alias("probability")).limit(0)
    predicted = concat_tables(none, *[p for _, _, p in done if p is not None])
    sizes = spark.createDataFrame([(v, n) for v, n, _ in done], f"{group} {dict(rows.dtypes)[group]}, train_rows bigint")
    return predicted, sizes
