"""Tree-ensemble classifiers, their scores and importances.

Models are ``PipelineModel``s of a ``VectorAssembler`` and a classifier, so
a saved model carries its feature order.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.operators.boosting import FEATURES, BoostedTrees


@dataclass(frozen=True)
class BoostParams:
    """Gradient-boosting settings in the study's terms."""

    n_trees: int = 200
    max_depth: int = 4
    learning_rate: float = 0.1
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42

    def estimator(self, label: str = "label") -> BoostedTrees:
        return BoostedTrees(**asdict(self), label=label)


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings; ``min_split`` is the fewest rows a split needs."""

    n_trees: int = 100
    max_depth: int = 30
    min_split: int = 2
    seed: int = 42

    def estimator(self, label: str = "label") -> RandomForestClassifier:
        # Spark bounds the children rather than the parent: a node of
        # min_split rows can split when each child keeps ceil(min_split / 2).
        return RandomForestClassifier(
            featuresCol=FEATURES,
            labelCol=label,
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=max(1, -(-self.min_split // 2)),
            featureSubsetStrategy="sqrt",
            seed=self.seed,
            # Deep trees: keep each row's node id cached between levels
            # instead of walking every tree from the root at each level.
            cacheNodeIds=True,
        )


def assembler(feature_names: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_names), outputCol=FEATURES, handleInvalid="error")


def fit_pipeline(train: DataFrame, feature_names: list[str], estimator) -> PipelineModel:
    """Fit assembler + classifier; training fails on a NULL feature."""
    return Pipeline(stages=[assembler(feature_names), estimator]).fit(train)


def class1_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def predict_probability(model: PipelineModel, df: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """``keep`` columns plus the probability of class 1 and the predicted class."""
    out = model.transform(df)
    p = class1_probability()
    return out.select(*keep, p.alias("probability"), (p > F.lit(threshold)).cast("int").alias("predicted"))


def mean_responses(model: PipelineModel, df: DataFrame, settings: list[dict[str, float]]) -> DataFrame:
    """Mean probability of class 1 if some features had the same given values in every row of ``df``, all else staying.

    One row per setting: its place in ``settings`` and ``mean_probability``.  Each
    row of ``df`` is read once, however many settings there are.
    """
    assemble, trees = model.stages
    place = {name: i for i, name in enumerate(assemble.getInputCols())}
    return trees.mean_responses(assemble.transform(df), [{place[f]: float(v) for f, v in given.items()} for given in settings])


def tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Every node of the boosted trees of a model saved by :func:`save_model`.

    ``feature`` is the index of the feature that the node splits on, NULL in a
    leaf; ``rows`` counts the training rows that reached the node, and ``gain``
    is by how much its split lowers their mean impurity.
    """
    trees = PipelineModel.load(f"{path}/pipeline").stages[-1].trees
    rows = [
        (t, i, int(n["feature"]) if n["feature"] >= 0 else None, int(n["rows"]), float(n["gain"]))
        for t, tree in enumerate(trees) for i, n in enumerate(tree.nodes) if n["rows"]
    ]
    return spark.createDataFrame(rows, "tree int, node int, feature int, rows bigint, gain double")


def importance_table(nodes: DataFrame, feature_names: list[str]) -> DataFrame:
    """Importance share of every feature from :func:`tree_nodes`, rank 1 the largest, ties by name.

    A split's gain is the impurity that it removes, summed over the rows that it
    divides.  A feature's importance is the mean gain of the splits on it, as a
    share of all features' means.  So a rock type that is asked for rarely but
    decides much ranks above a factor with many small splits.
    """
    spark = nodes.sparkSession
    gains = nodes.where("feature is not null").groupBy("feature").agg(F.avg(F.col("gain") * F.col("rows")).alias("mean_gain"))
    names = spark.createDataFrame(list(enumerate(feature_names)), "feature int, name string")
    # One row per model feature: a tiny table.
    total = F.sum("mean_gain").over(Window.partitionBy())
    share = F.when(total > 0, F.coalesce("mean_gain", F.lit(0.0)) / total).otherwise(0.0)
    df = names.join(gains, "feature", "left").select(F.col("name").alias("feature"), share.alias("importance"))
    w = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def save_model(spark: SparkSession, model: PipelineModel, path: str, layout: dict) -> None:
    """Save the pipeline and its training layout (feature order, levels) side by side."""
    model.write().overwrite().save(f"{path}/pipeline")
    spark.createDataFrame([(json.dumps(layout, sort_keys=True),)], "layout string").coalesce(1).write.mode(
        "overwrite"
    ).text(f"{path}/layout")


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/pipeline")
    layout = json.loads(spark.read.text(f"{path}/layout").first()[0])
    return model, layout
