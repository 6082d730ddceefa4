"""Exact, reproducible sampling, balancing, splitting and fold assignment.

All of these are exact in size and independent of partitioning; see
:mod:`riskframe.operators.draws` for how the random order is built.  The
per-class tables they compute (counts, quotas) have one row per class and
are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.draws import mark_smallest, rank_by_draw, take_smallest


def class_counts(df: DataFrame, label: str = "landslide", count_col: str = "count") -> DataFrame:
    """Rows per label value, NULL included as its own row."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(count_col))


def minority_size(df: DataFrame, label: str = "landslide") -> DataFrame:
    """One row: positives, negatives, n_min (0 if a class is absent) and the minority class."""
    agg = df.agg(
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    )
    return agg.select(
        "positives",
        "negatives",
        F.least("positives", "negatives").alias("n_min"),
        F.when(F.col("positives") < F.col("negatives"), 1).otherwise(0).alias("minority"),
    )


def sample_exact(df: DataFrame, key: str, n: int, seed=42) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, all equally likely."""
    quota = df.sparkSession.range(1).select(F.lit(int(n)).cast("bigint").alias("quota"))
    return take_smallest(df, key, seed, "sample", quota)


def _label_quotas(df: DataFrame, label: str) -> DataFrame:
    counts = df.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    return counts.select(
        label,
        "n",
        F.when(F.count(F.lit(1)).over(everything) == 2, F.min("n").over(everything))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("quota"),
    )


def balance_classes(df: DataFrame, key: str, label: str = "landslide", seed=42) -> DataFrame:
    """Undersample to ``n_min`` rows per class (labels 0 and 1).

    The minority class is kept whole and the majority is a uniform sample
    without replacement; empty when a class is absent.
    """
    rows = df.where(F.col(label).isin(0, 1))
    return take_smallest(rows, key, seed, "balance", _label_quotas(rows, label), [label])


def shuffle_rows(df: DataFrame, key: str, seed=42, position: str = "position") -> DataFrame:
    """Add a seeded random permutation ``0 .. n-1`` as ``position``."""
    return rank_by_draw(df, key, seed, "shuffle", rank_col=position)


def split_quotas(df: DataFrame, label: str, test_size: float = 0.3) -> DataFrame:
    """Test rows per class: ``ceil(test_size * n)`` shared by largest remainder.

    Each class gets ``floor(test * n_c / n)`` rows; the rest go one each to
    the classes with the largest remainders, ties to the smaller label.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_c"))
    everything = Window.partitionBy()
    t = counts.withColumn("n", F.sum("n_c").over(everything)).withColumn(
        "test", F.ceil(F.lit(float(test_size)) * F.col("n")).cast("bigint")
    )
    t = t.withColumn("share", F.col("test") * F.col("n_c")).withColumn(
        "base", F.floor(F.col("share") / F.col("n")).cast("bigint")
    ).withColumn("rem", F.col("share") - F.col("base") * F.col("n"))
    t = t.withColumn("left", F.col("test") - F.sum("base").over(everything)).withColumn(
        "order", F.row_number().over(Window.orderBy(F.desc("rem"), F.asc(label)))
    )
    return t.select(
        label,
        (F.col("base") + F.when(F.col("order") <= F.col("left"), 1).otherwise(0)).cast("bigint").alias("quota"),
    )


def stratified_split(
    df: DataFrame, key: str, label: str = "landslide", test_size: float = 0.3, seed=42, split_col: str = "split"
) -> DataFrame:
    """Mark every row ``train`` or ``test`` with exact class-stratified sizes."""
    quotas = split_quotas(df, label, test_size)
    marked = mark_smallest(df, key, seed, "split", quotas, [label], flag_col="_test")
    return marked.withColumn(split_col, F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def stratified_folds(df: DataFrame, key: str, label: str = "landslide", k: int = 5, seed=42, fold_col: str = "fold") -> DataFrame:
    """Assign folds ``0 .. k-1`` by dealing rows round-robin in (class, draw) order.

    Fold sizes differ by at most one, overall and within each class.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    w = Window.orderBy(label)
    offsets = counts.select(label, (F.sum("_n_c").over(w) - F.col("_n_c")).alias("_class_offset"))
    ranked = rank_by_draw(df, key, seed, "folds", [label], rank_col="_rank")
    # One row per class: broadcast.
    ranked = ranked.join(F.broadcast(offsets), on=[label])
    fold = ((F.col("_class_offset") + F.col("_rank")) % k).cast("int").alias(fold_col)
    return ranked.select(*df.columns, fold)
