"""Exact ROC curves and AUC without a single-partition window.

The running counts behind a ROC curve need the rows in score order.  A
window over the whole table would run in one task, so instead:

1. rows are reduced to one row per distinct (group, score) with its positive
   and negative counts (hash aggregate, partial map-side);
2. global approximate quantiles of the score give ordered bucket cut points,
   one bucket per shuffle partition of the session; each bucket then holds
   about ``1 / buckets`` of the rows whatever the group skew;
3. a small per-(group, bucket) table gives each bucket its offsets and the
   counts of the nearest lower score in the previous bucket;
4. a window runs within each (group, bucket) only.

The result has, for every distinct score, the counts at that score, below
it, and at the next lower score, from which AUC (ties counted half) and the
ROC points with intermediate-point dropping follow exactly.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.draws import shuffle_partitions


def _cut_points(df: DataFrame, score: str, buckets: int) -> list[float]:
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(score, probs, 1.0 / (4 * buckets))
    return sorted({c for c in cuts if c is not None and not math.isnan(c) and not math.isinf(c)})


def order_buckets(
    df: DataFrame, score: str, bucket_col: str = "_bucket", buckets: int | None = None, cut_source: DataFrame | None = None
) -> DataFrame:
    """Add an order-preserving bucket number from approximate score quantiles.

    Cut points come from ``cut_source`` (default ``df``); with
    ``buckets=None`` there are as many buckets as shuffle partitions.
    """
    source = df if cut_source is None else cut_source
    if buckets is None:
        buckets = shuffle_partitions(df)
    cuts = _cut_points(source, score, buckets)
    if not cuts:
        return df.withColumn(bucket_col, F.lit(0))
    splits = [-math.inf] + cuts + [math.inf]
    b = Bucketizer(splits=splits, inputCol=score, outputCol=bucket_col, handleInvalid="keep")
    return b.transform(df).withColumn(bucket_col, F.col(bucket_col).cast("int"))


def score_steps(
    df: DataFrame,
    label: str,
    score: str,
    group_cols=(),
    buckets: int | None = None,
) -> DataFrame:
    """Per (group, distinct score): counts at, below and just below the score.

    Columns: group columns, ``score``, ``pos``, ``neg`` (rows at the score),
    ``pos_below``, ``neg_below`` (rows with a lower score), ``lower_pos``,
    ``lower_neg`` (rows at the next lower distinct score, NULL at the
    lowest), ``P`` and ``N`` (group totals).  Only rows with label 0 or 1 and
    a non-NULL score are used.  NULL is a group like any other.
    """
    rows = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    groups = []
    if group_cols:
        # Within a struct, NULL equals NULL, so the join below keeps such a group.
        rows, groups = rows.withColumn("_group", F.struct(*group_cols)), ["_group"]
    agg = rows.groupBy(*groups, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    # Quantiles of the rows bound the rows, and so the distinct scores, per bucket.
    b = order_buckets(agg, "score", "_bucket", buckets, cut_source=rows.select(F.col(score).alias("score")))
    per_bucket = b.groupBy(*groups, "_bucket").agg(
        F.sum("pos").alias("_bpos"),
        F.sum("neg").alias("_bneg"),
        F.max_by(F.struct(F.col("pos").alias("p"), F.col("neg").alias("n")), F.col("score")).alias("_top"),
    )
    wg = Window.partitionBy(*groups).orderBy("_bucket")
    whole = Window.partitionBy(*groups)
    per_bucket = per_bucket.select(
        *groups,
        "_bucket",
        (F.sum("_bpos").over(wg) - F.col("_bpos")).alias("_pos_before"),
        (F.sum("_bneg").over(wg) - F.col("_bneg")).alias("_neg_before"),
        F.lag("_top").over(wg).alias("_prev_top"),
        F.sum("_bpos").over(whole).alias("P"),
        F.sum("_bneg").over(whole).alias("N"),
    )
    # The window below needs the rows by (group, bucket) anyway, so a shuffled join costs nothing more.
    # Broadcasting the scores instead would leave them all to the one task that holds the totals.
    j = b.join(per_bucket.hint("merge"), on=groups + ["_bucket"])
    w = Window.partitionBy(*groups, "_bucket").orderBy("score")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    lower = F.lag(F.struct(F.col("pos").alias("p"), F.col("neg").alias("n"))).over(w)
    lower = F.coalesce(lower, F.col("_prev_top"))
    return j.select(
        *[f"_group.{c}" for c in group_cols],
        "score",
        "pos",
        "neg",
        (F.col("_pos_before") + F.coalesce(F.sum("pos").over(before), F.lit(0))).alias("pos_below"),
        (F.col("_neg_before") + F.coalesce(F.sum("neg").over(before), F.lit(0))).alias("neg_below"),
        lower.getField("p").alias("lower_pos"),
        lower.getField("n").alias("lower_neg"),
        "P",
        "N",
    )


def auc_from_steps(steps: DataFrame, group_cols=()) -> DataFrame:
    """``positives``, ``negatives`` and AUC per group, ties counted as half."""
    num = F.sum(
        F.col("pos").cast("decimal(38,0)") * (F.col("neg_below") * 2 + F.col("neg")).cast("decimal(38,0)")
    )
    agg_cols = [
        F.max("P").alias("positives"),
        F.max("N").alias("negatives"),
        num.alias("_num"),
    ]
    t = steps.groupBy(*group_cols).agg(*agg_cols) if group_cols else steps.agg(*agg_cols)
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return t.select(
        *group_cols,
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        F.when(pn > 0, F.col("_num").cast("double") / (F.lit(2.0) * pn)).alias("auc"),
    )


def roc_auc(df: DataFrame, label: str, score: str, group_cols=(), buckets: int | None = None) -> DataFrame:
    """Exact area under the ROC curve per group; NULL when a class is absent."""
    return auc_from_steps(score_steps(df, label, score, group_cols, buckets), group_cols)


def roc_curve(df: DataFrame, label: str, score: str, drop_intermediate: bool = True, buckets: int | None = None) -> DataFrame:
    """ROC points ``(threshold, fp, tp, fpr, tpr)`` at each distinct score.

    A row is positive at threshold ``t`` when its score is ``>= t``.  With
    ``drop_intermediate`` a point whose step in equals its step out in both
    counts is dropped; the highest and lowest scores stay.  The origin is
    added with a NULL threshold.
    """
    s = score_steps(df, label, score, (), buckets)
    fp = F.col("N") - F.col("neg_below")
    tp = F.col("P") - F.col("pos_below")
    highest = (F.col("pos_below") + F.col("pos") == F.col("P")) & (F.col("neg_below") + F.col("neg") == F.col("N"))
    lowest = F.col("lower_pos").isNull()
    same_step = (F.col("pos") == F.col("lower_pos")) & (F.col("neg") == F.col("lower_neg"))
    if drop_intermediate:
        s = s.where(highest | lowest | ~same_step)
    points = s.select(
        F.col("score").alias("threshold"), fp.cast("bigint").alias("fp"), tp.cast("bigint").alias("tp"), "P", "N"
    )
    totals = s.agg(F.max("P").alias("P"), F.max("N").alias("N"))
    origin = totals.select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0).cast("bigint").alias("fp"), F.lit(0).cast("bigint").alias("tp"), "P", "N"
    )
    out = origin.unionByName(points)
    return out.select(
        "threshold",
        "fp",
        "tp",
        F.when(F.col("N") > 0, F.col("fp") / F.col("N")).alias("fpr"),
        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("tpr"),
    )


def best_cut(df: DataFrame, label: str, score: str, group_cols=()) -> DataFrame:
    """The score per group from which on a warning tells positives best from negatives.

    A row is warned of when its score is ``>= threshold``.  The threshold is the
    group's score with the largest ``hit_rate - false_alarm_rate``, ties to the
    smallest.  Differences are compared as whole numbers over the common
    denominator ``positives * negatives``, so rounding decides nothing.  Without
    both classes there is no threshold.  NULL is a group like any other.
    """
    whole = lambda c: c.cast("decimal(19,0)")
    s = score_steps(df, label, score, group_cols).withColumns(
        {"_hits": F.col("P") - F.col("pos_below"), "_alarms": F.col("N") - F.col("neg_below")}
    )
    gain = whole(F.col("_hits")) * whole(F.col("N")) - whole(F.col("_alarms")) * whole(F.col("P"))
    best = F.max(F.struct(gain.alias("gain"), (-F.col("score")).alias("low"), "score", "_hits", "_alarms")).alias("b")
    t = s.groupBy(*group_cols).agg(F.max("P").alias("positives"), F.max("N").alias("negatives"), best)
    known = (F.col("positives") > 0) & (F.col("negatives") > 0)
    return t.select(
        *group_cols,
        "positives",
        "negatives",
        F.when(known, F.col("b.score")).alias("threshold"),
        F.when(known, F.col("b._hits") / F.col("positives")).alias("hit_rate"),
        F.when(known, F.col("b._alarms") / F.col("negatives")).alias("false_alarm_rate"),
    )


def binned_auc(df: DataFrame, label: str, score: str, bins: int = 1000) -> DataFrame:
    """Approximate AUC from at most ``bins`` ordered quantile bins.

    Pairs inside one bin count half.  Counts are exact; with quantile bins
    the AUC error is at most about ``1 / (2 * bins)``.
    """
    rows = df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
    binned = order_buckets(rows, score, "_bin", buckets=bins)
    per_bin = binned.groupBy("_bin").agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )
    w = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    # At most ``bins`` rows: a single-partition window is fine here.
    steps = per_bin.select(
        "pos",
        "neg",
        F.coalesce(F.sum("neg").over(w), F.lit(0)).alias("neg_below"),
        F.sum("pos").over(whole).alias("P"),
        F.sum("neg").over(whole).alias("N"),
    )
    return auc_from_steps(steps)
