"""Exact medians and quantiles of many groups, without a task that holds a whole group.

A quantile sketch per group gives two values close around each wanted rank.
Rows are then counted below, at, between and above these values, which tells
exactly where the wanted rows lie.  Only those parts, normally about 1 in 500
rows per rank, are shuffled and put in order.  The sketch decides how many rows
that are, never the result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.operators.curves import score_steps
from riskframe.storage import materialize

#: Tables of up to this many rows are sent to every task; larger ones are joined by a shuffle.
SMALL_TABLE = 100_000


def small_side(table: DataFrame) -> DataFrame:
    """Mark a materialized table for broadcast if it is small."""
    return F.broadcast(table) if table.limit(SMALL_TABLE + 1).count() <= SMALL_TABLE else table


def group_values_at(rows: DataFrame, value: str, group_cols: list[str], ranks: list[tuple[float, Callable[[Column], Column]]]) -> DataFrame:
    """The values at given ranks of every group, exactly.

    Each entry of ``ranks`` has the share of the group that lies below, about,
    and the rank, counted from 1, as a function of the group's size.  Returns
    the group columns, ``place`` (the entry's position) and ``value``.  NULL
    values don't count; a group without others has no rows.  NULL is a group
    like any other.
    """
    rows = rows.where(F.col(value).isNotNull()).select(F.struct(*group_cols).alias("_group"), F.col(value).alias("_value"))
    around = [F.lit(min(1.0, max(0.0, share + slack))) for share, _ in ranks for slack in (-0.001, 0.001)]
    near = materialize(rows.groupBy("_group").agg(F.percentile_approx("_value", F.array(*around), 10_000).alias("_near")))
    # One short expression, however many ranks: written out, the joined query grows too large for Spark to compile.
    part = F.aggregate("_near", F.lit(0), lambda n, c: n + (F.col("_value") >= c).cast("int") + (F.col("_value") > c).cast("int"))
    placed = rows.join(small_side(near), "_group").withColumn("_part", part)

    counts = placed.groupBy("_group", "_part").agg(F.count(F.lit(1)).alias("_n"))
    # A few rows per group.
    whole = Window.partitionBy("_group")
    counts = counts.select(
        "_group",
        "_part",
        "_n",
        (F.sum("_n").over(whole.orderBy("_part")) - F.col("_n")).alias("_before"),
        F.array(*[rank(F.sum("_n").over(whole)).cast("long") for _, rank in ranks]).alias("_ranks"),
    )
    inside = lambda rank, before, n: (before < rank) & (rank <= before + n)
    wanted = counts.where(F.exists("_ranks", lambda rank: inside(rank, F.col("_before"), F.col("_n")))).drop("_n")

    candidates = materialize(placed.join(small_side(materialize(wanted)), ["_group", "_part"]).drop("_near", "_part"))
    steps = score_steps(candidates.withColumn("_label", F.lit(0)), "_label", "_value", ["_group", "_before", "_ranks"])
    found = steps.select("_group", "_before", "neg_below", "neg", F.col("score").alias("value"), F.posexplode("_ranks").alias("place", "_rank"))
    found = found.where(inside(F.col("_rank"), F.col("_before") + F.col("neg_below"), F.col("neg")))
    return found.select("_group.*", "place", "value")


def group_medians(rows: DataFrame, value: str, group_cols: list[str]) -> DataFrame:
    """One row per group: its columns and ``median``, the mean of the two middle values if their number is even."""
    middle = [(0.5, lambda n: F.floor((n + 1) / 2)), (0.5, lambda n: F.floor(n / 2) + 1)]
    found = group_values_at(rows, value, group_cols, middle)
    medians = found.groupBy(F.struct(*group_cols).alias("_group")).agg(F.avg("value").alias("median"))
    return medians.select("_group.*", "median")


def group_quantiles(rows: DataFrame, value: str, group_cols: list[str], parts: int) -> DataFrame:
    """Breaks between ``parts`` equal parts of each group: ``place`` 1 to ``parts - 1`` and ``value``.

    Break k is the smallest value that at least k / ``parts`` of the group's values don't exceed.
    """
    # In whole numbers, as fractions such as 3 / 5 of a size may be rounded up.
    ranks = [(k / parts, lambda n, k=k: F.floor((n * k + parts - 1) / parts)) for k in range(1, parts)]
    return group_values_at(rows, value, group_cols, ranks).withColumn("place", F.col("place") + 1)
