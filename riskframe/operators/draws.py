"""Keyed random draws, exact ranks and exact k-smallest selection.

Spark's ``rand(seed)`` depends on how rows are partitioned and its samplers
only hit sizes on average.  Every random choice here is instead a function of
``(seed, purpose, key)``: a 60-bit number read from the MD5 digest of
``"<seed>:<purpose>:<key>"``.  Ordering rows by ``(draw, key)`` gives a
uniformly random permutation that is the same however the input is
partitioned or ordered, and DuckDB computes the same digest.  Different
purposes (balance, split, folds, ...) give independent draws.

Ranks in that order are computed without a single-partition window:

1. the top bits of the draw put rows in order-preserving buckets;
2. a small per-(group, bucket) count table gives each bucket its offset;
3. a window runs within each (group, bucket) only.

Selecting the ``k`` smallest rows per group needs even less: the offsets tell
in which bucket the cut falls, buckets below it are taken whole, and only that
one bucket of each group is ranked.  Buckets are 16 times as many as shuffle
partitions or more, so a bucket is always a small part of a task's usual share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DRAW_BITS = 60

_DRAW = "_draw"
_BUCKET = "_draw_bucket"
_ALL = "_all_rows"


def shuffle_partitions(df: DataFrame) -> int:
    """Tasks that the session deals a shuffle to."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def draw(seed: int | str, purpose: str, key: Column | str) -> Column:
    """Uniform 60-bit integer from ``md5("<seed>:<purpose>:<key>")``."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), k.cast("string")))
    return F.conv(F.substring(digest, 1, DRAW_BITS // 4), 16, 10).cast("bigint")


def _grouping(df: DataFrame, group_cols) -> tuple[list[str], DataFrame]:
    """Group columns to use; without any, every row falls in one group."""
    group_cols = list(group_cols)
    if group_cols:
        return group_cols, df
    return [_ALL], df.withColumn(_ALL, F.lit(0))


def _with_draw(df: DataFrame, key: str, seed, purpose: str, bucket_bits: int | None) -> DataFrame:
    if bucket_bits is None:
        bucket_bits = shuffle_partitions(df).bit_length() + 4
    return df.withColumn(_DRAW, draw(seed, purpose, key)).withColumn(
        _BUCKET, F.shiftright(F.col(_DRAW), DRAW_BITS - bucket_bits)
    )


def _bucket_offsets(d: DataFrame, group_cols: list[str]) -> DataFrame:
    counts = d.groupBy(*group_cols, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group_cols).orderBy(_BUCKET)
    return counts.withColumn("_before", F.sum("_n").over(w) - F.col("_n"))


def rank_by_draw(
    df: DataFrame,
    key: str,
    seed,
    purpose: str,
    group_cols: list[str] | tuple[str, ...] = (),
    rank_col: str = "rank",
    bucket_bits: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row within its group in draw order."""
    original = df.columns
    group_cols, df = _grouping(df, group_cols)
    d = _with_draw(df, key, seed, purpose, bucket_bits)
    offsets = _bucket_offsets(d, group_cols).select(*group_cols, _BUCKET, "_before")
    joined = d.join(offsets, on=group_cols + [_BUCKET])
    w = Window.partitionBy(*group_cols, _BUCKET).orderBy(_DRAW, key)
    ranked = joined.withColumn(rank_col, F.col("_before") + F.row_number().over(w) - 1)
    return ranked.select(*original, rank_col)


def mark_smallest(
    df: DataFrame,
    key: str,
    seed,
    purpose: str,
    quotas: DataFrame,
    group_cols: list[str] | tuple[str, ...] = (),
    flag_col: str = "chosen",
    bucket_bits: int | None = None,
) -> DataFrame:
    """Flag the ``quota`` rows of each group with the smallest draws.

    ``quotas`` has the group columns and an integer ``quota`` column, one row
    per group (a single row when there are no group columns).  Groups
    missing from ``quotas`` get quota 0.  Exact: a group flags
    ``min(quota, size)`` rows.
    """
    original = df.columns
    if not list(group_cols):
        quotas = quotas.withColumn(_ALL, F.lit(0))
    group_cols, df = _grouping(df, group_cols)
    d = _with_draw(df, key, seed, purpose, bucket_bits)
    offsets = _bucket_offsets(d, group_cols)
    offsets = offsets.join(quotas.select(*group_cols, "quota"), on=group_cols, how="left")
    offsets = offsets.withColumn("quota", F.coalesce(F.col("quota"), F.lit(0)))
    over = F.col("_before") + F.col("_n") > F.col("quota")
    cuts = offsets.groupBy(*group_cols).agg(
        F.max("quota").alias("quota"), F.min(F.when(over, F.col(_BUCKET))).alias("_cut"), F.min(F.when(over, F.col("_before"))).alias("_before")
    )
    # One row per group, as in ``quotas``: small for the classes that this is meant for.
    joined = d.join(F.broadcast(cuts), on=group_cols)
    at_cut = F.col(_BUCKET).eqNullSafe(F.col("_cut"))
    settled = joined.where(~at_cut).withColumn(flag_col, F.coalesce(F.col(_BUCKET) < F.col("_cut"), F.lit(True)))
    w = Window.partitionBy(*group_cols, _BUCKET).orderBy(_DRAW, key)
    boundary = joined.where(at_cut).withColumn(
        flag_col, F.col("_before") + F.row_number().over(w) - 1 < F.col("quota")
    )
    out = settled.unionByName(boundary)
    return out.select(*original, flag_col)


def take_smallest(df: DataFrame, key: str, seed, purpose: str, quotas: DataFrame, group_cols=(), **kw) -> DataFrame:
    """Rows flagged by :func:`mark_smallest`, without the flag."""
    marked = mark_smallest(df, key, seed, purpose, quotas, group_cols, flag_col="_chosen", **kw)
    return marked.where(F.col("_chosen")).drop("_chosen")
