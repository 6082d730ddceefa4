"""Pairwise Pearson correlations of many columns in two cheap passes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlation_matrix(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Long correlation matrix: one row per ordered pair ``(column_a, column_b)``.

    Each pair uses the rows where both values are present (``n``).  A first
    pass takes each column's mean as a shift.  The second pass turns every
    row into one entry per column pair (both values present) and sums
    shifted values, squares and cross products per pair: a small grouped
    aggregate with a map-side partial step, so whatever the row count the
    shuffle carries one partial row per pair and task.  Sums over values
    shifted by about their mean keep the co-moments accurate.  The result is
    NULL when ``n < 2`` or a column is constant on the pair's rows (tested
    exactly with min and max), and clipped to [-1, 1] against rounding.
    Only the per-pair sums (pairs x 10 numbers) reach the driver.  The input
    is read twice, so callers pass a materialised DataFrame when it is
    expensive to compute.
    """
    columns = list(columns)
    means = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
    shift = {c: float(means[c]) if means[c] is not None else 0.0 for c in columns}
    pairs = [(a, columns[j]) for i, a in enumerate(columns) for j in range(i, len(columns))]
    entries = F.array(
        *[
            F.struct(F.lit(k).alias("pair"), F.col(a).alias("a"), F.col(b).alias("b"))
            for k, (a, b) in enumerate(pairs)
        ]
    )
    long = df.select(F.inline(entries)).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    ka = F.element_at(F.array(*[F.lit(shift[a]) for a, _ in pairs]), F.col("pair") + 1)
    kb = F.element_at(F.array(*[F.lit(shift[b]) for _, b in pairs]), F.col("pair") + 1)
    long = long.select("pair", "a", "b", (F.col("a") - ka).alias("x"), (F.col("b") - kb).alias("y"))
    sums = {
        r["pair"]: r
        for r in long.groupBy("pair")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("x").alias("sx"),
            F.sum("y").alias("sy"),
            F.sum(F.col("x") * F.col("x")).alias("sxx"),
            F.sum(F.col("y") * F.col("y")).alias("syy"),
            F.sum(F.col("x") * F.col("y")).alias("sxy"),
            (F.min("a") < F.max("a")).alias("va"),
            (F.min("b") < F.max("b")).alias("vb"),
        )
        .collect()
    }
    rows = []
    for k, (a, b) in enumerate(pairs):
        s = sums.get(k)
        n = s["n"] if s is not None else 0
        r = None
        if n >= 2 and s["va"] and s["vb"]:
            caa = s["sxx"] - s["sx"] * s["sx"] / n
            cbb = s["syy"] - s["sy"] * s["sy"] / n
            cab = s["sxy"] - s["sx"] * s["sy"] / n
            if caa > 0 and cbb > 0:
                r = min(max(cab / math.sqrt(caa * cbb), -1.0), 1.0)
        rows.append((a, b, n, r))
        if a != b:
            rows.append((b, a, n, r))
    return df.sparkSession.createDataFrame(rows, "column_a string, column_b string, n bigint, correlation double")
