"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Vectors are rounded to whole numbers, so scores are exact.  Several rows are
packed into one: each component takes its own field of one wide number, shifted
to be positive, and one multiplication with an anchor's component serves them
all.  Sums in neighbouring fields never meet, so every score can be read off.
The wide numbers are doubles, which are exact up to 53 bits and multiply fast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.tables import store
from riskframe.operators.draws import shuffle_partitions

#: Anchors and rows that one task compares, about.
ANCHORS, ROWS = 1 << 15, 1 << 17
#: Scores that a task holds at a time.
SCORES = 1 << 23
#: Whole numbers that a double holds, and scores that leave room for sorting, in bits.
EXACT_BITS, SCORE_BITS = 53, 44


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact: one line per anchor, one column per row.

    Very large components don't fit; their scores are worked out with Python's own whole numbers.
    """
    low_a, low_r = anchors.min(initial=0), rows.min(initial=0)
    a, r = anchors - low_a, rows - low_r
    width = (int(a.max(initial=0)) * int(r.max(initial=0)) * a.shape[1]).bit_length() + 1
    if width > SCORE_BITS:
        whole = np.frompyfunc(int, 1, 1)
        return whole(anchors) @ whole(rows).T
    fields = EXACT_BITS // width
    padded = np.zeros((-(-len(r) // fields) * fields, r.shape[1]))
    padded[: len(r)] = r
    packed = sum(padded[i::fields] * 2.0 ** (width * i) for i in range(fields))
    products = (a @ packed.T).astype(np.int64)
    found = np.stack([products >> width * i & (1 << width) - 1 for i in range(fields)], axis=2)
    found = found.reshape(len(a), -1)[:, : len(r)]
    # Take the shifts out again.
    shift = low_r * anchors.sum(1)[:, None] + low_a * rows.sum(1)[None] - low_a * low_r * a.shape[1]
    return found + shift.astype(np.int64)


def matrix(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """Vectors times ``scale``, rounded down; short ones are filled up with 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    line = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(line)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[line, place] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both with as many columns as the wider one, filled up with 0."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def compared(anchors: DataFrame, rows: DataFrame, choose, schema: str) -> DataFrame:
    """Bring every anchor together with every row, in blocks, and list what ``choose(anchors, rows)`` finds in each.

    Blocks of anchors and of rows are numbered; a task takes one of each, so its size is bounded.
    """
    blocks = rows.count() // ROWS + shuffle_partitions(rows)
    groups = anchors.count() // ANCHORS + 1
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    own = lambda n: F.pmod(F.xxhash64("row"), F.lit(n).cast("long"))
    left = anchors.withColumns({"is_anchor": F.lit(True), "block": own(groups)}).withColumn("part", every(blocks))
    right = rows.withColumns({"is_anchor": F.lit(False), "part": own(blocks)}).withColumn("block", every(groups))

    def search(group: pa.Table) -> pa.Table:
        chosen = group["is_anchor"].combine_chunks()
        return choose(group.filter(chosen), group.filter(pa.compute.invert(chosen)).sort_by("vec_id"))

    both = left.unionByName(right, allowMissingColumns=True)
    return both.groupBy("block", "part").applyInArrow(search, schema)


def ranked(scores: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores in ascending order, later columns first among equal ones, and the column of each; -1 where not allowed."""
    n = scores.shape[1]
    lowest = scores.min(initial=0) - 1
    keys = np.sort(np.where(allowed, scores, lowest) * n + np.arange(n)[::-1], axis=1)
    scores = keys // n
    return scores, np.where(scores > lowest, n - 1 - keys % n, -1).astype(np.int64)


def top(column: np.ndarray, end: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and position of the last ``k`` allowed entries before ``end`` in each line."""
    at = end[:, None] - 1 - np.arange(k)
    line = np.repeat(np.arange(len(at)), k).reshape(at.shape)
    good = (at >= 0) & (column[line, np.maximum(at, 0)] >= 0)
    return line[good], at[good]


def long_column(values: np.ndarray) -> pa.Array:
    """64-bit numbers; scores beyond them become the largest or smallest one."""
    return pa.array(np.clip(values, -(2**63), 2**63 - 1).astype(np.int64))


def nearest_positives(anchors: DataFrame, rows: DataFrame, scale: int, k: int) -> DataFrame:
    """The ``k`` rows of an anchor's own label with the highest scores, other than itself."""

    def choose(a: pa.Table, r: pa.Table) -> pa.Table:
        names, out = ["row", "vec_id", "score"], []
        if len(a) and len(r):
            left, right = matrix(a["embedding"].combine_chunks(), scale), matrix(r["embedding"].combine_chunks(), scale)
            left, right = same_width(left, right)
            (rows_a, label_a), (rows_r, label_r) = ([t[c].to_numpy() for c in ("row", "label")] for t in (a, r))
            ids, step = r["vec_id"].to_numpy(), SCORES // len(r) + 1
            for i in range(0, len(a), step):
                part = slice(i, i + step)
                allowed = (label_a[part, None] == label_r) & (rows_a[part, None] != rows_r)
                scores, column = ranked(packed_scores(left[part], right), allowed)
                line, at = top(column, np.full(len(scores), len(r)), k)
                out.append(pa.table([pa.array(rows_a[part][line]), pa.array(ids[column[line, at]]), long_column(scores[line, at])], names))
        return pa.concat_tables(out) if out else pa.table([pa.array([], pa.int64())] * 3, names)

    found = compared(anchors, rows, choose, "row long, vec_id long, score long")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def negatives_in_band(anchors: DataFrame, rows: DataFrame, scale: int, k: int, low: int, high: int) -> DataFrame:
    """Per anchor and positive, the ``k`` highest-scoring rows of other labels between ``low`` and ``high`` percent of its score."""
    names = ["row", "rank", "vec_id", "score"]

    def choose(a: pa.Table, r: pa.Table) -> pa.Table:
        out = []
        if len(a) and len(r):
            left, right = same_width(matrix(a["embedding"].combine_chunks(), scale), matrix(r["embedding"].combine_chunks(), scale))
            rows_a, label_a, label_r, ids = a["row"].to_numpy(), a["label"].to_numpy(), r["label"].to_numpy(), r["vec_id"].to_numpy()
            positives, step = a["positives"].to_pylist(), SCORES // len(r) + 1
            for i in range(0, len(a), step):
                part = slice(i, i + step)
                scores, column = ranked(packed_scores(left[part], right), label_a[part, None] != label_r)
                for rank in range(max(map(len, positives[part]))):
                    # Nothing lies between 30 % and 90 % of -1, or of any negative score.
                    own = np.array([p[rank] if rank < len(p) else -1 for p in positives[part]], scores.dtype)
                    line, at = top(column, (scores * 100 <= own[:, None] * high).sum(1), k)
                    good = (scores[line, at] * 100 >= own[line] * low).astype(bool)
                    line, at = line[good], at[good]
                    columns = rows_a[part][line], np.full(len(line), rank + 1), ids[column[line, at]]
                    out.append(pa.table([*map(pa.array, columns), long_column(scores[line, at])], names))
        return pa.concat_tables(out) if out else pa.table([pa.array([], pa.int64())] * 4, names)

    found = compared(anchors, rows, choose, "row long, rank long, vec_id long, score long")
    best = Window.partitionBy("row", "rank").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256
) -> DataFrame:
    """Negatives for training on the anchors among ``vectors`` (``vec_id``, ``label``, ``embedding``).

    An anchor's ``positives`` are the rows of its label that score highest with
    it.  For each, up to ``negatives`` rows of other labels follow, from the
    highest score down, that score between ``low`` and ``high`` percent of the
    positive.  A score is the inner product of the vectors times ``scale``,
    rounded down; ties go to the smaller ``vec_id``.  Rows with a null id, label,
    vector or component, or with one that isn't finite, take no part.  Repeated
    rows count as rows of their own; other columns are ignored.  Positives whose
    score doesn't fit 64 bits get no negatives.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    known = vectors.where("vec_id is not null and label is not null and embedding is not null").where(~F.exists("embedding", bad))
    rows = known.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding",
        F.coalesce(is_anchor, F.lit(False)).alias("chosen"),
    )
    rows = store(rows, "vectors")
    anchors, rows = rows.where("chosen").drop("chosen"), rows.drop("chosen")
    found = store(nearest_positives(anchors, rows, scale, positives), "positives")
    own = found.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("positives"))
    own = anchors.join(own.select("row", F.col("positives.score").alias("positives")), "row")
    mined = negatives_in_band(own, rows, scale, negatives, low, high)
    pairs = found.select("row", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = anchors.select("row", F.col("vec_id").alias("anchor_id"))
    return mined.join(pairs, ["row", "rank"]).join(names, "row").select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
