import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.llm import hard_negatives as module
from riskframe.llm.hard_negatives import hard_negatives, packed_scores

COLUMNS = "vec_id long, label int, embedding array<double>, score string"


def brute_negatives(rows, is_anchor, scale=256):
    """Every score worked out by itself, with Python's whole numbers."""
    known = [
        (i, label, [math.floor(x * scale) for x in v])
        for i, label, v in rows
        if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for place, (i, label, v) in enumerate(known):
        if not is_anchor(i):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other, at) for at, (j, other, w) in enumerate(known))
        for p, j, other, at in [s for s in scored if s[2] == label and s[3] != place][:5]:
            band = [(-n, k) for n, k, other, _ in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            found += [(i, j, rank, k, -p, n) for rank, (n, k) in enumerate(band, 1)]
    return sorted(found)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_negatives_equal_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(module, "ANCHORS", 7)
        monkeypatch.setattr(module, "SCORES", 100)
    rng = random.Random(3)
    vector = lambda n: [rng.choice([0.5, -0.25, 0.1, 0.3, 0.0]) for _ in range(n)]
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), vector(6)) for i in range(300)]
    # Odd rows: ties, gaps, vectors of other lengths.
    rows += [(i, 1, rows[20][2]) for i in range(300, 330)] + [(330, 1, []), (331, 0, vector(3)), (340, 9, vector(6))]
    rows += [(None, 1, vector(6)), (350, None, vector(6)), (360, 1, None), (370, 1, [0.1, None]), (380, 1, [math.nan, 1.0]), (390, 0, [math.inf])]
    df = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS)
    found = sorted(map(tuple, hard_negatives(df, F.col("vec_id") % 10 == 0).collect()))
    assert found == brute_negatives(rows, lambda i: i % 10 == 0) and found


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, 0, [1.0, 0.0])] * 2 + [(2, 1, [0.5, 0.0])] * 2
    df = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS)
    found = hard_negatives(df, F.col("vec_id") == 1).collect()
    assert sorted(map(tuple, found)) == brute_negatives(rows, lambda i: i == 1)
    assert hard_negatives(df, F.lit(False)).count() == 0
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("largest", [0, 3, 200, 10**5, 10**12, 10**30])
def test_packed_scores_are_exact(largest):
    rng = np.random.default_rng(1)
    a, r = (np.floor(rng.uniform(-largest, largest / 2, (n, 9))) for n in (5, 11))
    expected = [[sum(int(x) * int(y) for x, y in zip(v, w)) for w in r] for v in a]
    assert packed_scores(a, r).tolist() == expected


def test_scores_beyond_64_bits(spark):
    rows = [(1, 0, [1e30, 1.0]), (2, 0, [1e30, 0.0]), (3, 1, [5e29, 0.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows], COLUMNS)
    assert hard_negatives(df, F.col("vec_id") == 1).collect() == []
