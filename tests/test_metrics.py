import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from riskframe.operators import curves

LABELS = [1, 1, 0, 1, 1, 1, 0, 1, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.7, 0.6, 0.55, 0.5, 0.3, 0.2, 0.1]


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(list(zip(LABELS, SCORES)), "label int, score double")


@pytest.mark.parametrize("buckets", [1, 3, None])
def test_auc_and_roc_hand_case(hand, buckets):
    auc = curves.roc_auc(hand, "label", "score", buckets=buckets).first()
    assert auc.auc == pytest.approx(18.5 / 24)
    assert (auc.positives, auc.negatives) == (6, 4)
    roc = curves.roc_curve(hand, "label", "score", buckets=buckets).collect()
    pts = sorted((r.threshold if r.threshold is not None else 9.0, r.fp, r.tp) for r in roc)
    expected = [(0.1, 4, 6), (0.3, 2, 6), (0.5, 2, 5), (0.55, 1, 5), (0.8, 1, 2), (0.9, 0, 1), (9.0, 0, 0)]
    assert pts == expected


def test_auc_missing_class(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, score double")
    assert curves.roc_auc(df, "label", "score").first().auc is None


def brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 1]), st.integers(0, 12)), min_size=1, max_size=60), st.integers(1, 6))
def test_auc_equals_pair_counting(spark, rows, buckets):
    data = [(y, float(s)) for y, s in rows]
    df = spark.createDataFrame(data, "label int, score double").repartition(3)
    got = curves.roc_auc(df, "label", "score", buckets=buckets).first().auc
    want = brute_auc(data)
    assert (got is None and want is None) or got == pytest.approx(want)


def test_grouped_auc_matches_per_group(spark):
    rnd = random.Random(7)
    data = [(g, rnd.randint(0, 1), float(rnd.randint(0, 30))) for g in range(4) for _ in range(80)]
    df = spark.createDataFrame(data, "g int, label int, score double")
    got = {r.g: r.auc for r in curves.roc_auc(df, "label", "score", ["g"], buckets=5).collect()}
    for g in range(4):
        assert got[g] == pytest.approx(brute_auc([(y, s) for gg, y, s in data if gg == g]))


def test_binned_auc_close(spark):
    rnd = random.Random(3)
    data = [(int(rnd.random() < 0.3 + 0.4 * (x / 5000)), x / 5000) for x in range(5000)]
    df = spark.createDataFrame(data, "label int, score double")
    exact = curves.roc_auc(df, "label", "score").first().auc
    approx = curves.binned_auc(df, "label", "score", 1000).first().auc
    assert abs(exact - approx) < 0.005


def test_no_single_partition_window_on_rows(hand):
    plan = curves.score_steps(hand, "label", "score", buckets=2)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def brute_roc(rows):
    """ROC points by direct counting, collinear interior points dropped."""
    thresholds = sorted({s for _, s in rows}, reverse=True)
    pts = [(t, sum(1 for y, s in rows if y == 0 and s >= t), sum(1 for y, s in rows if y == 1 and s >= t)) for t in thresholds]
    keep = []
    for i, (t, fp, tp) in enumerate(pts):
        if i in (0, len(pts) - 1):
            keep.append((t, fp, tp))
            continue
        prev, nxt = pts[i - 1], pts[i + 1]
        if (fp - prev[1], tp - prev[2]) != (nxt[1] - fp, nxt[2] - tp):
            keep.append((t, fp, tp))
    return [(None, 0, 0)] + keep


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([0, 1]), st.integers(0, 15)), min_size=1, max_size=50), st.integers(1, 5))
def test_roc_equals_brute_force(spark, rows, buckets):
    data = [(y, float(s)) for y, s in rows]
    df = spark.createDataFrame(data, "label int, score double").repartition(2)
    got = sorted(((r.threshold, r.fp, r.tp) for r in curves.roc_curve(df, "label", "score", buckets=buckets).collect()),
                 key=lambda p: (p[0] is not None, p[0] if p[0] is not None else 0))
    want = sorted(brute_roc(data), key=lambda p: (p[0] is not None, p[0] if p[0] is not None else 0))
    assert got == want
