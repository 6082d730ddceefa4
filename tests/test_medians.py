import random
import statistics

from riskframe.operators.curves import best_cut
from riskframe.operators.medians import group_medians, group_quantiles


def test_medians_of_uneven_groups(spark):
    rng = random.Random(1)
    groups = {
        "large": [rng.gauss(0, 1) for _ in range(5000)],
        "even": [3.0, 1.0, 2.0, 10.0],
        "pair": [1.0, 2.0],
        "one": [7.0],
        "tied": [5.0] * 400 + [rng.random() for _ in range(300)] + [9.0] * 100,
        "split": [1.0] * 50 + [2.0] * 50,
        None: [4.0, None, 6.0],
    }
    rows = [(g, v) for g, values in groups.items() for v in values] + [("empty", None)]
    rng.shuffle(rows)
    found = {r.g: r["median"] for r in group_medians(spark.createDataFrame(rows, "g string, v double"), "v", ["g"]).collect()}
    assert found == {g: statistics.median(v for v in values if v is not None) for g, values in groups.items()}


def test_quantile_breaks(spark):
    rng = random.Random(8)
    groups = {"a": [rng.gauss(0, 1) for _ in range(1003)], "b": [1.0, 2.0, 3.0, 4.0, 5.0], "c": [1.0, 1.0, 1.0, 2.0], "d": [6.0]}
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, v double")
    found = {(r.g, r.place): r.value for r in group_quantiles(df, "v", ["g"], 5).collect()}
    assert found == {
        (g, k): next(v for v in sorted(values) if 5 * sum(x <= v for x in values) >= k * len(values)) for g, values in groups.items() for k in range(1, 5)
    }


def brute_cut(rows):
    p, n = sum(label for _, label in rows), sum(1 - label for _, label in rows)
    if not p or not n:
        return p, n, None, None, None
    gain = lambda t: sum(n if label else -p for v, label in rows if v >= t)
    t = max(sorted({v for v, _ in rows}), key=gain)
    return p, n, t, sum(label for v, label in rows if v >= t) / p, sum(1 - label for v, label in rows if v >= t) / n


def test_best_cut_takes_the_smallest_of_equal_gains(spark):
    rng = random.Random(2)
    groups = {
        "example": [(50.0, 0), (80.0, 1), (90.0, 0), (120.0, 1)],
        "safe": [(1.0, 0), (2.0, 0)],
        None: [(float(rng.randrange(20)), rng.randrange(2)) for _ in range(200)],
        "many": [(rng.random(), int(rng.random() < 0.3)) for _ in range(500)],
    }
    rows = [(g, v, label) for g, values in groups.items() for v, label in values]
    df = spark.createDataFrame(rows, "g string, v double, y int")
    found = {r.g: tuple(r)[1:] for r in best_cut(df, "y", "v", ["g"]).collect()}
    assert found == {g: brute_cut(values) for g, values in groups.items()}
    assert found["example"] == (2, 2, 80.0, 1.0, 0.5)
