import math

import pytest
from pyspark.sql import functions as F

from riskframe.functions.scorecard import BASIC, EXTENDED, band_points, predict_class

COLS = "slope double, rainfall double, lithology string, fault_distance double, twi double, river_distance double, road_distance double, curvature double"

# Hand-worked cases: factors, basic score, extended score, extended probability.
CASES = [
    ((20.0, 80.0, "Limestone", 500.0, 8.0, 800.0, 500.0, 0.0), 0.0, 0.0, 0.5),
    ((20.0, 80.0, "Granite", 500.0, 8.0, 800.0, 500.0, 0.0), -10.0, -10.0, 0.268941),
    ((20.0, 80.0, "Limestone", 500.0, 8.0, 300.0, 200.0, 0.0), 0.0, 9.0, 0.710950),
    ((30.0, 100.0, "Mudstone", 499.0, 12.0, 299.0, 199.0, -1.0), 44.0, 71.0, 0.999176),
]


def score_rows(spark, rows):
    df = spark.createDataFrame(rows, COLS)
    return df.select(
        BASIC.score().alias("basic"),
        EXTENDED.score().alias("extended"),
        EXTENDED.probability(EXTENDED.score()).alias("p"),
    ).collect()


def test_hand_cases(spark):
    got = score_rows(spark, [c[0] for c in CASES])
    for row, (_, basic, extended, p) in zip(got, CASES):
        assert row["basic"] == pytest.approx(basic)
        assert row["extended"] == pytest.approx(extended)
        assert row["p"] == pytest.approx(p, abs=1e-6)


def test_null_rules(spark):
    rows = [
        (None, 80.0, "Granite", 500.0, 8.0, 800.0, 500.0, 0.0),  # NULL linear factor
        (20.0, 80.0, None, None, 8.0, None, None, 0.0),  # NULL category and bands
        (20.0, 80.0, "Granite", 500.0, None, 800.0, 500.0, 0.0),  # NULL wetness: basic ignores it
    ]
    got = score_rows(spark, rows)
    assert got[0]["basic"] is None and got[0]["extended"] is None and got[0]["p"] is None
    assert got[1]["basic"] == 0.0 and got[1]["extended"] == 0.0
    assert got[2]["basic"] == -10.0 and got[2]["extended"] is None


def test_bands_are_first_match_and_strict(spark):
    df = spark.createDataFrame([(299.0,), (300.0,), (799.0,), (800.0,)], "v double")
    got = [r[0] for r in df.select(band_points("v", ((300, 10), (800, 5)))).collect()]
    assert got == [10.0, 5.0, 5.0, 0.0]


def test_threshold_is_strict(spark):
    df = spark.createDataFrame([(0.5,), (0.5000001,), (None,)], "p double")
    got = [r[0] for r in df.select(predict_class("p")).collect()]
    assert got == [0, 1, None]


def test_probability_formula(spark):
    df = spark.createDataFrame([(s,) for s in (-50.0, 0.0, 13.0)], "score double")
    got = [r[0] for r in df.select(EXTENDED.probability(F.col("score"))).collect()]
    assert got == pytest.approx([1 / (1 + math.exp(-0.1 * s)) for s in (-50.0, 0.0, 13.0)])
