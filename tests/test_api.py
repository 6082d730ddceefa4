import pytest
from riskframe.operators.features import concat_tables, filter_class, select_factors, with_scenario
from riskframe.sources.tables import factor_table


def test_factor_table_types(spark):
    df = spark.createDataFrame([(1, "3.5", float("nan"), 7, "1", "x")], "id long, a string, b double, c int, y string, junk string")
    t = factor_table(df, "id", ["a", "b"], ["c"], "y")
    assert t.dtypes == [("id", "bigint"), ("a", "double"), ("b", "double"), ("c", "string"), ("y", "int")]
    r = t.first()
    assert (r.a, r.b, r.c, r.y) == (3.5, None, "7", 1)


def test_small_helpers(spark):
    df = spark.createDataFrame([(1, 1, "Granite"), (2, 0, "Shale"), (3, None, None)], "site_id long, landslide int, lithology string")
    assert [r.site_id for r in filter_class(df, "landslide").collect()] == [1]
    assert select_factors(df, ["lithology", "site_id"]).columns == ["lithology", "site_id"]
    assert {r.lithology for r in with_scenario(df, {"lithology": "Mudstone"}).collect()} == {"Mudstone"}
    assert concat_tables(df, df).count() == 6


def test_compare_models(spark):
    from riskframe.operators.compare import compare_models

    rows = [(1, 0.9, 0.2), (1, 0.8, 0.9), (0, 0.8, 0.1), (1, 0.7, 0.8), (0, 0.2, None)]
    df = spark.createDataFrame(rows, "label int, a double, b double")
    out = {r.scorer: r for r in compare_models(df, "label", {"a": ("a", "a"), "b": ("b", "b")}).collect()}
    assert out["a"].n == 4 and out["b"].n == 4
    assert out["a"].accuracy == pytest.approx(0.75) and out["a"].auc == pytest.approx(0.5)
    assert out["b"].auc == pytest.approx(1.0)  # every positive outranks the one negative
