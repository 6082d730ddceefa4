"""Plan properties: Python only for rock names, no whole-table windows on row data."""

import os

from riskframe.operators import curves
from riskframe.plans import evaluation, maps, sites


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_stays_in_the_jvm(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    plan = _plan(sites.site_risk_extended(spark, d))
    assert "BatchEvalPython" not in plan
    assert plan.count("ArrowEvalPython") == 1 and "_clean_names" in plan
    assert "ArrowEvalPython" not in _plan(sites.class_counts(spark, d))


def test_names_cleaned_after_the_only_shuffle_of_rows(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    unique = _plan(sites.unique_surveys(spark, d))
    assert unique.count("Exchange hashpartitioning") == 1
    for plan in (unique, _plan(sites.current_sites(spark, d))):
        # The plan lists later steps first.
        assert plan.count("ArrowEvalPython") == 1
        assert plan.index("ArrowEvalPython") < plan.index("Exchange")


def test_remarks_never_read_by_site_jobs(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    for df in (sites.site_risk_extended(spark, d), sites.class_counts(spark, d)):
        scans = [line for line in _plan(df).split("\n") if "FileScan parquet" in line]
        assert scans and all("remarks" not in line for line in scans)


def test_bucketed_auc_has_no_single_partition_exchange_on_rows(spark):
    df = spark.range(2000).selectExpr("cast(id % 2 as int) as label", "cast(id % 97 as double) as score")
    plan = _plan(curves.score_steps(df, "label", "score", buckets=8))
    lines = plan.split("\n")
    rows_window = [i for i, line in enumerate(lines) if "Window [sum(pos#" in line]
    assert rows_window and "windowspecdefinition(_bucket" in lines[rows_window[0]]
    dealt = next(line for line in lines[rows_window[0] :] if "Exchange" in line)
    assert "Exchange hashpartitioning(_bucket" in dealt


def test_top_cells_limit_before_shuffle(spark, data_root):
    plan = _plan(maps.top_risk_cells_per_tile(spark, os.path.join(data_root, "sf0.001")))
    assert plan.count("WindowGroupLimit") >= 2


def test_evaluation_rows_prune_columns(spark, data_root):
    scans = [line for line in _plan(evaluation.evaluation_rows(spark, os.path.join(data_root, "sf0.001"))).split("\n") if "FileScan" in line]
    assert scans and all("remarks" not in line and "source#" not in line for line in scans)
