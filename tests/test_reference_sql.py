"""Every exactly-defined job agrees with its reference SQL, on a clean and an odd data set."""

import os

import pytest
from oracle import compare

from riskframe.plans import batches, evaluation, evaluation_sql, maps, maps_sql, reliability, sites, sites_sql, training
from riskframe.streaming import surveys as streams
from riskframe.streaming import surveys_sql as streams_sql

JOBS = [
    (sites, sites_sql, [
        "load_site_surveys", "validate_site_surveys", "current_site_factors", "survey_quarantine_summary",
        "late_survey_counts", "class_counts", "minority_class_size", "preview_sites", "landslide_sites",
        "site_risk_extended", "site_risk_basic", "site_score_terms", "threshold_predictions", "scenario_site_scores",
        "scenario_effect_by_district", "district_risk_summary", "site_risk_change", "sample_sites_exact",
        "balance_site_classes", "shuffle_balanced_rows", "one_hot_lithology", "derive_relief",
        "stratified_train_test_split", "stratified_site_folds", "factor_correlation_matrix", "balanced_factor_correlations",
        "fill_missing_factors", "site_history",
    ]),
    (evaluation, evaluation_sql, [
        "scorecard_confusion_matrix", "scorecard_accuracy", "scorecard_classification_report", "scorecard_kappa",
        "scorecard_roc_curve", "scorecard_auc", "compare_scorecards", "district_scorecard_metrics",
        "rainfall_warning_thresholds",
    ]),
    (maps, maps_sql, [
        "load_map_tiles", "load_map_cells", "tile_grid_nodes", "tile_grid_layers", "synthetic_grid_map",
        "score_map_cells", "map_raster_rows", "tile_susceptibility_summary", "top_risk_cells_per_tile", "scenario_map_cells",
        "high_risk_zones",
    ]),
    (streams, streams_sql, ["stream_score_surveys", "stream_current_site_risk", "stream_district_monthly_risk"]),
]
CASES = [(mod, sql, name) for mod, sql, names in JOBS for name in names]
CASES += [(batches, sites_sql, "merge_survey_batches")]
CASES += [(training, sites_sql, "prepare_training_set"), (training, maps_sql, "align_cells_to_training_layout")]
CASES += [(reliability, maps_sql, "map_extrapolation_report"), (reliability, maps_sql, "frequency_ratio_map")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,sql,name", CASES, ids=[c[2] for c in CASES])
def test_job_matches_reference(spark, data_root, folder, mod, sql, name):
    directory = os.path.join(data_root, folder)
    if not os.path.isdir(directory):
        directory = os.path.join(os.path.dirname(data_root.rstrip("/")), folder)
    problems = compare(getattr(mod, name)(spark, directory), getattr(sql, name.upper() + "_SQL"), directory)
    assert not problems, "\n".join(problems)
