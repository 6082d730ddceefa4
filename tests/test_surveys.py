import datetime as dt

from riskframe.sources import surveys
from riskframe.sources.schemas import SITE_SURVEYS


def ts(day, hour=0):
    return dt.datetime(2020, 1, day, hour)


def row(survey_id, site_id, surveyed, loaded, slope=30.0, lith="Granite", fault=100.0, label=1):
    # A survey row made up for the test.
    return (survey_id, site_id, 1, surveyed, loaded, "field", slope, 90.0, lith, fault, 8.0, 400.0, 300.0, 0.0, label, None)


def test_cleaning_and_status(spark):
    nan = float("nan")
    rows = [
        row(1, 10, ts(1), ts(2), slope=nan, lith="  GRANITE ", fault=-9999.0),
        row(2, None, ts(1), ts(2)),
        row(3, 11, ts(1), ts(2), label=2),
        row(4, 12, ts(1), ts(2), slope=95.0),
        row(5, 13, ts(1), ts(2), fault=-5.0),
        row(6, 14, ts(1), ts(2), lith="unknown", label=None),
    ]
    df = surveys.with_status(surveys.normalize_surveys(spark.createDataFrame(rows, SITE_SURVEYS)))
    got = {r.survey_id: r for r in df.collect()}
    assert got[1].slope is None and got[1].fault_distance is None and got[1].lithology == "Granite"
    assert [got[i].status for i in range(1, 7)] == ["valid", "no_site", "bad_label", "bad_slope", "bad_distance", "valid"]
    assert got[6].lithology is None


def test_current_site_latest_wins(spark):
    rows = [
        row(1, 10, ts(5), ts(6), slope=31.0),
        row(2, 10, ts(3), ts(20), slope=32.0),  # late-arriving older survey never wins
        row(3, 11, ts(5), ts(6), slope=33.0),
        row(4, 11, ts(5), ts(9), slope=34.0),  # same surveyed_at, later load: a correction
        row(4, 11, ts(5), ts(9), slope=34.0),  # repeated delivery of the same survey
        row(5, 12, ts(5), ts(6), slope=None),  # NULL kept, not filled from older
        row(6, 12, ts(1), ts(2), slope=40.0),
        row(7, 13, ts(5), ts(6), label=2),  # invalid: ignored
        row(8, 13, ts(1), ts(2), slope=41.0),
    ]
    raw = spark.createDataFrame(rows, SITE_SURVEYS)
    cur = {r.site_id: r for r in surveys.current_sites(surveys.valid_surveys(surveys.normalize_surveys(raw))).collect()}
    assert (cur[10].survey_id, cur[10].slope, cur[10].n_surveys) == (1, 31.0, 2)
    assert (cur[11].survey_id, cur[11].slope, cur[11].n_surveys) == (4, 34.0, 2)
    assert cur[12].survey_id == 5 and cur[12].slope is None
    assert (cur[13].survey_id, cur[13].n_surveys) == (8, 1)
    shuffled = surveys.current_sites(surveys.valid_surveys(surveys.normalize_surveys(raw.repartition(4)))).collect()
    assert sorted(shuffled) == sorted(cur.values())
