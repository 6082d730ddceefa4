import datetime as dt
import os

from oracle import compare

from riskframe.plans import sites_sql
from riskframe.sources import tables
from riskframe.streaming import surveys as streams
from riskframe.streaming import surveys_sql


def _deliveries(spark, data_dir, landing, cut):
    """Write the surveys as two delivery files, split by load time, into ``landing``."""
    raw = tables.site_surveys(spark, data_dir)
    first = raw.where(raw.loaded_at < cut)
    second = raw.where(raw.loaded_at >= cut)
    first.coalesce(1).write.parquet(os.path.join(landing, "part1"))
    second.coalesce(1).write.parquet(os.path.join(landing, "part2"))


def _move_in(landing, inbox, part):
    src = os.path.join(landing, part)
    for name in os.listdir(src):
        if name.endswith(".parquet"):
            os.link(os.path.join(src, name), os.path.join(inbox, f"{part}-{name}"))


def test_streams_resume_exactly_once(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    landing = os.path.join(scratch, "landing")
    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    _deliveries(spark, data_dir, landing, dt.datetime(2022, 1, 1))
    _move_in(landing, inbox, "part1")
    out = os.path.join(scratch, "out")
    streams.score_surveys_stream(spark, inbox, f"{out}/s", f"{out}/q", f"{out}/ck_s")
    streams.current_risk_stream(spark, inbox, f"{out}/c", f"{out}/ck_c")
    streams.monthly_risk_stream(spark, inbox, f"{out}/m", f"{out}/ck_m")
    # The stream stops; the second delivery arrives; the stream restarts from its checkpoint.
    _move_in(landing, inbox, "part2")
    scored = streams.score_surveys_stream(spark, inbox, f"{out}/s", f"{out}/q", f"{out}/ck_s")
    current = streams.current_risk_stream(spark, inbox, f"{out}/c", f"{out}/ck_c")
    monthly = streams.monthly_risk_stream(spark, inbox, f"{out}/m", f"{out}/ck_m")
    assert not compare(scored, surveys_sql.STREAM_SCORE_SURVEYS_SQL, data_dir)
    assert not compare(current, surveys_sql.STREAM_CURRENT_SITE_RISK_SQL, data_dir)
    assert not compare(monthly, surveys_sql.STREAM_DISTRICT_MONTHLY_RISK_SQL, data_dir)
    # A repeated delivery of old files adds nothing.
    again = os.path.join(landing, "part1")
    for name in os.listdir(again):
        if name.endswith(".parquet"):
            os.link(os.path.join(again, name), os.path.join(inbox, f"again-{name}"))
    scored = streams.score_surveys_stream(spark, inbox, f"{out}/s", f"{out}/q", f"{out}/ck_s")
    assert not compare(scored, surveys_sql.STREAM_SCORE_SURVEYS_SQL, data_dir)
    assert not compare(
        streams.current_risk_stream(spark, inbox, f"{out}/c", f"{out}/ck_c"), surveys_sql.STREAM_CURRENT_SITE_RISK_SQL, data_dir
    )
    quarantine = spark.read.parquet(f"{out}/q")
    assert quarantine.count() == quarantine.select("survey_id").distinct().count()


def test_batch_merge_resumes(spark, data_root, scratch):
    from riskframe.plans import batches

    data_dir = os.path.join(data_root, "sf0.001")
    raw = tables.site_surveys(spark, data_dir)
    root = os.path.join(scratch, "merge")
    partial = batches.merge_batches(spark, raw, root, dates_per_commit=200, stop_after_commits=3)
    assert partial.count() > 0
    full = batches.merge_batches(spark, raw, root, dates_per_commit=200)
    assert not compare(full, sites_sql.CURRENT_SITE_FACTORS_SQL, data_dir)
    rerun = batches.merge_batches(spark, raw, root, dates_per_commit=50)
    assert not compare(rerun, sites_sql.CURRENT_SITE_FACTORS_SQL, data_dir)


def test_late_rows_of_a_merged_day_are_merged(spark, data_root, scratch):
    from riskframe.plans import batches

    data_dir = os.path.join(data_root, "sf0.001")
    raw = tables.site_surveys(spark, data_dir)
    root = os.path.join(scratch, "merge")
    held_back = raw.survey_id % 50 == 0
    batches.merge_batches(spark, raw.where(~held_back), root)
    assert not compare(batches.merge_batches(spark, raw, root), sites_sql.CURRENT_SITE_FACTORS_SQL, data_dir)
    assert "delivered_on" in spark.read.parquet(f"{root}/quarantine").columns


def test_small_delivery_rewrites_only_its_buckets(spark, data_root, scratch):
    from riskframe.plans import batches

    raw = tables.site_surveys(spark, os.path.join(data_root, "sf0.001"))
    late = raw.where("site_id is not null and landslide in (0, 1) and slope between 0 and 90").orderBy("site_id").limit(1).collect()
    late = spark.createDataFrame([late[0].asDict() | {"survey_id": 10**9, "loaded_at": dt.datetime(2031, 1, 1), "surveyed_at": dt.datetime(2031, 1, 1)}], raw.schema)
    before = batches.merge_batches(spark, raw, scratch)
    files = set(before.inputFiles())
    after = batches.merge_batches(spark, raw.unionByName(late), scratch)
    kept = files & set(after.inputFiles())
    assert len({os.path.dirname(f) for f in files - kept}) == 1 and len(kept) > 10
    assert after.where("survey_id = 1000000000").count() == 1 and after.count() == before.count()


def test_days_without_valid_surveys_are_merged_once(spark, data_root, scratch):
    from riskframe.plans import batches

    raw = tables.site_surveys(spark, os.path.join(data_root, "sf0.001"))
    one = raw.where("site_id is not null and landslide in (0, 1) and slope between 0 and 90").orderBy("site_id").first().asDict()
    day = lambda n, **changes: one | {"survey_id": n, "loaded_at": dt.datetime(2031, 1, n), "surveyed_at": dt.datetime(2031, 1, n)} | changes
    rows = spark.createDataFrame([day(1, site_id=None), day(2, site_id=None), day(3), day(4, site_id=None), day(5)], raw.schema)
    merged = batches.merge_batches(spark, rows, scratch, dates_per_commit=1)
    assert [(r.survey_id, r.n_surveys) for r in merged.collect()] == [(5, 2)]
    entries = spark.read.json(f"{scratch}/commits")
    assert entries.count() == entries.select("version").distinct().count() == 5
    batches.merge_batches(spark, rows, scratch)
    assert spark.read.json(f"{scratch}/commits").count() == 5


def test_streams_read_tables_stored_as_folders(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    tables.site_surveys(spark, data_dir).repartition(3).write.parquet(f"{scratch}/site_surveys.parquet")
    for job, sql in (
        (streams.stream_score_surveys, surveys_sql.STREAM_SCORE_SURVEYS_SQL),
        (streams.stream_current_site_risk, surveys_sql.STREAM_CURRENT_SITE_RISK_SQL),
        (streams.stream_district_monthly_risk, surveys_sql.STREAM_DISTRICT_MONTHLY_RISK_SQL),
    ):
        job(spark, scratch)
        assert not compare(job(spark, scratch), sql, data_dir)


def test_changed_surveys_give_a_new_training_set(spark, data_root, scratch):
    from riskframe.plans import training

    raw = tables.site_surveys(spark, os.path.join(data_root, "sf0.001"))
    raw.where("site_id % 2 = 0").write.parquet(f"{scratch}/site_surveys.parquet")
    before = training.training_set(spark, scratch)[0].count()
    raw.where("site_id % 2 = 1").write.mode("append").parquet(f"{scratch}/site_surveys.parquet")
    assert training.training_set(spark, scratch)[0].count() > before


def test_rock_names_need_no_package_on_executors(scratch):
    import subprocess
    import sys

    from pyspark import cloudpickle

    from riskframe.functions import text

    with open(f"{scratch}/f", "wb") as out:
        cloudpickle.dump(text._clean_names.func, out)
    code = f"import pickle, pandas as pd; print(pickle.load(open({scratch + '/f'!r}, 'rb'))(pd.Series([' granite ']))[0])"
    found = subprocess.run([sys.executable, "-I", "-c", code], capture_output=True, text=True, cwd="/")
    assert found.stdout.strip() == "Granite", found.stderr
