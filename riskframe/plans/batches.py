"""Daily merge of survey deliveries into a stored current-site table.

Deliveries are grouped into batches by the UTC calendar date of
``loaded_at`` and applied in date order.  Each batch is cleaned and
validated like the batch jobs; invalid rows go to quarantine, marked with
their batch's date; valid surveys not merged before are merged by site: a survey
replaces the stored row only when it is later by (surveyed_at, loaded_at,
survey_id), and ``n_surveys`` grows by the new distinct survey ids.

The table is stored in buckets by a hash of ``site_id``.  A commit reads and
rewrites only the buckets of the sites that it delivers, as folders of a new
version; the other buckets keep their last one.

Merging is associative, so a run may apply several pending dates in one
commit.  Every commit writes its buckets and the ids it merged, then an entry
with those buckets, and the number of rows delivered and a checksum of their
ids for each of its dates.  That entry is the commit point: a run that stops
before it leaves unreferenced folders, which the next run overwrites.  A date
is pending while the input's rows for it differ from the entry, so rows that
arrive late for a merged date are merged too.  Stopping and re-running never
loses or double-counts a survey.  The highest quarantined version of a date
(``delivered_on``) has all of its invalid rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.text import normalize_name
from riskframe.functions.time import utc_date
from riskframe.sources import surveys, tables
from riskframe.sources.surveys import CURRENT_COLUMNS
from riskframe.storage import materialize, path_exists, table_path

VALUES = [c for c in CURRENT_COLUMNS if c != "site_id"]


#: Parts of the stored table.  More of them make small deliveries cheaper to merge, and files smaller.
BUCKETS = 32
COMMITS = "version int, day date, n_rows long, ids long, buckets array<int>"


def _bucket() -> Column:
    """The hash that Spark spreads rows over tasks by, so a task's sites lie in few buckets."""
    return F.pmod(F.hash("site_id"), F.lit(BUCKETS))


def _commits(spark: SparkSession, root: str) -> tuple[int, dict[dt.date, tuple[int, int]], dict[int, int]]:
    """The last version, what has been merged for each delivery date, and the last version of each bucket."""
    if not path_exists(spark, f"{root}/commits"):
        return 0, {}, {}
    entries = spark.read.schema(COMMITS).json(f"{root}/commits")
    # One row per calendar date, and one per bucket.
    days = entries.groupBy("day").agg(F.max_by(F.struct("n_rows", "ids"), "version").alias("rows"), F.max("version").alias("version")).collect()
    buckets = entries.select("version", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.max("version").alias("version")).collect()
    return max((r["version"] for r in days), default=0), {r["day"]: tuple(r["rows"]) for r in days}, {r["bucket"]: r["version"] for r in buckets}


def _stored(spark: SparkSession, root: str, versions: dict[int, int]) -> DataFrame | None:
    """The current rows of some buckets."""
    if not versions:
        return None
    paths = [f"{root}/current/version={version}/bucket={bucket}" for bucket, version in versions.items()]
    return spark.read.parquet(*paths)


def _fresh_surveys(batch: DataFrame, merged_ids: DataFrame | None) -> DataFrame:
    """Valid surveys of a batch that no earlier commit merged, one row each."""
    fresh = batch.dropDuplicates(["survey_id"])
    if merged_ids is not None:
        fresh = fresh.join(merged_ids.select("survey_id"), on="survey_id", how="left_anti")
    return fresh


def _merge(previous: DataFrame | None, fresh: DataFrame) -> DataFrame:
    """Merge new surveys into the current table: later survey wins, counts add up."""
    incoming = fresh.groupBy("site_id").agg(
        F.max_by(F.struct(*VALUES), surveys.survey_order()).alias("w"),
        F.count(F.lit(1)).alias("n_new"),
    )
    # Cleaning rock names takes Python, so only those that stay are cleaned.
    incoming = incoming.select("site_id", "w.*", "n_new").withColumn("lithology", normalize_name("lithology"))
    incoming = incoming.select("site_id", F.struct(*VALUES).alias("w"), "n_new")
    if previous is None:
        return incoming.select("site_id", *[F.col(f"w.{c}").alias(c) for c in VALUES], F.col("n_new").alias("n_surveys"))
    old = previous.select("site_id", F.struct(*VALUES).alias("o"), "n_surveys")
    j = old.join(incoming, on="site_id", how="full_outer")
    o_key = F.struct(F.col("o.surveyed_at"), F.col("o.loaded_at"), F.col("o.survey_id"))
    w_key = F.struct(F.col("w.surveyed_at"), F.col("w.loaded_at"), F.col("w.survey_id"))
    winner = F.when(F.col("o").isNull(), F.col("w")).when(F.col("w").isNull(), F.col("o")).when(w_key > o_key, F.col("w")).otherwise(F.col("o"))
    out = j.select(
        "site_id",
        winner.alias("v"),
        (F.coalesce("n_surveys", F.lit(0)) + F.coalesce("n_new", F.lit(0))).cast("bigint").alias("n_surveys"),
    )
    return out.select("site_id", *[F.col(f"v.{c}").alias(c) for c in VALUES], "n_surveys")


def merge_batches(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    dates_per_commit: int = 8192,
    stop_after_commits: int | None = None,
) -> DataFrame:
    """Apply every pending delivery date of ``raw`` to the table stored under ``root``."""
    version, merged, versions = _commits(spark, root)
    day = utc_date("loaded_at")
    ids = F.sum(F.pmod(F.xxhash64("survey_id"), F.lit(1 << 31)))
    days = raw.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("n"), F.coalesce(ids, F.lit(0)).alias("ids"))
    delivered = {r["day"]: (r["n"], r["ids"]) for r in days.where("day is not null").collect()}
    pending = sorted(d for d, rows in delivered.items() if merged.get(d) != rows)
    commits = 0
    for start in range(0, len(pending), dates_per_commit):
        if stop_after_commits is not None and commits >= stop_after_commits:
            break
        chunk = pending[start : start + dates_per_commit]
        lo, hi = chunk[0], chunk[-1]
        # The loaded_at range (a day wider than the dates, for any session time
        # zone) reaches the Parquet reader as a pushed filter; the date test is exact.
        start_ts = dt.datetime.combine(lo, dt.time()) - dt.timedelta(days=1)
        end_ts = dt.datetime.combine(hi, dt.time()) + dt.timedelta(days=2)
        rows = raw.where(
            (F.col("loaded_at") >= F.lit(start_ts)) & (F.col("loaded_at") < F.lit(end_ts)) & day.isin(chunk)
        )
        checked = materialize(surveys.with_status(surveys.normalize_surveys(surveys.distinct_surveys(rows), names=False)))
        new_version = version + 1
        invalid = checked.where(F.col("status") != "valid").withColumns({"lithology": normalize_name("lithology"), "delivered_on": day})
        # A day's few invalid rows lie together; a folder per day would hold little more than its name.
        invalid = invalid.repartition("delivered_on").sortWithinPartitions("delivered_on")
        invalid.write.mode("overwrite").parquet(f"{root}/quarantine/version={new_version}")
        valid = checked.where(F.col("status") == "valid").drop("status", "remarks")
        touched = sorted(r[0] for r in valid.select(_bucket()).distinct().collect())
        merged_ids = None
        if version:
            # Only ids of committed versions count; an unfinished run's folder is ignored.
            merged_ids = spark.read.schema("survey_id long, version int, bucket int").parquet(f"{root}/merged_ids")
            merged_ids = merged_ids.where((F.col("version") <= version) & F.col("bucket").isin(touched))
        fresh = materialize(_fresh_surveys(valid, merged_ids))
        ids_of = fresh.select("survey_id", _bucket().alias("bucket"))
        ids_of.write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/merged_ids/version={new_version}")
        rewritten = sorted(r[0] for r in ids_of.select("bucket").distinct().collect())
        current = _merge(_stored(spark, root, {b: v for b, v in versions.items() if b in rewritten}), fresh)
        current.withColumn("bucket", _bucket()).write.mode("overwrite").partitionBy("bucket").parquet(f"{root}/current/version={new_version}")
        # The first date's entry names the buckets.
        entries = [(new_version, d, *delivered[d], rewritten if d == lo else []) for d in chunk]
        spark.createDataFrame(entries, COMMITS).coalesce(1).write.mode("overwrite").json(f"{root}/commits/commit={new_version}")
        versions |= dict.fromkeys(rewritten, new_version)
        version = new_version
        commits += 1
    if not versions:
        return spark.createDataFrame([], surveys_current_schema(raw))
    return _stored(spark, root, versions).select("site_id", *VALUES, "n_surveys")


def surveys_current_schema(raw: DataFrame) -> str:
    types = dict(raw.dtypes)
    return ", ".join(f"{c} {types[c]}" for c in CURRENT_COLUMNS) + ", n_surveys bigint"


def merge_survey_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored current-site table after merging every pending daily delivery batch."""
    root = table_path(spark, data_dir, "merged_sites")
    return merge_batches(spark, tables.site_surveys(spark, data_dir), root)
