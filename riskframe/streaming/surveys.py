"""Survey streams: scoring, current-site risk and monthly district figures.

Each job reads survey deliveries as a file stream with the declared schema,
cleans and validates them exactly like the batch jobs, and writes to a sink
under the storage root with its own checkpoint, so a stopped stream resumes
where it left off without losing or repeating a survey.

* Scored surveys and quarantined surveys go to append-only Parquet sinks,
  whose commit log makes the output exactly-once.  Repeated deliveries are
  dropped by streaming de-duplication on ``survey_id``.  The dedup state
  holds one key per survey; pass ``dedup_horizon`` to bound it with a
  watermark on the delivery time.  State is kept in RocksDB, on disk.
* The current-site table is a streaming aggregation keyed by site whose
  value is the latest survey by (surveyed_at, loaded_at, survey_id); a late
  older survey can never win.  Changed rows of each micro-batch are merged into
  the stored table, which has one row per site; a replayed batch changes nothing.
* Monthly district figures are a small aggregate (districts x months)
  rewritten whole by every micro-batch, so late surveys update their month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scorecard import EXTENDED
from riskframe.functions.time import utc_month_start
from riskframe.sources import surveys
from riskframe.sources.schemas import SITE_SURVEYS
from riskframe.storage import table_path


def survey_stream(
    spark: SparkSession, source: str, pattern: str = "*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Survey deliveries landing in folder ``source`` as a stream.

    What matches ``pattern`` may be files or folders of files, as Spark writes tables.
    """
    reader = spark.readStream.schema(SITE_SURVEYS)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{source.rstrip('/')}/{pattern}")


# In a data set folder the survey deliveries are the site_surveys table.
SURVEY_FILES = "site_surveys*.parquet"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def _checked(stream: DataFrame) -> DataFrame:
    return surveys.with_status(surveys.normalize_surveys(stream))


def _dedup(df: DataFrame, horizon: str | None) -> DataFrame:
    if horizon:
        return df.withWatermark("loaded_at", horizon).dropDuplicatesWithinWatermark(["survey_id"])
    return df.dropDuplicates(["survey_id"])


def _run(writer, checkpoint: str) -> None:
    conf = SparkSession.active().conf
    before = conf.get(STATE_STORE, None)
    # Keys seen so far live on disk, as they grow with the stream.
    conf.set(STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)
    query.awaitTermination()


def score_surveys_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    quarantine: str,
    checkpoint: str,
    dedup_horizon: str | None = None,
    pattern: str = "*.parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each valid survey once, scored, to ``sink``; invalid ones to ``quarantine``."""
    checked = _checked(survey_stream(spark, source, pattern, files_per_trigger))
    valid = _dedup(checked.where(F.col("status") == "valid"), dedup_horizon)
    score = EXTENDED.score()
    scored = valid.select(
        "survey_id", "site_id", "district_id", "surveyed_at", "landslide",
        score.alias("score"), EXTENDED.probability(score).alias("probability"),
    )
    bad = _dedup(checked.where(F.col("status") != "valid"), dedup_horizon)
    _run(scored.writeStream.format("parquet").option("path", sink).outputMode("append"), f"{checkpoint}/scored")
    _run(bad.writeStream.format("parquet").option("path", quarantine).outputMode("append"), f"{checkpoint}/quarantine")
    return spark.read.parquet(sink)


def stream_score_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored valid surveys, appended exactly once from the survey stream."""
    root = table_path(spark, data_dir, "stream_scored")
    return score_surveys_stream(
        spark, data_dir, f"{root}/table", f"{root}/quarantine", f"{root}/_checkpoint", pattern=SURVEY_FILES
    )


def _upsert(sink: str, key: str):
    """Writer that merges a micro-batch of changed rows into the table stored below ``sink``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:  # the first batch has nothing to merge with
            previous = read_current(batch.sparkSession, sink, batch_id)
            batch = batch.unionByName(previous.join(batch.select(key), key, "left_anti"))
        # A replayed batch starts from the same version and overwrites its own.
        batch.write.mode("overwrite").parquet(f"{sink}/version={batch_id}")

    return write


def read_current(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame:
    """The stored table with one row per key, as of the last micro-batch (or the last one before a given one)."""
    versions = spark.read.parquet(sink)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    last = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == F.lit(last)).drop("version")


def current_risk_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, pattern: str = "*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Maintain the latest valid survey's risk per site; returns the current table."""
    checked = _checked(survey_stream(spark, source, pattern, files_per_trigger))
    valid = checked.where(F.col("status") == "valid")
    score = EXTENDED.score()
    rows = valid.select(
        "site_id", "survey_id", "surveyed_at", "loaded_at",
        score.alias("score"), EXTENDED.probability(score).alias("probability"),
    )
    latest = rows.groupBy("site_id").agg(
        F.max_by(F.struct("survey_id", "surveyed_at", "score", "probability"), surveys.survey_order()).alias("w")
    )
    changes = latest.select("site_id", "w.*")
    _run(changes.writeStream.outputMode("update").foreachBatch(_upsert(sink, "site_id")), checkpoint)
    return read_current(spark, sink)


def stream_current_site_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current extended-scorecard risk per site, kept up to date from the survey stream."""
    root = table_path(spark, data_dir, "stream_current_risk")
    return current_risk_stream(spark, data_dir, f"{root}/table", f"{root}/_checkpoint", pattern=SURVEY_FILES)


def monthly_risk_stream(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    dedup_horizon: str | None = None,
    pattern: str = "*.parquet",
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly figures per district over distinct valid surveys, late surveys included."""
    checked = _checked(survey_stream(spark, source, pattern, files_per_trigger))
    valid = _dedup(checked.where(F.col("status") == "valid"), dedup_horizon)
    prob = EXTENDED.probability(EXTENDED.score())
    monthly = valid.groupBy("district_id", utc_month_start("surveyed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.count("landslide").alias("labelled"),
        F.count_if(F.col("landslide") == 1).alias("landslides"),
        F.avg(prob).alias("mean_probability"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # The aggregate is small (districts x months) and complete each time.
        batch.write.mode("overwrite").parquet(sink)

    _run(monthly.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return spark.read.parquet(sink)


def stream_district_monthly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly landslide and risk figures per district from the survey stream."""
    root = table_path(spark, data_dir, "stream_monthly_risk")
    return monthly_risk_stream(spark, data_dir, f"{root}/table", f"{root}/_checkpoint", pattern=SURVEY_FILES)
