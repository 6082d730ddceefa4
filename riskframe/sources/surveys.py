"""Cleaning, validation and upsert of site surveys.

Raw deliveries repeat some surveys as identical rows, carry NaN and the
-9999 no-data value, and spell rock names in many ways.  The functions here
turn them into one typed row per survey, attach a validation status, and
collapse valid surveys into one *current* row per site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.text import normalize_name
from riskframe.sources.schemas import DISTANCE_FACTORS, NO_DATA, NUMERIC_FACTORS, SITE_SURVEYS

SURVEY_COLUMNS = tuple(f.name for f in SITE_SURVEYS.fields)
DOUBLE_COLUMNS = tuple(f.name for f in SITE_SURVEYS.fields if f.dataType.typeName() == "double")

# Columns of the current-site table, in order.
CURRENT_COLUMNS = (
    "site_id",
    "survey_id",
    "district_id",
    "surveyed_at",
    "loaded_at",
    "source",
    "slope",
    "rainfall",
    "lithology",
    "fault_distance",
    "twi",
    "river_distance",
    "road_distance",
    "curvature",
    "landslide",
)

# Validation statuses, in the order the checks run.
STATUSES = ("no_site", "bad_label", "bad_slope", "bad_distance", "valid")


def clean_double(col: str, no_data: float | None = None) -> Column:
    """NaN, and optionally a no-data sentinel, become NULL."""
    c = F.nanvl(F.col(col), F.lit(None).cast("double"))
    if no_data is not None:
        c = F.when(c == F.lit(no_data), F.lit(None).cast("double")).otherwise(c)
    return c.alias(col)


def normalize_layers(df: DataFrame, names: bool = True) -> DataFrame:
    """Clean the factor layers of a survey or raster table in one projection; ``names`` includes rock names."""
    cols = []
    for name in df.columns:
        if name in DISTANCE_FACTORS:
            cols.append(clean_double(name, NO_DATA))
        elif name == "lithology" and names:
            cols.append(normalize_name("lithology").alias("lithology"))
        elif dict(df.dtypes)[name] == "double":
            cols.append(clean_double(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def normalize_surveys(raw: DataFrame, names: bool = True) -> DataFrame:
    """Typed, cleaned surveys; repeated deliveries are *not* removed here.

    Repeated deliveries are identical rows, so every later aggregation that
    keys on ``survey_id`` (max, count distinct) is unaffected by them, and
    removing them is left to the jobs that need one row per survey.  Rock names
    take Python, so jobs that keep few rows pass ``names=False`` and clean them last.
    """
    return normalize_layers(raw.select(*SURVEY_COLUMNS), names)


def distinct_surveys(df: DataFrame) -> DataFrame:
    """One row per ``survey_id``.

    Copies of a survey are identical rows, so keeping any one is exact.  The
    aggregate behind ``dropDuplicates`` drops copies map-side first,
    so even a survey delivered very many times ships few rows.
    """
    return df.dropDuplicates(["survey_id"])


def survey_status() -> Column:
    """First failed check of a normalised survey, or ``valid``."""
    bad_distance = None
    for name in DISTANCE_FACTORS:
        cond = F.col(name) < 0
        bad_distance = cond if bad_distance is None else (bad_distance | cond)
    return (
        F.when(F.col("site_id").isNull(), "no_site")
        .when(F.col("landslide").isNotNull() & ~F.col("landslide").isin(0, 1), "bad_label")
        .when(F.col("slope").isNotNull() & ((F.col("slope") < 0) | (F.col("slope") > 90)), "bad_slope")
        .when(bad_distance, "bad_distance")
        .otherwise("valid")
    )


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", survey_status())


def valid_surveys(normalized: DataFrame) -> DataFrame:
    """Normalised surveys that pass every check (copies still present)."""
    return with_status(normalized).where(F.col("status") == "valid").drop("status")


def survey_order() -> Column:
    """Recency of a survey: later ``surveyed_at``, then ``loaded_at``, then id."""
    return F.struct("surveyed_at", "loaded_at", "survey_id")


def current_sites(valid: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per site from its latest valid survey, plus ``n_surveys``.

    ``max_by`` over the recency struct is an aggregate with a map-side
    partial step, so a site with very many surveys ships one partial row per
    map task; the distinct survey count is planned by Spark as a two-level
    aggregate keyed on (site, survey), which spreads such a site over tasks.
    Neither arrival order nor repeated deliveries change the result.
    ``columns`` limits the carried values to those a job needs, so less data
    is shuffled.
    """
    wanted = CURRENT_COLUMNS if columns is None else columns
    values = [c for c in CURRENT_COLUMNS if c != "site_id" and c in wanted]
    aggs = [F.max_by(F.struct(*values), survey_order()).alias("w")]
    count = columns is None or "n_surveys" in columns
    if count:
        aggs.append(F.count_distinct("survey_id").alias("n_surveys"))
    agg = valid.groupBy("site_id").agg(*aggs)
    return agg.select("site_id", *[F.col(f"w.{c}").alias(c) for c in values], *(["n_surveys"] if count else []))


def latest_known_factors(valid: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """One row per site: ``columns`` of its latest valid survey, and each numeric factor's latest value that isn't NULL.

    The latter are named ``known_<factor>`` and may come from different surveys.
    """
    known = [
        F.max_by(f, F.when(F.col(f).isNotNull(), survey_order())).alias(f"known_{f}")
        for f in NUMERIC_FACTORS
    ]
    agg = valid.groupBy("site_id").agg(F.max_by(F.struct(*columns), survey_order()).alias("w"), *known)
    return agg.select("site_id", "w.*", *[f"known_{f}" for f in NUMERIC_FACTORS])


def known_states(valid: DataFrame) -> DataFrame:
    """The surveys that were ever the latest known one of their site, with the period in which they were.

    At any moment the latest survey delivered so far counts.  ``known_from`` is
    the survey's delivery, ``known_to`` that of the survey that replaced it, NULL
    for the current one.
    """
    site = Window.partitionBy("site_id").orderBy("loaded_at")
    # The default frame of an ordered window includes surveys delivered at the same moment.
    latest = distinct_surveys(valid).withColumn("_latest", F.max(survey_order()).over(site))
    states = latest.where(F.col("_latest.survey_id") == F.col("survey_id")).drop("_latest")
    return states.withColumns({"known_from": F.col("loaded_at"), "known_to": F.lead("loaded_at").over(site)})


def labelled(df: DataFrame, label: str = "landslide") -> DataFrame:
    """Rows whose label is 0 or 1."""
    return df.where(F.col(label).isin(0, 1))
