"""Site-survey jobs: loading, validation, current sites, risk scores, scenarios.

The *current sites* are one row per site from its latest valid survey; most
jobs start from them.  They are recomputed lazily from the raw surveys, so
each job reads the input tables and its work grows with them; the
``current_site_factors`` job also stores them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.scorecard import BASIC, EXTENDED, Scorecard, predict_class
from riskframe.functions.text import normalize_name
from riskframe.functions.time import seconds_between, utc_year
from riskframe.operators import sampling
from riskframe.operators.correlation import correlation_matrix
from riskframe.operators.features import derive_affine, filter_class, one_hot, select_factors, with_scenarios
from riskframe.operators.medians import group_medians, small_side
from riskframe.sources import surveys, tables
from riskframe.sources.schemas import NUMERIC_FACTORS
from riskframe.storage import materialize, table_path, write_table

SEED = 42
QUANTILE_PROBS = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


# ---------------------------------------------------------------- pipeline


def normalized_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned surveys, read with the declared schema (copies still present)."""
    return surveys.normalize_surveys(tables.site_surveys(spark, data_dir))


def unique_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per survey; copies go first, so each survey is cleaned once."""
    return surveys.normalize_surveys(surveys.distinct_surveys(tables.site_surveys(spark, data_dir)))


def checked_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per survey with its validation status."""
    return surveys.with_status(unique_surveys(spark, data_dir))


def valid_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid surveys; repeated deliveries may still be present (see ``current_sites``)."""
    return surveys.valid_surveys(normalized_surveys(spark, data_dir))


def current_sites(spark: SparkSession, data_dir: str, columns=None) -> DataFrame:
    """Current sites; ``columns`` limits the carried columns (default: all).

    Rock names play no part in validation, so only those of the latest surveys are cleaned.
    """
    layers = surveys.normalize_surveys(tables.site_surveys(spark, data_dir), names=False)
    current = surveys.current_sites(surveys.valid_surveys(layers), columns)
    return current.withColumn("lithology", normalize_name("lithology")) if "lithology" in current.columns else current


FACTORS = ("slope", "rainfall", "lithology", "fault_distance", "twi", "river_distance", "road_distance", "curvature")
RISK_COLUMNS = ("district_id", "landslide") + FACTORS


def scored_sites(spark: SparkSession, data_dir: str, card: Scorecard = EXTENDED) -> DataFrame:
    cur = current_sites(spark, data_dir, RISK_COLUMNS)
    return cur.withColumn("score", card.score()).withColumn("probability", card.probability(F.col("score")))


# ------------------------------------------------------------ load and check


def load_site_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised survey table, one row per survey, stored (a rerun replaces it).

    Rows are written as they lie after dropping copies, without a second shuffle.
    """
    return write_table(unique_surveys(spark, data_dir), table_path(spark, data_dir, "surveys"))


def validate_site_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status per survey; valid rows go to the clean table, the rest whole to quarantine."""
    checked = surveys.with_status(load_site_surveys(spark, data_dir))
    clean = write_table(checked.where(F.col("status") == "valid").drop("status"), table_path(spark, data_dir, "surveys_clean"))
    quarantine = write_table(checked.where(F.col("status") != "valid"), table_path(spark, data_dir, "surveys_quarantine"))
    cols = ["survey_id", "site_id", "district_id", "source"]
    return clean.select(*cols, F.lit("valid").alias("status")).unionByName(quarantine.select(*cols, "status"))


def current_site_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current site table (latest valid survey per site), stored with one row per site_id."""
    return write_table(current_sites(spark, data_dir), table_path(spark, data_dir, "current_sites"))


def site_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known about each site at any past moment, stored, so that a study can be repeated on the data of its time."""
    layers = surveys.valid_surveys(surveys.normalize_surveys(tables.site_surveys(spark, data_dir), names=False))
    states = surveys.known_states(layers).withColumn("lithology", normalize_name("lithology"))
    columns = ("site_id", "known_from", "known_to", "survey_id", "district_id", "surveyed_at") + FACTORS + ("landslide",)
    return write_table(states.select(*columns), table_path(spark, data_dir, "site_history"))


def survey_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveys per (source, status) and their share of the source's surveys."""
    counts = checked_surveys(spark, data_dir).groupBy("source", "status").agg(F.count(F.lit(1)).alias("surveys"))
    per_source = Window.partitionBy("source")
    return counts.withColumn("share", F.col("surveys") / F.sum("surveys").over(per_source))


def late_survey_counts(spark: SparkSession, data_dir: str, late_after_days: float = 30.0) -> DataFrame:
    """Surveys, late surveys and the longest delay per (district, survey year)."""
    d = unique_surveys(spark, data_dir).select(
        "district_id",
        utc_year("surveyed_at").alias("survey_year"),
        seconds_between("surveyed_at", "loaded_at").alias("delay_s"),
    )
    return d.groupBy("district_id", "survey_year").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.count_if(F.col("delay_s") > F.lit(late_after_days * 86400.0)).alias("late"),
        (F.max("delay_s") / F.lit(86400.0)).alias("max_delay_days"),
    )


# ------------------------------------------------------------ current sites


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sites per landslide value, NULL as its own row."""
    return sampling.class_counts(current_sites(spark, data_dir, ["landslide"]), "landslide", "sites")


def minority_class_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes of labelled current sites and the smaller one."""
    return sampling.minority_size(current_sites(spark, data_dir, ["landslide"]), "landslide")


def preview_sites(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` current sites with the smallest site_id (a top-k, not a full sort)."""
    return current_sites(spark, data_dir).orderBy("site_id").limit(n)


def landslide_sites(spark: SparkSession, data_dir: str, value: int = 1) -> DataFrame:
    """Current sites whose landslide equals ``value``; NULL never matches."""
    return filter_class(current_sites(spark, data_dir), "landslide", value)


def _risk(spark, data_dir, card: Scorecard) -> DataFrame:
    return scored_sites(spark, data_dir, card).select("site_id", "district_id", "landslide", "score", "probability")


def site_risk_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-factor scorecard score and probability of every current site."""
    return _risk(spark, data_dir, EXTENDED)


def site_risk_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-factor scorecard score and probability of every current site."""
    return _risk(spark, data_dir, BASIC)


def site_score_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current site's eight scorecard term contributions, one row per term."""
    terms = F.array(*[F.struct(F.lit(name).alias("term"), pts.alias("points")) for name, pts in EXTENDED.term_points()])
    return current_sites(spark, data_dir, FACTORS).select("site_id", F.inline(terms))


def threshold_predictions(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Predicted class 1 when the extended probability is strictly above ``threshold``."""
    r = site_risk_extended(spark, data_dir)
    return r.select("site_id", "landslide", "probability", predict_class("probability", threshold).alias("predicted"))


def _scenario_rows(df: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    base = df.withColumn("base_probability", EXTENDED.probability(EXTENDED.score()))
    s = with_scenarios(base, tables.scenarios(spark, data_dir))
    sources = {f: f"scn_{f}" for f in ("lithology", "rainfall", "twi", "curvature")}
    s = s.withColumn("score", EXTENDED.score(sources)).withColumn("probability", EXTENDED.probability(F.col("score")))
    return s.withColumn("delta", F.col("probability") - F.col("base_probability"))


def scenario_site_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and probability of every current site under every what-if scenario."""
    s = _scenario_rows(current_sites(spark, data_dir, RISK_COLUMNS), spark, data_dir)
    return s.select("site_id", "scenario_id", "score", "probability", "base_probability", "delta")


def scenario_effect_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scenario probability and effect per (district, scenario) over current sites."""
    s = _scenario_rows(current_sites(spark, data_dir, RISK_COLUMNS), spark, data_dir)
    both = F.col("probability").isNotNull() & F.col("base_probability").isNotNull()
    return s.groupBy("district_id", "scenario_id").agg(
        F.count_if(both).alias("sites"),
        F.avg(F.when(both, F.col("probability"))).alias("mean_probability"),
        F.avg(F.when(both, F.col("delta"))).alias("mean_delta"),
        F.count_if(both & (F.col("probability") > 0.5)).alias("high_sites"),
    )


def district_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-district counts, mean probability, high-risk sites and site density."""
    r = scored_sites(spark, data_dir, EXTENDED)
    stats = r.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("sites"),
        F.count_if(F.col("landslide") == 1).alias("landslides"),
        F.count(F.col("probability")).alias("scored"),
        F.count_if(F.col("probability") > 0.5).alias("high_risk"),
        F.avg("probability").alias("mean_probability"),
    )
    d = tables.districts(spark, data_dir)
    j = d.join(stats, on="district_id", how="left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "district_id",
        "district_name",
        "province",
        F.coalesce("sites", zero).alias("sites"),
        F.coalesce("landslides", zero).alias("landslides"),
        F.coalesce("scored", zero).alias("scored"),
        F.coalesce("high_risk", zero).alias("high_risk"),
        "mean_probability",
        (F.coalesce("sites", zero) / F.col("area_km2")).alias("sites_per_km2"),
    )


def site_risk_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """First versus latest extended probability of every re-surveyed site."""
    v = valid_surveys(spark, data_dir).withColumn("probability", EXTENDED.probability(EXTENDED.score()))
    entry = F.struct("surveyed_at", "loaded_at", "survey_id", "district_id", "probability")
    agg = v.groupBy("site_id").agg(
        F.min(entry).alias("first"),
        F.max(entry).alias("latest"),
        F.count_distinct("survey_id").alias("n_surveys"),
    )
    return agg.where(F.col("n_surveys") >= 2).select(
        "site_id",
        F.col("latest.district_id").alias("district_id"),
        F.col("first.survey_id").alias("first_survey_id"),
        F.col("latest.survey_id").alias("latest_survey_id"),
        F.col("first.probability").alias("first_probability"),
        F.col("latest.probability").alias("latest_probability"),
        (F.col("latest.probability") - F.col("first.probability")).alias("change"),
        "n_surveys",
    )


def fill_missing_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sites with missing numeric factors filled, so that sites with incomplete surveys can be scored too.

    A missing factor takes its latest known value from the site's older valid
    surveys, else the median of the current sites of its district, else that
    of all current sites.  Medians are over surveyed values only.
    ``from_history`` and ``from_median`` count the site's factors filled each way.
    """
    layers = surveys.valid_surveys(surveys.normalize_surveys(tables.site_surveys(spark, data_dir), names=False))
    cur = materialize(surveys.latest_known_factors(layers, ("district_id", "landslide") + FACTORS))
    values = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in NUMERIC_FACTORS])
    everywhere = F.array(F.struct(F.lit(True).alias("own"), "district_id"), F.struct(F.lit(False).alias("own"), F.lit(None).cast("bigint").alias("district_id")))
    long = cur.select("district_id", F.inline(values)).select("factor", "value", F.inline(everywhere))
    medians = materialize(group_medians(long, "value", ["factor", "own", "district_id"]))
    overall = {r["factor"]: r["median"] for r in medians.where(~F.col("own")).collect()}
    by_district = medians.where("own").groupBy("district_id").agg(
        *[F.max(F.when(F.col("factor") == f, F.col("median"))).alias(f"district_{f}") for f in NUMERIC_FACTORS]
    )
    j = cur.join(small_side(by_district), "district_id", "left")
    filled = {
        f: F.coalesce(f, f"known_{f}", f"district_{f}", F.lit(overall.get(f)).cast("double")).alias(f) for f in NUMERIC_FACTORS
    }
    older = sum((F.col(f).isNull() & F.col(f"known_{f}").isNotNull()).cast("int") for f in NUMERIC_FACTORS)
    median = sum((F.col(f"known_{f}").isNull() & filled[f].isNotNull()).cast("int") for f in NUMERIC_FACTORS)
    return j.select(
        "site_id",
        "district_id",
        *[normalize_name("lithology").alias("lithology") if f == "lithology" else filled[f] for f in FACTORS],
        "landslide",
        older.alias("from_history"),
        median.alias("from_median"),
    )


# ------------------------------------------------------ sampling and splits


def sample_sites_exact(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Exactly ``min(n, sites)`` current sites, drawn without replacement."""
    return sampling.sample_exact(materialize(current_sites(spark, data_dir)), "site_id", n, seed)


def balanced_sites(spark: SparkSession, data_dir: str, seed: int = SEED, columns=None) -> DataFrame:
    cur = materialize(surveys.labelled(current_sites(spark, data_dir, columns)))
    return sampling.balance_classes(cur, "site_id", "landslide", seed)


def balance_site_classes(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """``n_min`` current sites of each landslide class: minority whole, majority sampled."""
    return balanced_sites(spark, data_dir, seed)


def shuffle_balanced_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The balanced sites with a seeded gap-free random ``position``."""
    return sampling.shuffle_rows(materialize(balanced_sites(spark, data_dir, seed)), "site_id", seed)


def one_hot_lithology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sites with lithology replaced by one 0/1 column per rock type."""
    cur = materialize(current_sites(spark, data_dir, NUMERIC_FACTORS + ("lithology", "landslide")))
    cur = cur.select("site_id", *NUMERIC_FACTORS, "lithology", "landslide")
    enc = one_hot(cur, "lithology")
    levels = [c for c in enc.columns if c.startswith("lithology_")]
    return enc.select("site_id", *NUMERIC_FACTORS, *levels, "landslide")


def derive_relief(spark: SparkSession, data_dir: str, scale: float = 2.0, offset: float = 0.0) -> DataFrame:
    """Relief ``offset + scale * slope`` per current site (no noise)."""
    cur = current_sites(spark, data_dir, ["slope"]).select("site_id", "slope")
    return derive_affine(cur, "relief", "slope", scale, offset)


def stratified_train_test_split(spark: SparkSession, data_dir: str, test_size: float = 0.3, seed: int = SEED) -> DataFrame:
    """Train/test flag per labelled current site, exact stratified sizes."""
    rows = materialize(surveys.labelled(current_sites(spark, data_dir, ["landslide"])).select("site_id", "landslide"))
    return sampling.stratified_split(rows, "site_id", "landslide", test_size, seed)


def stratified_site_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Cross-validation fold per labelled current site, classes spread evenly."""
    rows = materialize(surveys.labelled(current_sites(spark, data_dir, ["landslide"])).select("site_id", "landslide"))
    return sampling.stratified_folds(rows, "site_id", "landslide", k, seed)


# ------------------------------------------------------------- diagnostics

CORRELATION_COLUMNS = NUMERIC_FACTORS + ("relief",)


def _with_relief(df: DataFrame) -> DataFrame:
    return derive_affine(select_factors(df, NUMERIC_FACTORS), "relief", "slope", 2.0, 0.0)


def factor_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of the current sites' factors and relief."""
    rows = materialize(_with_relief(current_sites(spark, data_dir, NUMERIC_FACTORS)))
    return correlation_matrix(rows, CORRELATION_COLUMNS)


def balanced_factor_correlations(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The same correlation check over the balanced sites."""
    bal = balanced_sites(spark, data_dir, seed, NUMERIC_FACTORS + ("landslide",))
    return correlation_matrix(materialize(_with_relief(bal)), CORRELATION_COLUMNS)


def approx_factor_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each numeric factor from one sketch pass.

    ``percentile_approx`` keeps a mergeable sketch per factor with rank error
    at most ``n / accuracy``.
    """
    cur = current_sites(spark, data_dir, NUMERIC_FACTORS)
    probs = F.array(*[F.lit(p) for p in QUANTILE_PROBS])
    aggs = []
    for f in NUMERIC_FACTORS:
        aggs += [F.count(f).alias(f"n_{f}"), F.percentile_approx(f, probs, accuracy).alias(f"q_{f}")]
    sketch = cur.agg(*aggs)
    cells = []
    for f in NUMERIC_FACTORS:
        for i, p in enumerate(QUANTILE_PROBS):
            cells.append(
                F.struct(
                    F.lit(f).alias("factor"), F.lit(p).alias("p"), F.col(f"n_{f}").alias("n"), F.col(f"q_{f}")[i].alias("value")
                )
            )
    return sketch.select(F.inline(F.array(*cells)))


def approx_distinct_sites_by_district(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact valid survey count and HyperLogLog++ distinct-site estimate per district."""
    v = surveys.distinct_surveys(valid_surveys(spark, data_dir).select("survey_id", "site_id", "district_id"))
    agg = v.groupBy("district_id").agg(
        F.count(F.lit(1)).alias("surveys"),
        F.approx_count_distinct("site_id", rsd).alias("approx"),
    )
    # Distinct sites can never exceed surveys or fall below one.
    return agg.select(
        "district_id", "surveys", F.greatest(F.lit(1), F.least("approx", "surveys")).cast("bigint").alias("approx_sites")
    )
