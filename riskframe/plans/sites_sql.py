"""Reference SQL (DuckDB dialect) for the site jobs, used to test them.

Each constant states what one job returns over views named after the input
tables (``site_surveys``, ``districts``, ``scenarios``).  The SQL is written
with plain windows and no bucketing, independently of the Spark plans.
"""

# Full-width ASCII forms (U+FF01..U+FF5E) fold to ASCII (U+0021..U+007E);
# no-break and ideographic spaces fold to a plain space, as NFKC does.
_FOLD_FROM = "".join(chr(c) for c in range(0xFF01, 0xFF5F)) + " 　"
_FOLD_TO = "".join(chr(c) for c in range(0x21, 0x7F)) + "  "
_SPACES = " \t\n\r\u000b\u000c"


def _quote(text: str) -> str:
    return text.replace("'", "''")


def _rock(col: str) -> str:
    t = f"trim(translate({col}, '{_quote(_FOLD_FROM)}', '{_quote(_FOLD_TO)}'), '{_SPACES}')"
    return (
        f"CASE WHEN {col} IS NULL OR lower({t}) IN ('', 'unknown') THEN NULL "
        f"ELSE upper(left({t}, 1)) || lower(substr({t}, 2)) END"
    )


def _nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def _dist(col: str) -> str:
    return f"CASE WHEN isnan({col}) OR {col} = -9999 THEN NULL ELSE {col} END"


ROCK_NAME_SQL = _rock

EXTENDED_SCORE_SQL = """(((((((
      (slope - 20.0::DOUBLE) * 0.5::DOUBLE
    + (rainfall - 80.0::DOUBLE) * 0.2::DOUBLE)
    + CASE WHEN lithology = 'Mudstone' THEN 20.0::DOUBLE WHEN lithology = 'Granite' THEN -10.0::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN fault_distance < 500 THEN 15.0::DOUBLE ELSE 0.0::DOUBLE END)
    + (twi - 8.0::DOUBLE) * 1.0::DOUBLE)
    + CASE WHEN river_distance < 300 THEN 10.0::DOUBLE WHEN river_distance < 800 THEN 5.0::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN road_distance < 200 THEN 8.0::DOUBLE WHEN road_distance < 500 THEN 4.0::DOUBLE ELSE 0.0::DOUBLE END)
    + (curvature - 0.0::DOUBLE) * -5.0::DOUBLE)"""

BASIC_SCORE_SQL = """(((
      (slope - 20.0::DOUBLE) * 0.5::DOUBLE
    + (rainfall - 80.0::DOUBLE) * 0.2::DOUBLE)
    + CASE WHEN lithology = 'Mudstone' THEN 20.0::DOUBLE WHEN lithology = 'Granite' THEN -10.0::DOUBLE ELSE 0.0::DOUBLE END)
    + CASE WHEN fault_distance < 500 THEN 15.0::DOUBLE ELSE 0.0::DOUBLE END)"""


def probability_sql(score: str) -> str:
    return f"(1.0::DOUBLE / (1.0::DOUBLE + exp(-0.1::DOUBLE * ({score}))))"


SURVEYS_CTE = f"""
norm AS (
  SELECT survey_id, site_id, district_id, surveyed_at, loaded_at, source,
         {_nan('slope')} AS slope, {_nan('rainfall')} AS rainfall, {_rock('lithology')} AS lithology,
         {_dist('fault_distance')} AS fault_distance, {_nan('twi')} AS twi,
         {_dist('river_distance')} AS river_distance, {_dist('road_distance')} AS road_distance,
         {_nan('curvature')} AS curvature, landslide, remarks
  FROM site_surveys
),
dist AS (
  SELECT * FROM norm QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY loaded_at) = 1
),
checked AS (
  SELECT *, CASE
      WHEN site_id IS NULL THEN 'no_site'
      WHEN landslide IS NOT NULL AND landslide NOT IN (0, 1) THEN 'bad_label'
      WHEN slope IS NOT NULL AND (slope < 0 OR slope > 90) THEN 'bad_slope'
      WHEN fault_distance < 0 OR river_distance < 0 OR road_distance < 0 THEN 'bad_distance'
      ELSE 'valid' END AS status
  FROM dist
),
valid AS (SELECT * EXCLUDE (status) FROM checked WHERE status = 'valid'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY surveyed_at DESC, loaded_at DESC, survey_id DESC) AS rn,
         count(*) OVER (PARTITION BY site_id) AS n_surveys
  FROM valid
),
cur AS (
  SELECT site_id, survey_id, district_id, surveyed_at, loaded_at, source, slope, rainfall, lithology,
         fault_distance, twi, river_distance, road_distance, curvature, landslide, n_surveys
  FROM ranked WHERE rn = 1
),
risk AS (
  SELECT *, {EXTENDED_SCORE_SQL} AS score, {probability_sql(EXTENDED_SCORE_SQL)} AS probability FROM cur
)"""


def with_surveys(select: str) -> str:
    return f"WITH {SURVEYS_CTE}\n{select}"


LOAD_SITE_SURVEYS_SQL = with_surveys("SELECT * FROM dist")

VALIDATE_SITE_SURVEYS_SQL = with_surveys("SELECT survey_id, site_id, district_id, source, status FROM checked")

CURRENT_SITE_FACTORS_SQL = with_surveys("SELECT * FROM cur")

SURVEY_QUARANTINE_SUMMARY_SQL = with_surveys(
    """SELECT source, status, count(*)::BIGINT AS surveys,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM checked GROUP BY source, status"""
)

LATE_SURVEY_COUNTS_SQL = with_surveys(
    """SELECT district_id, year(surveyed_at AT TIME ZONE 'UTC')::INTEGER AS survey_year, count(*)::BIGINT AS surveys,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(surveyed_at) > 2592000000000)::BIGINT AS late,
       max((epoch_us(loaded_at) - epoch_us(surveyed_at)) / 1e6) / 86400.0 AS max_delay_days
FROM dist GROUP BY 1, 2"""
)

CLASS_COUNTS_SQL = with_surveys("SELECT landslide, count(*)::BIGINT AS sites FROM cur GROUP BY landslide")

MINORITY_CLASS_SIZE_SQL = with_surveys(
    """SELECT positives, negatives, least(positives, negatives) AS n_min,
       CASE WHEN positives < negatives THEN 1 ELSE 0 END AS minority
FROM (SELECT count(*) FILTER (WHERE landslide = 1)::BIGINT AS positives,
             count(*) FILTER (WHERE landslide = 0)::BIGINT AS negatives FROM cur)"""
)

PREVIEW_SITES_SQL = with_surveys("SELECT * FROM cur ORDER BY site_id LIMIT 5")

LANDSLIDE_SITES_SQL = with_surveys("SELECT * FROM cur WHERE landslide = 1")

SITE_RISK_EXTENDED_SQL = with_surveys("SELECT site_id, district_id, landslide, score, probability FROM risk")

SITE_RISK_BASIC_SQL = with_surveys(
    f"SELECT site_id, district_id, landslide, {BASIC_SCORE_SQL} AS score, "
    f"{probability_sql(BASIC_SCORE_SQL)} AS probability FROM cur"
)

SITE_SCORE_TERMS_SQL = with_surveys(
    """SELECT site_id, term, points FROM (
  SELECT site_id, 'slope' AS term, (slope - 20.0::DOUBLE) * 0.5::DOUBLE AS points FROM cur
  UNION ALL SELECT site_id, 'rainfall', (rainfall - 80.0::DOUBLE) * 0.2::DOUBLE FROM cur
  UNION ALL SELECT site_id, 'lithology', CASE WHEN lithology = 'Mudstone' THEN 20.0 WHEN lithology = 'Granite' THEN -10.0 ELSE 0.0 END::DOUBLE FROM cur
  UNION ALL SELECT site_id, 'fault_distance', CASE WHEN fault_distance < 500 THEN 15.0 ELSE 0.0 END::DOUBLE FROM cur
  UNION ALL SELECT site_id, 'twi', (twi - 8.0::DOUBLE) * 1.0::DOUBLE FROM cur
  UNION ALL SELECT site_id, 'river_distance', CASE WHEN river_distance < 300 THEN 10.0 WHEN river_distance < 800 THEN 5.0 ELSE 0.0 END::DOUBLE FROM cur
  UNION ALL SELECT site_id, 'road_distance', CASE WHEN road_distance < 200 THEN 8.0 WHEN road_distance < 500 THEN 4.0 ELSE 0.0 END::DOUBLE FROM cur
  UNION ALL SELECT site_id, 'curvature', (curvature - 0.0::DOUBLE) * -5.0::DOUBLE FROM cur)"""
)

THRESHOLD_PREDICTIONS_SQL = with_surveys(
    "SELECT site_id, landslide, probability, (probability > 0.5)::INTEGER AS predicted FROM risk"
)

_SCENARIO_SCORE = (
    EXTENDED_SCORE_SQL.replace("lithology", "s_lithology")
    .replace("rainfall", "s_rainfall")
    .replace("twi", "s_twi")
    .replace("curvature", "s_curvature")
)

SCENARIO_ROWS_CTE = f""",
scn AS (SELECT scenario_id, {_rock('lithology')} AS lithology, rainfall, twi, curvature FROM scenarios),
srow AS (
  SELECT r.*, s.scenario_id,
         coalesce(s.lithology, r.lithology) AS s_lithology, coalesce(s.rainfall, r.rainfall) AS s_rainfall,
         coalesce(s.twi, r.twi) AS s_twi, coalesce(s.curvature, r.curvature) AS s_curvature
  FROM risk r CROSS JOIN scn s
),
sscore AS (
  SELECT *, {_SCENARIO_SCORE} AS s_score FROM srow
),
sprob AS (
  SELECT site_id, district_id, scenario_id, s_score AS score, {probability_sql('s_score')} AS s_probability,
         probability AS base_probability FROM sscore
)"""

SCENARIO_SITE_SCORES_SQL = f"WITH {SURVEYS_CTE}{SCENARIO_ROWS_CTE}\n" + (
    "SELECT site_id, scenario_id, score, s_probability AS probability, base_probability, "
    "s_probability - base_probability AS delta FROM sprob"
)

SCENARIO_EFFECT_BY_DISTRICT_SQL = f"WITH {SURVEYS_CTE}{SCENARIO_ROWS_CTE}\n" + """SELECT district_id, scenario_id,
       count(*) FILTER (WHERE s_probability IS NOT NULL AND base_probability IS NOT NULL)::BIGINT AS sites,
       avg(s_probability) FILTER (WHERE s_probability IS NOT NULL AND base_probability IS NOT NULL) AS mean_probability,
       avg(s_probability - base_probability) FILTER (WHERE s_probability IS NOT NULL AND base_probability IS NOT NULL) AS mean_delta,
       count(*) FILTER (WHERE s_probability IS NOT NULL AND base_probability IS NOT NULL AND s_probability > 0.5)::BIGINT AS high_sites
FROM sprob GROUP BY district_id, scenario_id"""

DISTRICT_RISK_SUMMARY_SQL = with_surveys(
    """SELECT d.district_id, d.district_name, d.province,
       coalesce(s.sites, 0)::BIGINT AS sites, coalesce(s.landslides, 0)::BIGINT AS landslides,
       coalesce(s.scored, 0)::BIGINT AS scored, coalesce(s.high_risk, 0)::BIGINT AS high_risk,
       s.mean_probability, coalesce(s.sites, 0) / d.area_km2 AS sites_per_km2
FROM districts d LEFT JOIN (
  SELECT district_id, count(*) AS sites, count(*) FILTER (WHERE landslide = 1) AS landslides,
         count(probability) AS scored, count(*) FILTER (WHERE probability > 0.5) AS high_risk,
         avg(probability) AS mean_probability
  FROM risk GROUP BY district_id) s USING (district_id)"""
)

SITE_RISK_CHANGE_SQL = with_surveys(
    f"""SELECT site_id, district_id, first_survey_id, latest_survey_id, first_probability, latest_probability,
       latest_probability - first_probability AS change, n_surveys
FROM (
  SELECT site_id,
         arg_max(district_id, (surveyed_at, loaded_at, survey_id)) AS district_id,
         arg_min(survey_id, (surveyed_at, loaded_at, survey_id)) AS first_survey_id,
         arg_max(survey_id, (surveyed_at, loaded_at, survey_id)) AS latest_survey_id,
         arg_min_null(p, (surveyed_at, loaded_at, survey_id)) AS first_probability,
         arg_max_null(p, (surveyed_at, loaded_at, survey_id)) AS latest_probability,
         count(*)::BIGINT AS n_surveys
  FROM (SELECT *, {probability_sql(EXTENDED_SCORE_SQL)} AS p FROM valid)
  GROUP BY site_id)
WHERE n_surveys >= 2"""
)

DERIVE_RELIEF_SQL = with_surveys("SELECT site_id, slope, 0.0::DOUBLE + 2.0::DOUBLE * slope AS relief FROM cur")

ONE_HOT_LITHOLOGY_SQL = with_surveys(
    """SELECT site_id, slope, rainfall, fault_distance, twi, river_distance, road_distance, curvature,
       coalesce((lithology = 'Basalt')::INTEGER, 0) AS lithology_basalt,
       coalesce((lithology = 'Granite')::INTEGER, 0) AS lithology_granite,
       coalesce((lithology = 'Limestone')::INTEGER, 0) AS lithology_limestone,
       coalesce((lithology = 'Mudstone')::INTEGER, 0) AS lithology_mudstone,
       coalesce((lithology = 'Sandstone')::INTEGER, 0) AS lithology_sandstone,
       coalesce((lithology = 'Shale')::INTEGER, 0) AS lithology_shale,
       landslide
FROM cur"""
)

# Draw used by every seeded choice: 60 bits of md5('<seed>:<purpose>:<key>').
def draw_sql(seed: int, purpose: str, key: str = "site_id") -> str:
    return f"('0x' || substr(md5('{seed}:{purpose}:' || CAST({key} AS VARCHAR)), 1, 15))::BIGINT"


BALANCE_CTE = f""",
lab AS (SELECT *, {draw_sql(42, 'balance')} AS d FROM cur WHERE landslide IN (0, 1)),
lab_n AS (SELECT count(*) FILTER (WHERE landslide = 1) AS p, count(*) FILTER (WHERE landslide = 0) AS n FROM lab),
bal AS (
  SELECT * EXCLUDE (d, rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY landslide ORDER BY d, site_id) - 1 AS rk FROM lab)
  WHERE rk < (SELECT least(p, n) FROM lab_n)
)"""

BALANCE_SITE_CLASSES_SQL = f"WITH {SURVEYS_CTE}{BALANCE_CTE}\nSELECT * FROM bal"

SHUFFLE_BALANCED_ROWS_SQL = f"WITH {SURVEYS_CTE}{BALANCE_CTE}\n" + (
    f"SELECT *, (row_number() OVER (ORDER BY {draw_sql(42, 'shuffle')}, site_id) - 1)::BIGINT AS position FROM bal"
)

SAMPLE_SITES_EXACT_SQL = with_surveys(
    f"SELECT * EXCLUDE (rk) FROM (SELECT *, row_number() OVER (ORDER BY {draw_sql(42, 'sample')}, site_id) AS rk FROM cur) WHERE rk <= 1000"
)

STRATIFIED_SITE_FOLDS_SQL = with_surveys(
    f"""SELECT site_id, landslide, ((row_number() OVER (ORDER BY landslide, {draw_sql(42, 'folds')}, site_id) - 1) % 5)::INTEGER AS fold
FROM cur WHERE landslide IN (0, 1)"""
)

SPLIT_QUOTA_CTE = """,
sp_counts AS (SELECT landslide, count(*) AS n_c FROM lab GROUP BY landslide),
sp_t AS (SELECT landslide, n_c, sum(n_c) OVER () AS n, ceil(0.3::DOUBLE * sum(n_c) OVER ())::BIGINT AS test FROM sp_counts),
sp_b AS (SELECT *, (test * n_c) // n AS base, (test * n_c) % n AS rem FROM sp_t),
sp_q AS (
  SELECT landslide, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, landslide) <= test - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM sp_b
)"""

STRATIFIED_TRAIN_TEST_SPLIT_SQL = f"WITH {SURVEYS_CTE},\nlab AS (SELECT * FROM cur WHERE landslide IN (0, 1)){SPLIT_QUOTA_CTE}\n" + (
    f"""SELECT site_id, landslide, CASE WHEN rk < quota THEN 'test' ELSE 'train' END AS split
FROM (SELECT site_id, landslide, row_number() OVER (PARTITION BY landslide ORDER BY {draw_sql(42, 'split')}, site_id) - 1 AS rk FROM lab)
JOIN sp_q USING (landslide)"""
)


def _correlation_sql(source: str) -> str:
    cols = ["slope", "rainfall", "fault_distance", "twi", "river_distance", "road_distance", "curvature", "relief"]
    parts = []
    for a in cols:
        for b in cols:
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n, "
                f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) < 2 "
                f"OR stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0 OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL "
                f"ELSE greatest(-1.0, least(1.0, corr({a}, {b}))) END AS correlation FROM {source}"
            )
    return "\nUNION ALL ".join(parts)


FACTOR_CORRELATION_MATRIX_SQL = with_surveys(
    "SELECT * FROM (" + _correlation_sql("(SELECT *, 2.0::DOUBLE * slope AS relief FROM cur)") + ")"
)

BALANCED_FACTOR_CORRELATIONS_SQL = f"WITH {SURVEYS_CTE}{BALANCE_CTE}\n" + (
    "SELECT * FROM (" + _correlation_sql("(SELECT *, 2.0::DOUBLE * slope AS relief FROM bal)") + ")"
)

MERGE_SURVEY_BATCHES_SQL = CURRENT_SITE_FACTORS_SQL

APPROX_DISTINCT_SITES_EXACT_SQL = with_surveys(
    "SELECT district_id, count(*)::BIGINT AS surveys, count(DISTINCT site_id)::BIGINT AS sites FROM valid GROUP BY district_id"
)

# The model table: balanced eligible sites, lithology indicators for the
# levels present in these tables, and the stratified 70/30 split.
_LEVELS = ("Basalt", "Granite", "Limestone", "Mudstone", "Sandstone", "Shale")

PREPARE_TRAINING_SET_SQL = f"""WITH {SURVEYS_CTE},
lab AS (
  SELECT *, {draw_sql(42, 'balance')} AS d FROM cur
  WHERE landslide IN (0, 1) AND slope IS NOT NULL AND rainfall IS NOT NULL AND fault_distance IS NOT NULL AND twi IS NOT NULL
    AND river_distance IS NOT NULL AND road_distance IS NOT NULL AND curvature IS NOT NULL),
lab_n AS (SELECT count(*) FILTER (WHERE landslide = 1) AS p, count(*) FILTER (WHERE landslide = 0) AS n FROM lab),
bal0 AS (
  SELECT * EXCLUDE (d, rk) FROM (SELECT *, row_number() OVER (PARTITION BY landslide ORDER BY d, site_id) - 1 AS rk FROM lab)
  WHERE rk < (SELECT least(p, n) FROM lab_n)),
sp_counts AS (SELECT landslide, count(*) AS n_c FROM bal0 GROUP BY landslide),
sp_t AS (SELECT landslide, n_c, sum(n_c) OVER () AS n, ceil(0.3::DOUBLE * sum(n_c) OVER ())::BIGINT AS test FROM sp_counts),
sp_b AS (SELECT *, (test * n_c) // n AS base, (test * n_c) % n AS rem FROM sp_t),
sp_q AS (
  SELECT landslide, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, landslide) <= test - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM sp_b)
SELECT site_id, landslide AS label, slope, rainfall, fault_distance, twi, river_distance, road_distance, curvature,
       {", ".join(f"coalesce((lithology = '{lv}')::INTEGER, 0) AS lithology_{lv.lower()}" for lv in _LEVELS)},
       CASE WHEN rk < quota THEN 'test' ELSE 'train' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY landslide ORDER BY {draw_sql(42, 'split')}, site_id) - 1 AS rk FROM bal0)
JOIN sp_q USING (landslide)"""

_NUMERIC = ("slope", "rainfall", "fault_distance", "twi", "river_distance", "road_distance", "curvature")


def _filled(f: str) -> str:
    return f"coalesce(c.{f}, h.{f}, d.{f}, a.{f}) AS {f}"


FILL_MISSING_FACTORS_SQL = f"""WITH {SURVEYS_CTE},
known AS (SELECT site_id, {", ".join(f"arg_max({f}, (surveyed_at, loaded_at, survey_id)) FILTER (WHERE {f} IS NOT NULL) AS {f}" for f in _NUMERIC)}
          FROM valid GROUP BY site_id),
by_district AS (SELECT district_id, {", ".join(f"median({f}) AS {f}" for f in _NUMERIC)} FROM cur GROUP BY district_id),
overall AS (SELECT {", ".join(f"median({f}) AS {f}" for f in _NUMERIC)} FROM cur)
SELECT c.site_id, c.district_id, {_filled("slope")}, {_filled("rainfall")}, c.lithology, {", ".join(map(_filled, _NUMERIC[2:]))}, c.landslide,
  ({" + ".join(f"(c.{f} IS NULL AND h.{f} IS NOT NULL)::INTEGER" for f in _NUMERIC)})::INTEGER AS from_history,
  ({" + ".join(f"(h.{f} IS NULL AND coalesce(d.{f}, a.{f}) IS NOT NULL)::INTEGER" for f in _NUMERIC)})::INTEGER AS from_median
FROM cur c JOIN known h USING (site_id) LEFT JOIN by_district d ON c.district_id = d.district_id CROSS JOIN overall a"""

SITE_HISTORY_SQL = with_surveys(
    """SELECT site_id, loaded_at AS known_from, lead(loaded_at) OVER (PARTITION BY site_id ORDER BY loaded_at) AS known_to, survey_id,
       district_id, surveyed_at, slope, rainfall, lithology, fault_distance, twi, river_distance, road_distance, curvature, landslide
FROM valid v WHERE NOT EXISTS (
  SELECT 1 FROM valid o WHERE o.site_id = v.site_id AND o.loaded_at <= v.loaded_at
  AND (o.surveyed_at, o.loaded_at, o.survey_id) > (v.surveyed_at, v.loaded_at, v.survey_id))"""
)
