"""Reference SQL (DuckDB dialect) for the final results of the survey streams."""

from riskframe.plans.sites_sql import EXTENDED_SCORE_SQL, SURVEYS_CTE, probability_sql, with_surveys

STREAM_SCORE_SURVEYS_SQL = with_surveys(
    f"SELECT survey_id, site_id, district_id, surveyed_at, landslide, {EXTENDED_SCORE_SQL} AS score, "
    f"{probability_sql(EXTENDED_SCORE_SQL)} AS probability FROM valid"
)

STREAM_CURRENT_SITE_RISK_SQL = with_surveys("SELECT site_id, survey_id, surveyed_at, score, probability FROM risk")

STREAM_DISTRICT_MONTHLY_RISK_SQL = f"""WITH {SURVEYS_CTE}
SELECT district_id, timezone('UTC', date_trunc('month', surveyed_at AT TIME ZONE 'UTC')) AS month, count(*)::BIGINT AS surveys,
       count(landslide)::BIGINT AS labelled, count(*) FILTER (WHERE landslide = 1)::BIGINT AS landslides,
       avg({probability_sql(EXTENDED_SCORE_SQL)}) AS mean_probability
FROM valid GROUP BY 1, 2"""
