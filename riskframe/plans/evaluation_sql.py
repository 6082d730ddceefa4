"""Reference SQL (DuckDB dialect) for the scorecard evaluation jobs, used to test them."""

from riskframe.plans.sites_sql import BASIC_SCORE_SQL, SURVEYS_CTE, probability_sql

EVAL_CTE = f"""{SURVEYS_CTE},
ev AS (
  SELECT site_id, district_id, landslide AS label, score, probability, (probability > 0.5)::INTEGER AS predicted
  FROM risk WHERE landslide IN (0, 1) AND probability IS NOT NULL
),
cm AS (
  SELECT count(*) FILTER (WHERE label = 0 AND predicted = 0)::BIGINT AS tn,
         count(*) FILTER (WHERE label = 0 AND predicted = 1)::BIGINT AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0)::BIGINT AS fn,
         count(*) FILTER (WHERE label = 1 AND predicted = 1)::BIGINT AS tp FROM ev
)"""


def _with(select: str, more_ctes: str = "") -> str:
    """The evaluation rows and their confusion counts, further CTEs, then ``select``."""
    extra = f",\n{more_ctes}" if more_ctes else ""
    return f"WITH {EVAL_CTE}{extra}\n{select}"


SCORECARD_CONFUSION_MATRIX_SQL = _with(
    """SELECT 0 AS label, 0 AS predicted, tn AS sites FROM cm UNION ALL SELECT 0, 1, fp FROM cm
UNION ALL SELECT 1, 0, fn FROM cm UNION ALL SELECT 1, 1, tp FROM cm"""
)

SCORECARD_ACCURACY_SQL = _with(
    "SELECT tn + fp + fn + tp AS n, tn + tp AS correct, CASE WHEN tn + fp + fn + tp > 0 THEN (tn + tp) / (tn + fp + fn + tp) END AS accuracy FROM cm"
)

SCORECARD_KAPPA_SQL = _with(
    """SELECT n, po, pe, CASE WHEN pe <> 1 THEN (po - pe) / (1 - pe) END AS kappa FROM (
  SELECT tn + fp + fn + tp AS n, (tn + tp)::DOUBLE / (tn + fp + fn + tp) AS po,
         ((tn + fp)::DOUBLE * (tn + fn) + (fn + tp)::DOUBLE * (fp + tp)) / ((tn + fp + fn + tp)::DOUBLE * (tn + fp + fn + tp)) AS pe
  FROM cm)"""
)

SCORECARD_CLASSIFICATION_REPORT_SQL = _with(
    more_ctes="""per AS (
  SELECT '0' AS class, CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS precision,
         CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS recall,
         CASE WHEN 2 * tn + fn + fp = 0 THEN 0 ELSE 2 * tn / (2 * tn + fn + fp) END AS f1, tn + fp AS support FROM cm
  UNION ALL
  SELECT '1', CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END, CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END,
         CASE WHEN 2 * tp + fp + fn = 0 THEN 0 ELSE 2 * tp / (2 * tp + fp + fn) END, fn + tp FROM cm
)""",
    select="""SELECT class, precision::DOUBLE AS precision, recall::DOUBLE AS recall, f1::DOUBLE AS f1, support::BIGINT AS support FROM per
UNION ALL SELECT 'accuracy', NULL, NULL, (SELECT (tn + tp) / (tn + fp + fn + tp) FROM cm), (SELECT tn + fp + fn + tp FROM cm)
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM per
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM per"""
)

_AUC_BODY = """
  SELECT count(*) FILTER (WHERE label = 1)::BIGINT AS positives, count(*) FILTER (WHERE label = 0)::BIGINT AS negatives,
         CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0 THEN
           sum(CASE WHEN label = 1 THEN nb + 0.5 * nt ELSE 0 END)
           / (count(*) FILTER (WHERE label = 1)::DOUBLE * count(*) FILTER (WHERE label = 0)) END AS auc"""

SCORECARD_AUC_SQL = _with(
    more_ctes="""pairs AS (
  SELECT label, score,
         count(*) FILTER (WHERE label = 0) OVER (ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         - count(*) FILTER (WHERE label = 0) OVER (PARTITION BY score) AS nb,
         count(*) FILTER (WHERE label = 0) OVER (PARTITION BY score) AS nt
  FROM ev)""",
    select="SELECT * FROM (" + _AUC_BODY + " FROM pairs)",
)

SCORECARD_ROC_CURVE_SQL = _with(
    more_ctes="""per AS (
  SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM ev GROUP BY score),
cum AS (
  SELECT score, pos, neg,
         sum(neg) OVER (ORDER BY score DESC) AS fp, sum(pos) OVER (ORDER BY score DESC) AS tp,
         lag(pos) OVER (ORDER BY score DESC) AS prev_pos, lead(pos) OVER (ORDER BY score DESC) AS next_pos,
         lead(neg) OVER (ORDER BY score DESC) AS next_neg, row_number() OVER (ORDER BY score DESC) AS i
  FROM per),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM per)""",
    select="""SELECT threshold, fp, tp, CASE WHEN N > 0 THEN fp / N END AS fpr, CASE WHEN P > 0 THEN tp / P END AS tpr FROM (
  SELECT NULL::DOUBLE AS threshold, 0::BIGINT AS fp, 0::BIGINT AS tp FROM tot
  UNION ALL
  SELECT score, fp::BIGINT, tp::BIGINT FROM cum
  WHERE i = 1 OR next_pos IS NULL OR pos <> next_pos OR neg <> next_neg
) CROSS JOIN tot""",
)

COMPARE_SCORECARDS_SQL = f"""WITH {SURVEYS_CTE},
both_ AS (
  SELECT site_id, landslide AS label, {BASIC_SCORE_SQL} AS s_basic, score AS s_extended FROM risk
  WHERE landslide IN (0, 1) AND {BASIC_SCORE_SQL} IS NOT NULL AND score IS NOT NULL),
ev AS (
  SELECT 'basic' AS scorer, label, s_basic AS score FROM both_
  UNION ALL SELECT 'extended', label, s_extended FROM both_),
ev2 AS (SELECT *, ({probability_sql('score')} > 0.5)::INTEGER AS predicted FROM ev),
cm AS (
  SELECT scorer, count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn, count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp
  FROM ev2 GROUP BY scorer),
pairs AS (
  SELECT scorer, label,
         count(*) FILTER (WHERE label = 0) OVER (PARTITION BY scorer ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         - count(*) FILTER (WHERE label = 0) OVER (PARTITION BY scorer, score) AS nb,
         count(*) FILTER (WHERE label = 0) OVER (PARTITION BY scorer, score) AS nt
  FROM ev2),
auc AS (SELECT scorer, {_AUC_BODY.replace('SELECT', '').replace('AS positives', 'AS positives').strip()} FROM pairs GROUP BY scorer)
SELECT scorer, (tn + fp + fn + tp)::BIGINT AS n, (tn + tp) / (tn + fp + fn + tp) AS accuracy, auc.auc,
       CASE WHEN pe <> 1 THEN (po - pe) / (1 - pe) END AS kappa
FROM (SELECT *, (tn + tp)::DOUBLE / (tn + fp + fn + tp) AS po,
             ((tn + fp)::DOUBLE * (tn + fn) + (fn + tp)::DOUBLE * (fp + tp)) / ((tn + fp + fn + tp)::DOUBLE * (tn + fp + fn + tp)) AS pe FROM cm)
JOIN auc USING (scorer)"""

DISTRICT_SCORECARD_METRICS_SQL = _with(
    more_ctes="""dcm AS (
  SELECT district_id, count(*) FILTER (WHERE label = 0 AND predicted = 0) AS tn, count(*) FILTER (WHERE label = 0 AND predicted = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE label = 1 AND predicted = 1) AS tp
  FROM ev GROUP BY district_id),
pairs AS (
  SELECT district_id, label,
         count(*) FILTER (WHERE label = 0) OVER (PARTITION BY district_id ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         - count(*) FILTER (WHERE label = 0) OVER (PARTITION BY district_id, score) AS nb,
         count(*) FILTER (WHERE label = 0) OVER (PARTITION BY district_id, score) AS nt
  FROM ev),
dauc AS (SELECT district_id, """ + _AUC_BODY.replace("SELECT", "").strip() + """ FROM pairs GROUP BY district_id),
k AS (SELECT *, (tn + tp)::DOUBLE / (tn + fp + fn + tp) AS po,
             ((tn + fp)::DOUBLE * (tn + fn) + (fn + tp)::DOUBLE * (fp + tp)) / ((tn + fp + fn + tp)::DOUBLE * (tn + fp + fn + tp)) AS pe FROM dcm)""",
    select="""SELECT d.district_id, d.district_name, coalesce(tn + fp + fn + tp, 0)::BIGINT AS n, coalesce(fn + tp, 0)::BIGINT AS positives,
       po AS accuracy, dauc.auc, CASE WHEN pe <> 1 THEN (po - pe) / (1 - pe) END AS kappa
FROM districts d LEFT JOIN k USING (district_id) LEFT JOIN dauc USING (district_id)""",
)

RAINFALL_WARNING_THRESHOLDS_SQL = _with(
    more_ctes="""rain AS (SELECT coalesce(lithology, '') AS rock, rainfall, landslide FROM cur WHERE landslide IN (0, 1) AND rainfall IS NOT NULL),
size AS (SELECT rock, sum(landslide)::HUGEINT AS p, sum(1 - landslide)::HUGEINT AS n FROM rain GROUP BY rock),
cut AS (
  SELECT DISTINCT rock, rainfall AS t, sum(landslide) OVER above::HUGEINT AS hits, sum(1 - landslide) OVER above::HUGEINT AS alarms
  FROM rain WINDOW above AS (PARTITION BY rock ORDER BY rainfall DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
best AS (
  SELECT * FROM cut JOIN size USING (rock)
  QUALIFY row_number() OVER (PARTITION BY rock ORDER BY hits * n - alarms * p DESC, t) = 1)""",
    select="""SELECT nullif(rock, '') AS lithology, p::BIGINT AS positives, n::BIGINT AS negatives, CASE WHEN p > 0 AND n > 0 THEN t END AS threshold,
       CASE WHEN p > 0 AND n > 0 THEN hits / p END AS hit_rate, CASE WHEN p > 0 AND n > 0 THEN alarms / n END AS false_alarm_rate
FROM best""",
)
