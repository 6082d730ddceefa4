"""Reference SQL (DuckDB dialect) for the map jobs, used to test them."""

from riskframe.plans.sites_sql import EXTENDED_SCORE_SQL, ROCK_NAME_SQL, SURVEYS_CTE, probability_sql


def _layer(col: str) -> str:
    return f"CASE WHEN isnan({col}) OR {col} = -9999 THEN NULL ELSE {col} END AS {col}"


MAP_CTE = f"""
tiles AS (
  SELECT *, CASE WHEN lo_x IS NOT NULL AND hi_x IS NOT NULL AND lo_y IS NOT NULL AND hi_y IS NOT NULL
                  AND hi_x >= lo_x AND hi_y >= lo_y AND nx >= 1 AND ny >= 1 THEN 'valid' ELSE 'invalid' END AS status
  FROM map_tiles
),
vt AS (SELECT * FROM tiles WHERE status = 'valid'),
cells AS (
  SELECT cell_id, tile_id, "row", col, x, y, {_layer('slope')}, {_layer('rainfall')}, {ROCK_NAME_SQL('lithology')} AS lithology,
         {_layer('fault_distance')}, {_layer('twi')}, {_layer('river_distance')}, {_layer('road_distance')}, {_layer('curvature')}
  FROM (SELECT * FROM map_cells QUALIFY row_number() OVER (PARTITION BY cell_id) = 1)
  WHERE tile_id IN (SELECT tile_id FROM vt)
),
scored AS (SELECT *, {EXTENDED_SCORE_SQL} AS score, {probability_sql(EXTENDED_SCORE_SQL)} AS probability FROM cells),
nodes AS (
  SELECT t.*, k AS node, (k // nx)::INTEGER AS "row", (k % nx)::INTEGER AS col,
         CASE WHEN nx = 1 THEN lo_x ELSE lo_x + (hi_x - lo_x) * (k % nx)::DOUBLE / (nx - 1)::DOUBLE END AS x,
         CASE WHEN ny = 1 THEN lo_y ELSE lo_y + (hi_y - lo_y) * (k // nx)::DOUBLE / (ny - 1)::DOUBLE END AS y
  FROM vt t, range(0, nx::BIGINT * ny) r(k)
),
layers AS (
  SELECT tile_id, node, "row", col, x, y,
         0.6::DOUBLE * u AS slope, 2.5::DOUBLE * v AS rainfall, 'Mudstone' AS lithology,
         unit_m * sqrt((x - fault_x) * (x - fault_x) + (y - fault_y) * (y - fault_y)) AS fault_distance,
         8.0::DOUBLE + 0.02::DOUBLE * v AS twi, unit_m * abs(x - river_x) AS river_distance,
         unit_m * abs(y - road_y) AS road_distance, 0.0::DOUBLE AS curvature
  FROM (SELECT *, CASE WHEN hi_x = lo_x THEN 0.0 ELSE 100.0::DOUBLE * (x - lo_x) / (hi_x - lo_x) END AS u,
                  CASE WHEN hi_y = lo_y THEN 0.0 ELSE 100.0::DOUBLE * (y - lo_y) / (hi_y - lo_y) END AS v FROM nodes)
)"""


def _with(select: str, more_ctes: str = "") -> str:
    extra = f",\n{more_ctes}" if more_ctes else ""
    return f"WITH {MAP_CTE}{extra}\n{select}"


LOAD_MAP_TILES_SQL = _with(
    "SELECT tile_id, district_id, nx, ny, status, CASE WHEN status = 'valid' THEN nx::BIGINT * ny ELSE 0 END::BIGINT AS cells FROM tiles"
)

LOAD_MAP_CELLS_SQL = _with("SELECT * FROM cells")

TILE_GRID_NODES_SQL = _with('SELECT tile_id, node, "row", col, x, y FROM nodes')

TILE_GRID_LAYERS_SQL = _with("SELECT * FROM layers")

SYNTHETIC_GRID_MAP_SQL = _with(
    f'SELECT tile_id, node, "row", col, x, y, {EXTENDED_SCORE_SQL} AS score, {probability_sql(EXTENDED_SCORE_SQL)} AS probability FROM layers'
)

SCORE_MAP_CELLS_SQL = _with('SELECT cell_id, tile_id, "row", col, x, y, score, probability FROM scored')

MAP_RASTER_ROWS_SQL = _with(
    """SELECT g.tile_id, g.i::INTEGER AS "row", list(s.probability ORDER BY g.c) AS probabilities
FROM (SELECT t.tile_id, r.i, c.c FROM vt t, range(0, t.ny) r(i), range(0, t.nx) c(c)
      WHERE t.tile_id IN (SELECT tile_id FROM scored)) g
LEFT JOIN scored s ON s.tile_id = g.tile_id AND s."row" = g.i AND s.col = g.c
GROUP BY g.tile_id, g.i"""
)

TILE_SUSCEPTIBILITY_SUMMARY_SQL = _with(
    """SELECT s.tile_id, t.district_id, count(*)::BIGINT AS cells, count(probability)::BIGINT AS scored,
       count(*) FILTER (WHERE probability > 0.5)::BIGINT AS high_cells, avg(probability) AS mean_probability, max(probability) AS max_probability
FROM scored s JOIN vt t USING (tile_id) GROUP BY s.tile_id, t.district_id"""
)

TOP_RISK_CELLS_PER_TILE_SQL = _with(
    """SELECT tile_id, rank::INTEGER AS rank, cell_id, "row", col, probability FROM (
  SELECT *, row_number() OVER (PARTITION BY tile_id ORDER BY score DESC, cell_id) AS rank FROM scored WHERE probability IS NOT NULL)
WHERE rank <= 10"""
)

_SCN = (
    EXTENDED_SCORE_SQL.replace("lithology", "s_lithology")
    .replace("rainfall", "s_rainfall")
    .replace("twi", "s_twi")
    .replace("curvature", "s_curvature")
)

SCENARIO_MAP_CELLS_SQL = _with(
    more_ctes=f"""scn AS (SELECT scenario_id, {ROCK_NAME_SQL('lithology')} AS lithology, rainfall, twi, curvature FROM scenarios),
sr AS (
  SELECT c.*, s.scenario_id, coalesce(s.lithology, c.lithology) AS s_lithology, coalesce(s.rainfall, c.rainfall) AS s_rainfall,
         coalesce(s.twi, c.twi) AS s_twi, coalesce(s.curvature, c.curvature) AS s_curvature
  FROM scored c CROSS JOIN scn s)""",
    select=f"""SELECT cell_id, scenario_id, {probability_sql(_SCN)} AS probability, probability AS base_probability,
       {probability_sql(_SCN)} - probability AS delta
FROM sr""",
)

# Cells in the model layout; the lithology levels are those of the training
# table on these data sets.
_LEVELS = ("Basalt", "Granite", "Limestone", "Mudstone", "Sandstone", "Shale")

ALIGN_CELLS_TO_TRAINING_LAYOUT_SQL = _with(
    "SELECT cell_id, slope, rainfall, fault_distance, twi, river_distance, road_distance, curvature, "
    + ", ".join(f"coalesce((lithology = '{lv}')::INTEGER, 0) AS lithology_{lv.lower()}" for lv in _LEVELS)
    + " FROM cells"
)

# Every cell inherits the smaller ids among its neighbours until none is left to pass on.
HIGH_RISK_ZONES_SQL = _with(
    more_ctes="""high AS (SELECT cell_id, tile_id, "row", col, probability FROM scored WHERE probability > 0.5),
near AS (
  SELECT a.cell_id AS a, b.cell_id AS b FROM high a JOIN high b
  ON a.tile_id = b.tile_id AND abs(a."row" - b."row") + abs(a.col - b.col) <= 1 AND a.cell_id <> b.cell_id),
flood AS (
  SELECT cell_id AS zone, cell_id FROM high WHERE cell_id NOT IN (SELECT a FROM near WHERE b < a)
  UNION
  SELECT f.zone, n.b FROM flood f JOIN near n ON f.cell_id = n.a),
zones AS (SELECT cell_id, min(zone) AS zone_id FROM flood GROUP BY cell_id)""",
    select="""SELECT zone_id, min(tile_id) AS tile_id, count(*)::BIGINT AS cells, avg(probability) AS mean_probability, max(probability) AS max_probability
FROM zones JOIN high USING (cell_id) GROUP BY zone_id""",
).replace("WITH ", "WITH RECURSIVE ", 1)

_LAYERS = ("slope", "rainfall", "fault_distance", "twi", "river_distance", "road_distance", "curvature")

MAP_EXTRAPOLATION_REPORT_SQL = (
    _with("").rstrip()
    + ",\n"
    + SURVEYS_CTE
    + ",\neligible AS (SELECT * FROM cur WHERE landslide IN (0, 1) AND "
    + " AND ".join(f"{c} IS NOT NULL" for c in _LAYERS)
    + ")\n"
    + " UNION ALL ".join(
        f"""SELECT tile_id, '{c}' AS factor, any_value(lo) AS seen_min, any_value(hi) AS seen_max, count({c})::BIGINT AS cells,
  CASE WHEN any_value(lo) IS NOT NULL THEN count(*) FILTER (WHERE {c} < lo) END::BIGINT AS below,
  CASE WHEN any_value(lo) IS NOT NULL THEN count(*) FILTER (WHERE {c} > hi) END::BIGINT AS above,
  CASE WHEN any_value(lo) IS NOT NULL AND count({c}) > 0 THEN count(*) FILTER (WHERE {c} < lo OR {c} > hi) / count({c}) END AS outside_share
FROM cells, (SELECT min({c}) AS lo, max({c}) AS hi FROM eligible) GROUP BY tile_id"""
        for c in _LAYERS
    )
)

FREQUENCY_RATIO_MAP_SQL = (
    _with("").rstrip()
    + f""",
{SURVEYS_CTE},
labelled AS (SELECT * FROM cur WHERE landslide IN (0, 1)),
seen AS (UNPIVOT (SELECT site_id, landslide, {", ".join(_LAYERS)} FROM labelled) ON {", ".join(_LAYERS)} INTO NAME factor VALUE v),
upto AS (SELECT factor, v, count(*) OVER (PARTITION BY factor ORDER BY v) AS below, count(*) OVER (PARTITION BY factor) AS n FROM seen),
breaks AS (SELECT factor, k, min(v) AS b FROM upto, range(1, 5) r(k) WHERE 5 * below >= k * n GROUP BY factor, k),
layers_of AS (UNPIVOT (SELECT cell_id, {", ".join(_LAYERS)} FROM cells) ON {", ".join(_LAYERS)} INTO NAME factor VALUE v),
site_class AS (
  SELECT s.factor, s.landslide, (SELECT count(*) FROM breaks b WHERE b.factor = s.factor AND b.b < s.v)::VARCHAR AS class FROM seen s
  UNION ALL SELECT 'lithology', landslide, lithology FROM labelled WHERE lithology IS NOT NULL),
cell_class AS (
  SELECT c.cell_id, c.factor, (SELECT count(*) FROM breaks b WHERE b.factor = c.factor AND b.b < c.v)::VARCHAR AS class FROM layers_of c
  UNION ALL SELECT cell_id, 'lithology', lithology FROM cells WHERE lithology IS NOT NULL),
whole AS (SELECT factor, sum(landslide) AS slid, count(*) AS n FROM site_class GROUP BY factor),
ratios AS (
  SELECT s.factor, s.class, (sum(s.landslide) / nullif(any_value(w.slid), 0)) / (count(*) / any_value(w.n)) AS ratio
  FROM site_class s JOIN whole w USING (factor) GROUP BY s.factor, s.class),
summed AS (SELECT cell_id, sum(ratio) AS total, count(ratio) AS known FROM cell_class JOIN ratios USING (factor, class) GROUP BY cell_id)
SELECT cell_id, tile_id, "row", col, CASE WHEN known = 8 THEN total END AS index FROM cells LEFT JOIN summed USING (cell_id)"""
)
