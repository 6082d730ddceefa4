"""Declared schemas of the input tables; files are never read by inference."""

from pyspark.sql import types as T

_D = T.DoubleType()

SITE_SURVEYS = T.StructType(
    [
        T.StructField("survey_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("district_id", T.LongType()),
        T.StructField("surveyed_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("slope", _D),
        T.StructField("rainfall", _D),
        T.StructField("lithology", T.StringType()),
        T.StructField("fault_distance", _D),
        T.StructField("twi", _D),
        T.StructField("river_distance", _D),
        T.StructField("road_distance", _D),
        T.StructField("curvature", _D),
        T.StructField("landslide", T.IntegerType()),
        T.StructField("remarks", T.StringType()),
    ]
)

MAP_TILES = T.StructType(
    [
        T.StructField("tile_id", T.LongType()),
        T.StructField("district_id", T.LongType()),
        T.StructField("lo_x", _D),
        T.StructField("hi_x", _D),
        T.StructField("lo_y", _D),
        T.StructField("hi_y", _D),
        T.StructField("nx", T.IntegerType()),
        T.StructField("ny", T.IntegerType()),
        T.StructField("fault_x", _D),
        T.StructField("fault_y", _D),
        T.StructField("river_x", _D),
        T.StructField("road_y", _D),
        T.StructField("unit_m", _D),
        T.StructField("created_at", T.TimestampType()),
    ]
)

MAP_CELLS = T.StructType(
    [
        T.StructField("cell_id", T.LongType()),
        T.StructField("tile_id", T.LongType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("col", T.IntegerType()),
        T.StructField("x", _D),
        T.StructField("y", _D),
        T.StructField("slope", _D),
        T.StructField("rainfall", _D),
        T.StructField("lithology", T.StringType()),
        T.StructField("fault_distance", _D),
        T.StructField("twi", _D),
        T.StructField("river_distance", _D),
        T.StructField("road_distance", _D),
        T.StructField("curvature", _D),
    ]
)

DISTRICTS = T.StructType(
    [
        T.StructField("district_id", T.LongType()),
        T.StructField("district_code", T.StringType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("area_km2", _D),
    ]
)

SCENARIOS = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("scenario_name", T.StringType()),
        T.StructField("lithology", T.StringType()),
        T.StructField("rainfall", _D),
        T.StructField("twi", _D),
        T.StructField("curvature", _D),
    ]
)

# The seven numeric terrain factors, in model feature order.
NUMERIC_FACTORS = (
    "slope",
    "rainfall",
    "fault_distance",
    "twi",
    "river_distance",
    "road_distance",
    "curvature",
)

# Distance layers that use -9999 as their no-data value.
DISTANCE_FACTORS = ("fault_distance", "river_distance", "road_distance")

NO_DATA = -9999.0
