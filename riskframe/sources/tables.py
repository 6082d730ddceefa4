"""Reading the input tables of a data set folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskframe.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with a declared schema."""
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def site_surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_surveys", schemas.SITE_SURVEYS)


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_tiles", schemas.MAP_TILES)


def map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "map_cells", schemas.MAP_CELLS)


def districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "districts", schemas.DISTRICTS)


def scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scenarios", schemas.SCENARIOS)


def factor_table(
    df: DataFrame,
    key: str,
    numeric: list[str] | tuple[str, ...],
    categorical: list[str] | tuple[str, ...] = (),
    label: str | None = None,
) -> DataFrame:
    """Typed table of named factors from any user table.

    Numeric factors become doubles with NaN as NULL, categorical ones
    strings, and the label an integer; other columns are dropped.
    """
    from pyspark.sql import functions as F

    cols = [F.col(key)]
    cols += [F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in numeric]
    cols += [F.col(c).cast("string").alias(c) for c in categorical]
    if label is not None:
        cols.append(F.col(label).cast("int").alias(label))
    return df.select(*cols)
