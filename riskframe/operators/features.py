"""Feature preparation: one-hot encoding, layout alignment, what-if settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.text import normalize_name


def distinct_levels(df: DataFrame, column: str) -> list[str]:
    """Sorted distinct non-NULL values of a categorical column; each becomes a column of the encoded table."""
    return sorted(r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().collect())


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level.lower()}"


def indicator_columns(column: str, levels: list[str]) -> list[Column]:
    """0/1 indicator per level; NULL or an unseen level gives all zeros."""
    return [
        F.coalesce((F.col(column) == F.lit(level)).cast("int"), F.lit(0)).alias(indicator_name(column, level))
        for level in levels
    ]


def one_hot(df: DataFrame, column: str, levels: list[str] | None = None) -> DataFrame:
    """Replace ``column`` by one indicator per level, appended last, none dropped."""
    levels = distinct_levels(df, column) if levels is None else list(levels)
    keep = [c for c in df.columns if c != column]
    return df.select(*keep, *indicator_columns(column, levels))


def align_features(df: DataFrame, feature_names: list[str], keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Select ``keys`` then the features in training order; fail naming a missing one."""
    missing = [c for c in feature_names if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks feature column(s): {', '.join(missing)}")
    return df.select(*keys, *feature_names)


def derive_affine(df: DataFrame, name: str, source: str, scale: float = 1.0, offset: float = 0.0) -> DataFrame:
    """New column ``offset + scale * source``; NULL when the source is NULL."""
    return df.withColumn(name, F.lit(float(offset)) + F.lit(float(scale)) * F.col(source))


SCENARIO_FACTORS = ("lithology", "rainfall", "twi", "curvature")


def with_scenarios(df: DataFrame, scenarios: DataFrame, factors=SCENARIO_FACTORS) -> DataFrame:
    """One row per (input row, scenario) with ``scn_<factor>`` columns.

    A scenario's non-NULL setting replaces the factor, a NULL keeps the
    row's value; lithology is spelled canonically.  The output is by meaning
    every row under every scenario; Spark broadcasts the scenarios while they
    are few.
    """
    types = dict(df.dtypes)
    setting = lambda f: normalize_name(f) if f == "lithology" else F.col(f)
    settings = scenarios.select(F.col("scenario_id").cast("bigint"), *[setting(f).cast(types[f]).alias(f"scn_{f}") for f in factors])
    return df.crossJoin(settings).select(*df.columns, "scenario_id", *[F.coalesce(f"scn_{f}", f).alias(f"scn_{f}") for f in factors])


def select_factors(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """Column subset in the given order (e.g. features without the label)."""
    return df.select(*columns)


def filter_class(df: DataFrame, label: str, value: int = 1) -> DataFrame:
    """Rows of one class; a NULL label never matches."""
    return df.where(F.col(label) == F.lit(value))


def with_scenario(df: DataFrame, constants: dict) -> DataFrame:
    """Fix factors to constants for what-if scoring, e.g. ``{"lithology": "Mudstone"}``."""
    types = dict(df.dtypes)
    return df.withColumns({name: F.lit(value).cast(types[name]) for name, value in constants.items()})


def concat_tables(*dfs: DataFrame) -> DataFrame:
    """Union by column name, duplicates kept."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out
