"""Rule-based scorecards built from ``Column`` expressions.

A scorecard is an ordered list of terms.  Each term turns one factor into
points; the score is their sum, left to right, and the probability is a
logistic transform of the score.  Everything stays a JVM expression, so
scoring runs inside whole-stage code generation and works unchanged on
batch and streaming DataFrames.

NULL policy: a linear term of a NULL factor is NULL and makes the score
NULL; a NULL category or band factor scores 0.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def linear_points(column: Column | str, center: float, weight: float) -> Column:
    """``(value - center) * weight``, unclamped; NULL stays NULL."""
    return (_col(column) - F.lit(float(center))) * F.lit(float(weight))


def category_points(column: Column | str, points: tuple[tuple[str, float], ...]) -> Column:
    """Points of the matching level; an unlisted or NULL level scores 0."""
    c = _col(column)
    expr = None
    for level, pts in points:
        cond = c == F.lit(level)
        expr = F.when(cond, F.lit(float(pts))) if expr is None else expr.when(cond, F.lit(float(pts)))
    return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(0.0)


def band_points(column: Column | str, bands: tuple[tuple[float, float], ...]) -> Column:
    """Points of the first band with ``value < bound`` (strict), else 0.

    Bands are tested in the given order and are not cumulative; a NULL
    value matches no band and scores 0.
    """
    c = _col(column)
    expr = None
    for bound, pts in bands:
        cond = c < F.lit(float(bound))
        expr = F.when(cond, F.lit(float(pts))) if expr is None else expr.when(cond, F.lit(float(pts)))
    return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(0.0)


@dataclass(frozen=True)
class Linear:
    factor: str
    center: float
    weight: float

    def points(self, source: str | None = None) -> Column:
        return linear_points(source or self.factor, self.center, self.weight)


@dataclass(frozen=True)
class Category:
    factor: str
    levels: tuple[tuple[str, float], ...]

    def points(self, source: str | None = None) -> Column:
        return category_points(source or self.factor, self.levels)


@dataclass(frozen=True)
class Bands:
    factor: str
    bands: tuple[tuple[float, float], ...]

    def points(self, source: str | None = None) -> Column:
        return band_points(source or self.factor, self.bands)


Term = Linear | Category | Bands


@dataclass(frozen=True)
class Scorecard:
    name: str
    terms: tuple[Term, ...]
    scale: float = 0.1

    @property
    def factors(self) -> tuple[str, ...]:
        return tuple(t.factor for t in self.terms)

    def term_points(self, sources: dict[str, str] | None = None) -> list[tuple[str, Column]]:
        """``(factor, points)`` per term; ``sources`` maps a factor to another column."""
        sources = sources or {}
        return [(t.factor, t.points(sources.get(t.factor))) for t in self.terms]

    def score(self, sources: dict[str, str] | None = None) -> Column:
        """Sum of the term points, left to right."""
        parts = [p for _, p in self.term_points(sources)]
        return reduce(lambda a, b: a + b, parts)

    def probability(self, score: Column | str) -> Column:
        return risk_probability(score, self.scale)


def risk_probability(score: Column | str, scale: float = 0.1) -> Column:
    """Logistic transform ``1 / (1 + exp(-scale * score))``; NULL stays NULL."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-float(scale)) * _col(score)))


def risk_score(df: DataFrame, card: Scorecard, score: str = "score", probability: str = "probability") -> DataFrame:
    """Append the scorecard's score and probability columns."""
    return df.withColumn(score, card.score()).withColumn(probability, card.probability(F.col(score)))


def predict_class(probability: Column | str, threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above ``threshold``, else 0; NULL stays NULL."""
    return (_col(probability) > F.lit(float(threshold))).cast("int")


def at_base_rate(probability: Column | str, rate: Column | str) -> Column:
    """Probability of a model trained on equally many rows of each class, for rows of which a share ``rate`` is of class 1.

    The odds are multiplied by ``rate / (1 - rate)``, so the order of rows stays.
    """
    p, r = _col(probability), _col(rate)
    return r * p / (r * p + (F.lit(1.0) - r) * (F.lit(1.0) - p))


# The study's two scorecards.  Points per term, summed in this order:
# slope (v - 20) * 0.5; rainfall (v - 80) * 0.2; lithology Mudstone +20,
# Granite -10; fault distance < 500: +15; wetness (v - 8) * 1.0;
# river distance < 300: +10, else < 800: +5; road distance < 200: +8,
# else < 500: +4; curvature -5 * v.
BASIC = Scorecard(
    "basic",
    (
        Linear("slope", 20, 0.5),
        Linear("rainfall", 80, 0.2),
        Category("lithology", (("Mudstone", 20), ("Granite", -10))),
        Bands("fault_distance", ((500, 15),)),
    ),
)

EXTENDED = Scorecard(
    "extended",
    BASIC.terms
    + (
        Linear("twi", 8, 1.0),
        Bands("river_distance", ((300, 10), (800, 5))),
        Bands("road_distance", ((200, 8), (500, 4))),
        Linear("curvature", 0, -5),
    ),
)

PRESETS = {"basic": BASIC, "extended": EXTENDED}
