"""How far the landslide models can be trusted, and what they have learned.

Unseen provinces, later years, values outside the surveyed range, the true rate
of landslides, the luck of balancing; and a baseline map without a model.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.scorecard import EXTENDED, at_base_rate
from riskframe.functions.text import normalize_name
from riskframe.functions.time import utc_year
from riskframe.operators import curves, models
from riskframe.operators.features import indicator_name
from riskframe.operators.grid import susceptibility_map
from riskframe.operators.medians import group_quantiles
from riskframe.operators.validation import fit_balanced, hold_out_groups
from riskframe.plans import maps as map_jobs
from riskframe.plans import training
from riskframe.plans.sites import current_sites
from riskframe.sources import surveys, tables
from riskframe.sources.schemas import NUMERIC_FACTORS
from riskframe.storage import materialize, table_path, write_table


def province_holdout_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC in each province of a model that was trained on all other provinces.

    Sites of districts that the ``districts`` table lacks take no part.  The
    provinces' sites are judged as they are, unbalanced.
    """
    districts = tables.districts(spark, data_dir).select("district_id", "province")
    sites = materialize(training.eligible_sites(spark, data_dir, ("district_id",)).join(districts, "district_id"))
    provinces = districts.select("province").distinct()
    names = sorted(r["province"] for r in provinces.collect())
    predicted, trained = hold_out_groups(
        sites, "province", names, training.BASE_PARAMS, "site_id", "landslide", NUMERIC_FACTORS, "lithology", training.SEED
    )
    auc = curves.roc_auc(materialize(predicted), "landslide", "probability", ["province"]).select("province", "auc")
    counts = sites.groupBy("province").agg(F.count(F.lit(1)).alias("test"), F.count_if(F.col("landslide") == 1).alias("slid"))
    none = F.lit(0).cast("bigint")
    return provinces.join(trained, "province").join(counts, "province", "left").join(auc, "province", "left").select(
        "province",
        F.col("train_rows").alias("train_sites"),
        F.coalesce("test", none).alias("test_sites"),
        F.coalesce("slid", none).alias("landslides"),
        "auc",
    )


def factor_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range of every numeric factor over the eligible sites, stored as a profile to check new data against."""
    seen = training.eligible_sites(spark, data_dir)
    ranges = seen.agg(*[g(f).alias(f"{n}_{f}") for f in NUMERIC_FACTORS for n, g in (("min", F.min), ("max", F.max))])
    rows = [F.struct(F.lit(f).alias("factor"), F.col(f"min_{f}").alias("seen_min"), F.col(f"max_{f}").alias("seen_max")) for f in NUMERIC_FACTORS]
    return write_table(ranges.select(F.inline(F.array(*rows))), training.artefact_path(spark, data_dir, "factor_ranges"))


def map_extrapolation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tile and factor, how many cells lie below or above what the surveyed sites cover.

    Scores there are extrapolated.  A value equal to a bound is inside.
    """
    ranges = {r["factor"]: r for r in factor_ranges(spark, data_dir).collect()}
    counts = []
    for f in NUMERIC_FACTORS:
        low, high = (F.lit(ranges[f][b]).cast("double") for b in ("seen_min", "seen_max"))
        counts += [
            F.count(f).alias(f"n_{f}"), F.count_if(F.col(f) < low).alias(f"below_{f}"), F.count_if(F.col(f) > high).alias(f"above_{f}")
        ]
    per_tile = map_jobs.cleaned_cells(spark, data_dir).groupBy("tile_id").agg(*counts)

    def row(f: str):
        known = F.lit(ranges[f]["seen_min"] is not None)
        below, above = F.when(known, F.col(f"below_{f}")), F.when(known, F.col(f"above_{f}"))
        return F.struct(
            F.lit(f).alias("factor"),
            F.lit(ranges[f]["seen_min"]).cast("double").alias("seen_min"),
            F.lit(ranges[f]["seen_max"]).cast("double").alias("seen_max"),
            F.col(f"n_{f}").alias("cells"),
            below.alias("below"),
            above.alias("above"),
            F.when(F.col(f"n_{f}") > 0, (below + above) / F.col(f"n_{f}")).alias("outside_share"),
        )

    return per_tile.select("tile_id", F.inline(F.array(*map(row, NUMERIC_FACTORS))))


def base_rate_corrected_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base model's landslide map with probabilities that match how often sites really slide, stored by tile.

    The model learned from balanced classes, as if half of all sites slid.
    """
    model, layout = training.base_model(spark, data_dir)
    share = training.eligible_sites(spark, data_dir).agg(F.avg("landslide").alias("rate")).first()["rate"]
    raw = susceptibility_map(map_jobs.cleaned_cells(spark, data_dir), model, ["cell_id", "tile_id", "row", "col"], layout)
    out = raw.select("cell_id", "tile_id", "row", "col", F.lit(share).cast("double").alias("base_rate"), F.col("probability").alias("raw_probability"))
    out = out.withColumn("probability", at_base_rate("raw_probability", "base_rate"))
    # Ordering the rows by tile reads them twice; the model is applied once.
    return write_table(materialize(out), table_path(spark, data_dir, "base_rate_map"), cluster_by=["tile_id"], sort_by=["tile_id", "row", "col"])


def model_aging_by_year(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Quality of a model trained on what was known at ``cutoff``, on the sites first surveyed in each later year.

    Test sites had no survey made or delivered by then, so nothing about them
    reaches the model.  The scorecard, which learns nothing, is judged beside it.
    """
    known = surveys.valid_surveys(surveys.normalize_surveys(tables.site_surveys(spark, data_dir), names=False))
    then = known.where(F.col("loaded_at") <= F.lit(cutoff))
    cols = NUMERIC_FACTORS + ("lithology", "landslide")
    complete = lambda sites: surveys.labelled(sites).where(training.complete_factors()).withColumn("lithology", normalize_name("lithology"))
    train = materialize(complete(surveys.current_sites(then, cols)))
    model, layout, n = fit_balanced(train, training.BASE_PARAMS, "site_id", "landslide", NUMERIC_FACTORS, "lithology", training.SEED)

    seen = known.where((F.col("loaded_at") <= F.lit(cutoff)) | (F.col("surveyed_at") <= F.lit(cutoff))).select("site_id")
    new = complete(surveys.current_sites(known, cols + ("surveyed_at",)).join(seen, "site_id", "left_anti"))
    test = materialize(new.select("*", utc_year("surveyed_at").alias("year"), EXTENDED.score().alias("score")))
    scorers = {"scorecard_auc": test.select("year", "landslide", "score")}
    if model:
        encoded = training.encode_like_training(test, layout, ["year", "landslide"])
        scorers["auc"] = models.predict_probability(model, encoded, ["year", "landslide"]).withColumnRenamed("probability", "score")
    out = test.groupBy("year").agg(F.count(F.lit(1)).alias("test_sites"), F.count_if(F.col("landslide") == 1).alias("landslides"))
    for name, scored in scorers.items():
        auc = curves.roc_auc(materialize(scored.select("year", "landslide", "score")), "landslide", "score", ["year"])
        out = out.join(auc.select("year", F.col("auc").alias(name)), "year", "left")
    auc = F.col("auc") if model else F.lit(None).cast("double").alias("auc")
    return out.select("year", F.lit(n).cast("bigint").alias("train_sites"), "test_sites", "landslides", auc, "scorecard_auc")


def map_model_uncertainty(spark: SparkSession, data_dir: str, seeds: tuple[int, ...] = (42, 43, 44, 45, 46)) -> DataFrame:
    """How much the landslide map depends on the sites that balancing kept: one model per draw, compared cell by cell."""
    sites = training.eligible_sites(spark, data_dir)
    fit = lambda seed: fit_balanced(sites, training.BASE_PARAMS, "site_id", "landslide", NUMERIC_FACTORS, "lithology", seed)
    with ThreadPoolExecutor(max_workers=len(seeds)) as pool:
        fitted = [(model, layout) for model, layout, _ in pool.map(fit, seeds) if model]
    keys = ["cell_id", "tile_id", "row", "col"]
    cells = map_jobs.cleaned_cells(spark, data_dir)
    for i, (model, layout) in enumerate(fitted):
        cells = susceptibility_map(cells, model, cells.columns, layout).withColumnRenamed("probability", f"_p{i}")
    found = F.array(*[F.col(f"_p{i}") for i in range(len(fitted))]).cast("array<double>")
    known = F.lit(bool(fitted)) & training.complete_factors()
    return cells.withColumn("_p", found).select(
        *keys,
        F.when(known, F.aggregate("_p", F.lit(0.0), lambda a, p: a + p) / len(seeds)).alias("mean_probability"),
        F.when(known, F.array_min("_p")).alias("min_probability"),
        F.when(known, F.array_max("_p")).alias("max_probability"),
        F.when(known, F.size(F.filter("_p", lambda p: p > 0.5))).alias("high_votes"),
    )


def factor_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base model's mean probability over all eligible sites when one factor is set to the same value everywhere.

    Numeric factors are tried at their nine deciles, lithology at each rock type of the training set.
    """
    model, layout = training.base_model(spark, data_dir)
    sites = training.eligible_sites(spark, data_dir)
    tried = [(f, v, None) for f, values in factor_breaks(sites, 10).items() for v in dict.fromkeys(values)]
    settings = [{f: v} for f, v, _ in tried]
    for level in layout["levels"]:
        tried.append(("lithology", None, level))
        settings.append({indicator_name("lithology", other): other == level for other in layout["levels"]})
    found = models.mean_responses(model, training.encode_like_training(sites, layout, ["site_id"]), settings)
    names = spark.createDataFrame([(i, *t) for i, t in enumerate(tried)], "setting int, factor string, value double, lithology string")
    return names.join(found, "setting").drop("setting")


def factor_breaks(sites: DataFrame, parts: int) -> dict[str, list[float]]:
    """Exact breaks between ``parts`` equal parts of the sites, for each numeric factor."""
    values = F.array(*[F.struct(F.lit(f).alias("factor"), F.col(f).alias("value")) for f in NUMERIC_FACTORS])
    found = group_quantiles(sites.select(F.inline(values)), "value", ["factor"], parts).orderBy("place").collect()
    return {f: [r["value"] for r in found if r["factor"] == f] for f in NUMERIC_FACTORS}


def frequency_ratio_map(spark: SparkSession, data_dir: str, classes: int = 5) -> DataFrame:
    """A landslide map that needs no model: each factor class weighs as much as landslides are more frequent in it.

    A numeric factor is cut into ``classes`` classes of equally many surveyed
    sites; rock types are classes themselves.  A class's ratio is its share of the
    landslides over its share of the sites.  A cell's ``index`` is the sum of the
    ratios of its classes, NULL if a layer is missing or no site was surveyed in a
    class.  The ratios are stored as ``frequency_ratios``.
    """
    sites = materialize(surveys.labelled(current_sites(spark, data_dir, NUMERIC_FACTORS + ("lithology", "landslide"))))
    breaks = factor_breaks(sites, classes)

    def class_of(f: str):
        if f == "lithology":
            return F.col(f)
        above = sum(((F.col(f) > b).cast("int") for b in breaks[f]), F.lit(1))
        return F.when(F.col(f).isNotNull(), above.cast("string"))

    factors = NUMERIC_FACTORS + ("lithology",)
    long = sites.select("landslide", F.inline(F.array(*[F.struct(F.lit(f).alias("factor"), class_of(f).alias("class")) for f in factors])))
    counts = long.where(F.col("class").isNotNull()).groupBy("factor", "class").agg(
        F.count(F.lit(1)).alias("sites"), F.sum("landslide").alias("landslides")
    )
    # One row per factor class.
    whole = Window.partitionBy("factor")
    share = lambda c: F.col(c) / F.nullif(F.sum(c).over(whole), F.lit(0))
    ratios = write_table(counts.withColumn("ratio", share("landslides") / share("sites")), table_path(spark, data_dir, "frequency_ratios"))
    known = {}
    for r in ratios.collect():
        known.setdefault(r["factor"], []).extend((F.lit(r["class"]), F.lit(r["ratio"]).cast("double")))
    none = F.lit(None).cast("double")
    ratio = lambda f: F.create_map(*known[f])[class_of(f)] if f in known else none
    index = sum((ratio(f) for f in factors[1:]), ratio(factors[0]))
    return map_jobs.cleaned_cells(spark, data_dir).select("cell_id", "tile_id", "row", "col", index.alias("index"))
