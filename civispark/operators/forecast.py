"""Forecast of located house numbers per municipality in the next release.

Each municipality's located counts across the stored releases form a short
series; its own forecast is the least-squares line through it (by release
position) one release ahead, kept between 0 and its latest house-number count,
or its last value when it has a single release.

The national total has a longer history: saved manifests of earlier releases
add to the stored ones. The national forecast is the least-squares line through
that whole series, and the municipality forecasts are scaled to add up to it
(top-down reconciliation), so the short local series borrow the long national
trend. The fits use Spark's regression aggregates; the national figures are
two numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civispark.schemas import MUNICIPALITY, RELEASE


def release_positions(labels: DataFrame) -> DataFrame:
    """Position (1, 2, ...) of each release label in label order; one row per
    release, sorted in one task."""
    return labels.select(RELEASE).distinct().withColumn("position", F.row_number().over(Window.orderBy(RELEASE)))


def national_forecast(figures: DataFrame, next_label: str) -> float | None:
    """The national located total forecast for ``next_label`` from the series
    of release figures (one row per release), by a least-squares line over
    release positions."""
    series = release_positions(figures.select(RELEASE).union(figures.sparkSession.createDataFrame([(next_label,)], f"{RELEASE} string")))
    fitted = (
        figures.join(series, RELEASE)
        .agg(
            F.regr_slope(F.col("tot_civici_con_coord").cast("double"), F.col("position").cast("double")).alias("slope"),
            F.regr_intercept(F.col("tot_civici_con_coord").cast("double"), F.col("position").cast("double")).alias("intercept"),
            F.max_by("tot_civici_con_coord", "position").alias("last"),
        )
        .first()
    )
    at = series.where(F.col(RELEASE) == next_label).first()["position"]
    if fitted["intercept"] is None:
        return None if fitted["last"] is None else float(fitted["last"])
    return max(0.0, fitted["intercept"] + fitted["slope"] * at)


def coverage_forecast(report: DataFrame, labels: DataFrame, figures: DataFrame | None = None) -> DataFrame:
    """Per municipality: releases seen, last release and its counts, the fitted
    slope per release, its own forecast for the release after the last one,
    and that forecast reconciled with the national trend (equal to the own
    forecast when no national series is given)."""
    positions = F.broadcast(release_positions(labels))
    next_position = (positions.agg(F.max("position")).first()[0] or 0) + 1
    series = report.join(positions, RELEASE).select(
        MUNICIPALITY,
        RELEASE,
        F.col("position").cast("double").alias("x"),
        F.col("num_civici_con_coord").cast("double").alias("y"),
        "num_civici",
    )
    fitted = series.groupBy(MUNICIPALITY).agg(
        F.count(F.lit(1)).alias("releases"),
        F.max(RELEASE).alias("last_release"),
        F.max_by("y", "x").alias("last_located"),
        F.max_by("num_civici", "x").alias("last_civici"),
        F.coalesce(F.regr_slope("y", "x"), F.lit(0.0)).alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    raw = F.when(F.col("intercept").isNull(), F.col("last_located")).otherwise(
        F.col("intercept") + F.col("slope") * F.lit(float(next_position))
    )
    bounded = F.least(F.greatest(raw, F.lit(0.0)), F.col("last_civici").cast("double"))
    own = fitted.select(
        MUNICIPALITY,
        "releases",
        "last_release",
        F.col("last_located").cast("long").alias("last_located"),
        F.col("last_civici").cast("long").alias("last_civici"),
        F.col("slope").alias("slope_per_release"),
        bounded.alias("forecast_located"),
    )
    target = None
    if figures is not None:
        latest = labels.agg(F.max(RELEASE)).first()[0]
        target = national_forecast(figures.where(F.col(RELEASE) <= latest), f"{latest}~next")
    if target is None:
        return own.withColumn("reconciled_forecast", F.col("forecast_located"))
    # one row per municipality: the total runs over a short, bounded table
    everywhere = Window.partitionBy()
    total = F.sum("forecast_located").over(everywhere)
    scaled = F.when(total > 0, F.col("forecast_located") * F.lit(target) / total).otherwise(F.col("forecast_located"))
    bounded = own.withColumn("_scaled", scaled).withColumn("_bounded", F.least("_scaled", F.col("last_civici").cast("double")))
    # what the bound cuts off goes to the others, in proportion to their house numbers left
    room = F.col("last_civici") - F.col("_bounded")
    cut, free = F.sum(F.col("_scaled") - F.col("_bounded")).over(everywhere), F.sum(room).over(everywhere)
    share = F.when(cut > 0, room * F.least(F.lit(1.0), F.coalesce(F.try_divide(cut, free), F.lit(0.0)))).otherwise(0.0)
    return bounded.withColumn("reconciled_forecast", F.col("_bounded") + share).drop("_scaled", "_bounded")
