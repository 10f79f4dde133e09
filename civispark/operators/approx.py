"""Approximate figures: distinct house numbers, quantiles and the most located
municipalities.

Distinct counts use mergeable HyperLogLog sketches, built partially on every
task and merged after the shuffle, so a huge municipality costs one sketch per
task rather than a set of its ids. At ``lg_config_k`` 14 the relative
standard error is about 0.8%, and small groups are counted exactly by the
sketch's list mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civispark.functions.coordinates import has_coordinates
from civispark.schemas import ADDRESS_ID, MUNICIPALITY, RELEASE

QUANTILES = [0.25, 0.5, 0.75, 0.99]


def approx_distinct_addresses(addresses: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct house-number ids per release and municipality."""
    return (
        addresses.where(F.col(MUNICIPALITY).isNotNull())
        .groupBy(RELEASE, MUNICIPALITY)
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg(ADDRESS_ID, lg_config_k)).cast("double").alias("distinct_civici"))
    )


def approx_address_quantiles(report: DataFrame, quantiles: list[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of positive house-number counts per municipality,
    per release. Each value is one of the counts, with rank error at most
    n / accuracy."""
    values = (
        report.where(F.col("num_civici") > 0)
        .groupBy(RELEASE)
        .agg(F.percentile_approx("num_civici", quantiles, accuracy).alias("values"))
    )
    qs = F.array(*(F.lit(float(q)) for q in quantiles))
    return values.select(
        RELEASE, F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value")))
    ).select(RELEASE, F.col("q").cast("double"), F.col("value").cast("long"))


def approx_top_located(addresses: DataFrame, k: int = 20) -> DataFrame:
    """The k municipalities with the most located house numbers per release.

    Counts are exact after a partial aggregation, which leaves one row per
    municipality; the top k is then taken per release by a window.
    """
    counts = (
        addresses.where(F.col(MUNICIPALITY).isNotNull() & has_coordinates())
        .groupBy(RELEASE, MUNICIPALITY)
        .agg(F.count(F.lit(1)).alias("located"))
    )
    ranked = counts.withColumn(
        "_rank", F.row_number().over(Window.partitionBy(RELEASE).orderBy(F.desc("located"), MUNICIPALITY))
    )
    return ranked.where(F.col("_rank") <= k).select(
        RELEASE, MUNICIPALITY, F.col("located").cast("double").alias("located_est")
    )
