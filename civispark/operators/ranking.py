"""Located house numbers per pair of codes, and the ranking of named
municipalities built from them.

The ranking uses the trimmed rule for coordinates and keeps null codes as
their own groups, unlike the report. Rows are counted before the join, so the
registry join sees one row per (release, municipality, statistical code).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civispark.functions.coordinates import has_coordinates, has_coordinates_trimmed
from civispark.operators.sizing import broadcast_if_small
from civispark.schemas import (
    ISTAT,
    MUNICIPALITY,
    REGISTRY_CODE,
    REGISTRY_NAME,
    REGISTRY_PROVINCE,
    RELEASE,
    require_columns,
)

def ranking_order() -> list[Column]:
    """Count descending, then statistical code, name and province ascending."""
    return [
        F.desc("civici_georeferenziati"),
        F.asc(ISTAT),
        F.asc("comune"),
        F.asc("provincia"),
    ]


def located_by_code(addresses: DataFrame) -> DataFrame:
    """``civici_georeferenziati`` per (release, CODICE_COMUNE, CODICE_ISTAT)
    under the trimmed rule; groups without a located row are absent."""
    require_columns(addresses, [RELEASE, MUNICIPALITY, ISTAT], "addresses")
    return (
        addresses.where(has_coordinates_trimmed())
        .groupBy(RELEASE, MUNICIPALITY, ISTAT)
        .agg(F.count(F.lit(1)).alias("civici_georeferenziati"))
    )


def attach_registry(counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Inner join of counted groups to every registry entry with the same code.

    Unmatched groups drop and a code with several entries gives several rows.
    The registry is broadcast only when its size is checked to be small.
    """
    require_columns(registry, [REGISTRY_CODE, REGISTRY_NAME, REGISTRY_PROVINCE], "registry")
    entries = broadcast_if_small(registry.select(REGISTRY_CODE, REGISTRY_NAME, REGISTRY_PROVINCE))
    return counts.join(entries, counts[ISTAT] == entries[REGISTRY_CODE], "inner")


def georeferenced_ranking(addresses: DataFrame, registry: DataFrame, ordered: bool = True) -> DataFrame:
    """Named municipalities by located house numbers, per release.

    Columns: release, comune, provincia, CODISTAT, CODICE_ISTAT,
    civici_georeferenziati; ordered by count descending, then code, name and
    province.
    """
    ranked = attach_registry(located_by_code(addresses), registry).select(
        RELEASE,
        F.col(REGISTRY_NAME).alias("comune"),
        F.col(REGISTRY_PROVINCE).alias("provincia"),
        F.col(REGISTRY_CODE),
        F.col(ISTAT),
        F.col("civici_georeferenziati"),
    )
    return ranked.orderBy(F.asc(RELEASE), *ranking_order()) if ordered else ranked


def coordinate_flags(addresses: DataFrame) -> DataFrame:
    """Per release, rows located under each rule and the rows that only the
    untrimmed report rule accepts. Null codes are counted."""
    located = addresses.groupBy(RELEASE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_coordinates()).alias("located_report"),
        F.count_if(has_coordinates_trimmed()).alias("located_ranking"),
    )
    return located.withColumn("report_only", F.col("located_report") - F.col("located_ranking"))


def municipality_coverage_ranking(report: DataFrame) -> DataFrame:
    """Municipalities with house numbers, ranked per release by the share of
    them with coordinates; ties share a rank and the next rank skips.

    The window holds one row per municipality of a release.
    """
    share = F.col("num_civici_con_coord").cast("double") / F.col("num_civici").cast("double")
    by_share = Window.partitionBy(RELEASE).orderBy(F.desc("share"))
    return (
        report.where(F.col("num_civici") > 0)
        .select(RELEASE, MUNICIPALITY, "num_civici", "num_civici_con_coord", share.alias("share"))
        .withColumn("rank", F.rank().over(by_share).cast("int"))
    )
