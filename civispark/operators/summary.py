"""Per-release summary of the municipality report: national totals, the
distribution of streets and house numbers per municipality, coverage, and the
printed forms of those figures.

The report has one row per municipality, so these aggregations see a small,
bounded number of rows per release. Medians are exact (``median``), never
approximate; the distributions leave out zero counts, the totals do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civispark.functions.formatting import (
    format_count,
    format_no_decimals,
    format_two_decimals,
    percent,
)
from civispark.schemas import DISTRIBUTION_FIELDS, RELEASE, SUMMARY_COLUMNS, TOTAL_METRICS


def _positive(name: str) -> Column:
    return F.when(F.col(name) > 0, F.col(name))


def _total_aggregates() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("tot_comuni"),
        F.sum("num_strade").alias("tot_strade"),
        F.sum("num_civici").alias("tot_civici"),
        F.sum("num_civici_con_coord").alias("tot_civici_con_coord"),
        F.count_if(F.col("num_civici_con_coord") > 0).alias("comuni_con_civici_georef"),
    ]


def _distribution_aggregates(count: str, prefix: str) -> list[Column]:
    v = _positive(count)
    return [
        F.avg(v).alias(f"{prefix}_media"),
        F.median(v).alias(f"{prefix}_mediana"),
        F.min(v).alias(f"{prefix}_min"),
        F.max(v).alias(f"{prefix}_max"),
    ]


def _fill(columns: list[str]) -> list[Column]:
    out = []
    for c in columns:
        if c == RELEASE:
            out.append(F.col(RELEASE))
        elif c.endswith("_media") or c.endswith("_mediana"):
            out.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        else:
            out.append(F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c))
    return out


def _for_releases(figures: DataFrame, releases: DataFrame | None, columns: list[str]) -> DataFrame:
    """Keep one row per requested release; a release with no report rows gets
    zero totals and zero distributions."""
    if releases is not None:
        figures = releases.select(RELEASE).distinct().join(figures, RELEASE, "left")
    return figures.select(*_fill(columns))


def release_totals(report: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """The five manifest totals per release."""
    figures = report.groupBy(RELEASE).agg(*_total_aggregates())
    return _for_releases(figures, releases, [RELEASE, *TOTAL_METRICS])


def release_distributions(report: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """Mean, exact median, minimum and maximum of positive street and house
    number counts per municipality; 0 when a release has no positive value."""
    figures = report.groupBy(RELEASE).agg(
        *_distribution_aggregates("num_strade", "strade"),
        *_distribution_aggregates("num_civici", "civici"),
    )
    columns = [RELEASE, *(flat for flat, _, _ in DISTRIBUTION_FIELDS)]
    return _for_releases(figures, releases, columns)


def release_summary(report: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """Totals and distributions in one aggregation over the report."""
    figures = report.groupBy(RELEASE).agg(
        *_total_aggregates(),
        *_distribution_aggregates("num_strade", "strade"),
        *_distribution_aggregates("num_civici", "civici"),
    )
    return _for_releases(figures, releases, SUMMARY_COLUMNS)


def coverage_report(summary: DataFrame) -> DataFrame:
    """Located house numbers and covered municipalities, as counts and
    unrounded percentages; a percentage is null when its whole is 0."""
    return summary.select(
        RELEASE,
        "tot_comuni",
        "comuni_con_civici_georef",
        percent("comuni_con_civici_georef", "tot_comuni").alias("perc_comuni_georef"),
        "tot_civici",
        "tot_civici_con_coord",
        percent("tot_civici_con_coord", "tot_civici").alias("perc_civici_con_coord"),
    )


_COUNT_FIGURES = [*TOTAL_METRICS, "strade_min", "strade_max", "civici_min", "civici_max"]
_TWO_DECIMAL_FIGURES = ["strade_media", "civici_media", "perc_civici_con_coord", "perc_comuni_georef"]
_NO_DECIMAL_FIGURES = ["strade_mediana", "civici_mediana"]


def formatted_summary(summary: DataFrame) -> DataFrame:
    """One row per release and figure with its printed text. Counts carry
    thousands separators, means and percentages two decimals, medians none.
    A null percentage has no row."""
    wide = summary.join(coverage_report(summary).select(RELEASE, "perc_civici_con_coord", "perc_comuni_georef"), RELEASE)
    texts = (
        [format_count(f).alias(f) for f in _COUNT_FIGURES]
        + [format_two_decimals(f).alias(f) for f in _TWO_DECIMAL_FIGURES]
        + [format_no_decimals(f).alias(f) for f in _NO_DECIMAL_FIGURES]
    )
    figures = _COUNT_FIGURES + _TWO_DECIMAL_FIGURES + _NO_DECIMAL_FIGURES
    return (
        wide.select(RELEASE, *texts)
        .unpivot(RELEASE, figures, "figure", "text")
        .where(F.col("text").isNotNull())
    )


def metrics_long(totals: DataFrame, value_name: str = "valore") -> DataFrame:
    """The five totals as rows, with their 1-based position in the manifest."""
    order = F.array(*(F.lit(m) for m in TOTAL_METRICS))
    return (
        totals.select(RELEASE, *TOTAL_METRICS)
        .unpivot(RELEASE, TOTAL_METRICS, "metrica", value_name)
        .select(
            RELEASE,
            F.array_position(order, F.col("metrica")).cast("int").alias("ordinal"),
            "metrica",
            F.col(value_name).cast("long").alias(value_name),
        )
    )
