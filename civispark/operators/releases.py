"""Releases compared with one another: which release comes before which, the
figures of every release, two-release comparisons and the full history.

A release's figures come from its summary when its rows are stored, otherwise
from its latest saved manifest. All comparisons read only these figures, one
row per release, never the underlying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civispark.functions.formatting import format_change
from civispark.functions.labels import release_from_report_path
from civispark.operators.summary import metrics_long
from civispark.schemas import RELEASE, SUMMARY_COLUMNS


class MissingReleaseError(LookupError):
    """A requested release has neither stored rows nor a saved manifest."""


def release_catalog(listing: DataFrame, folder: str = "report", path: str = "path") -> DataFrame:
    """Releases with a report file directly in ``folder``, with the number of
    counting files (zero-byte files count)."""
    label = release_from_report_path(F.col(path), folder)
    return (
        listing.select(label.alias(RELEASE))
        .where(F.col(RELEASE).isNotNull())
        .groupBy(RELEASE)
        .agg(F.count(F.lit(1)).alias("files"))
    )


def previous_releases(candidates: DataFrame, current: DataFrame) -> DataFrame:
    """For each current release: the greatest candidate strictly earlier
    (``previous_earlier``) and the greatest candidate other than itself
    (``previous_any``), which may be later.

    The input is one row per release label, a list that grows by one row per
    release, so the running maxima run over a short sorted list and no pairs
    of releases are formed.
    """
    labels = (
        candidates.select(RELEASE, F.lit(True).alias("is_candidate"))
        .unionByName(current.select(RELEASE, F.lit(False).alias("is_candidate")))
        .groupBy(RELEASE)
        .agg(F.max("is_candidate").alias("is_candidate"))
    )
    is_current = current.select(RELEASE).distinct().withColumn("_current", F.lit(True))
    ordered = Window.orderBy(RELEASE)
    candidate_label = F.when(F.col("is_candidate"), F.col(RELEASE))
    before = F.max(candidate_label).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    after = F.max(candidate_label).over(ordered.rowsBetween(1, Window.unboundedFollowing))
    chosen = labels.select(
        RELEASE,
        before.alias("previous_earlier"),
        F.greatest(before, after).alias("previous_any"),
    )
    return chosen.join(is_current, RELEASE, "inner").select(RELEASE, "previous_earlier", "previous_any")


def release_figures(table_summary: DataFrame, manifest_figures: DataFrame) -> DataFrame:
    """Figures of every release: the computed summary for releases with stored
    rows, the latest saved manifest for the others."""
    computed = table_summary.select(*SUMMARY_COLUMNS).withColumn("source", F.lit("tables"))
    saved = (
        manifest_figures.join(table_summary.select(RELEASE), RELEASE, "left_anti")
        .select(*SUMMARY_COLUMNS)
        .withColumn("source", F.lit("manifest"))
    )
    return computed.unionByName(saved)


def require_releases(figures: DataFrame, labels: list[str]) -> None:
    """Raise MissingReleaseError naming the first label without figures."""
    wanted = sorted(set(labels))
    found = {r[RELEASE] for r in figures.where(F.col(RELEASE).isin(wanted)).select(RELEASE).distinct().collect()}
    for label in labels:
        if label not in found:
            raise MissingReleaseError(f"no figures for release {label}: neither stored rows nor a saved manifest")


def compare_releases(figures: DataFrame, old: str, new: str, check: bool = True) -> DataFrame:
    """Five rows, one per total in manifest order: old value, new value and
    the signed change (new minus old)."""
    if check:
        require_releases(figures, [old, new])
    long = metrics_long(figures.where(F.col(RELEASE).isin(old, new)), "value")
    o = long.where(F.col(RELEASE) == old).select("ordinal", "metrica", F.col("value").alias("vecchia"))
    n = long.where(F.col(RELEASE) == new).select("metrica", F.col("value").alias("nuova"))
    return o.join(n, "metrica").select(
        "ordinal", "metrica", "vecchia", "nuova", (F.col("nuova") - F.col("vecchia")).alias("delta")
    )


def compare_means(figures: DataFrame, old: str, new: str, check: bool = True) -> DataFrame:
    """Mean streets and mean house numbers per municipality of two releases."""
    if check:
        require_releases(figures, [old, new])
    means = figures.where(F.col(RELEASE).isin(old, new)).select(
        RELEASE,
        F.col("strade_media").alias("strade_per_comune"),
        F.col("civici_media").alias("civici_per_comune"),
    )
    long = means.unpivot(RELEASE, ["strade_per_comune", "civici_per_comune"], "metrica", "value")
    o = long.where(F.col(RELEASE) == old).select("metrica", F.col("value").alias("vecchia"))
    n = long.where(F.col(RELEASE) == new).select("metrica", F.col("value").alias("nuova"))
    return o.join(n, "metrica").select("metrica", "vecchia", "nuova")


def release_history(figures: DataFrame) -> DataFrame:
    """Every release compared with the one just before it in label order, one
    row per release and total; the first release has no rows."""
    long = metrics_long(figures, "nuova")
    by_metric = Window.partitionBy("metrica").orderBy(RELEASE)
    return (
        long.withColumn("previous_release", F.lag(RELEASE).over(by_metric))
        .withColumn("vecchia", F.lag("nuova").over(by_metric))
        .where(F.col("previous_release").isNotNull())
        .select(
            RELEASE,
            "metrica",
            "previous_release",
            "vecchia",
            "nuova",
            (F.col("nuova") - F.col("vecchia")).alias("delta"),
        )
    )


def format_changes(history: DataFrame) -> DataFrame:
    """Each change of a total as ``old → new (signed delta)`` text."""
    return history.select(RELEASE, "metrica", format_change("vecchia", "nuova").alias("change_text"))
