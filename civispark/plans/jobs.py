"""One function per job: each takes a session and the folder holding the
stored tables, and returns the job's result as a DataFrame.

Jobs that must write files (exports, ingest, release runs) write under a new
folder inside the session's shared checkpoint folder and return what they
wrote, read back or summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civispark import tables
from civispark.functions.coordinates import degrees, has_coordinates
from civispark.operators import approx, changes, directory, forecast, history, imputation, nearest, quality, ranking, registry, releases
from civispark.operators import report as rep
from civispark.operators import summary as summ
from civispark.plans import pipeline
from civispark.schemas import ADDRESS_ID, COORD_X, COORD_Y, RELEASE
from civispark.session import new_work_dir
from civispark.sources import delivered as dl
from civispark.sources import exports, history_store, manifests
from civispark.sources.release_store import read_release, write_release

# The delivered release, and the default pair of releases to compare.
DELIVERED_RELEASE = "20270104"
DEFAULT_OLD = "20251117"
DEFAULT_NEW = "20260119"
DEFAULT_READ = ["20260420", "20261012"]
RERUN_RELEASE = "20260420"


def _report(spark: SparkSession, root: str) -> DataFrame:
    return rep.municipality_report(tables.streets(spark, root), tables.addresses(spark, root))


def _releases(spark: SparkSession, root: str) -> DataFrame:
    return rep.release_labels(tables.streets(spark, root), tables.addresses(spark, root))


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return summ.release_summary(_report(spark, root), _releases(spark, root))


def _latest_manifests(spark: SparkSession, root: str) -> DataFrame:
    return manifests.latest_per_release(manifests.parse_manifests(tables.saved_manifests(spark, root)))


def _figures(spark: SparkSession, root: str) -> DataFrame:
    """Figures of every release: computed for table releases, saved otherwise."""
    return releases.release_figures(_summary(spark, root), manifests.manifest_figures(_latest_manifests(spark, root)))


# Report and its parts


def municipality_report(spark: SparkSession, root: str) -> DataFrame:
    """Streets, house numbers and located house numbers per municipality."""
    return _report(spark, root)


def street_counts(spark: SparkSession, root: str) -> DataFrame:
    return rep.street_counts(tables.streets(spark, root))


def address_counts(spark: SparkSession, root: str) -> DataFrame:
    return rep.address_counts(tables.addresses(spark, root))


def first_code(spark: SparkSession, root: str) -> DataFrame:
    return rep.first_code(tables.streets(spark, root))


def municipality_keys(spark: SparkSession, root: str) -> DataFrame:
    return rep.municipality_keys(tables.streets(spark, root), tables.addresses(spark, root))


def release_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return rep.release_row_counts(tables.streets(spark, root), tables.addresses(spark, root))


# Summary


def release_totals(spark: SparkSession, root: str) -> DataFrame:
    return summ.release_totals(_report(spark, root), _releases(spark, root))


def release_distributions(spark: SparkSession, root: str) -> DataFrame:
    return summ.release_distributions(_report(spark, root), _releases(spark, root))


def release_summary(spark: SparkSession, root: str) -> DataFrame:
    return _summary(spark, root)


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    return summ.coverage_report(_summary(spark, root))


def formatted_summary(spark: SparkSession, root: str) -> DataFrame:
    return summ.formatted_summary(_summary(spark, root))


def metrics_long(spark: SparkSession, root: str) -> DataFrame:
    return summ.metrics_long(release_totals(spark, root))


# Ranking and coordinates


def located_by_code(spark: SparkSession, root: str) -> DataFrame:
    return ranking.located_by_code(tables.addresses(spark, root))


def georeferenced_ranking(spark: SparkSession, root: str) -> DataFrame:
    return ranking.georeferenced_ranking(tables.addresses(spark, root), tables.registry(spark, root))


def coordinate_flags(spark: SparkSession, root: str) -> DataFrame:
    return ranking.coordinate_flags(tables.addresses(spark, root))


def municipality_coverage_ranking(spark: SparkSession, root: str) -> DataFrame:
    return ranking.municipality_coverage_ranking(_report(spark, root))


def coordinate_value_classes(spark: SparkSession, root: str) -> DataFrame:
    return quality.coordinate_value_classes(tables.addresses(spark, root))


# Registry


def resolve_merged_codes(spark: SparkSession, root: str) -> DataFrame:
    return registry.resolve_merged_codes(tables.registry(spark, root))


def located_by_current_code(spark: SparkSession, root: str) -> DataFrame:
    resolved = resolve_merged_codes(spark, root)
    return registry.located_by_current_code(tables.addresses(spark, root), resolved)


def province_coverage(spark: SparkSession, root: str) -> DataFrame:
    return registry.province_coverage(_report(spark, root), tables.registry(spark, root))


def unmatched_istat_codes(spark: SparkSession, root: str) -> DataFrame:
    return registry.unmatched_istat_codes(tables.addresses(spark, root), tables.registry(spark, root))


def registry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return registry.registry_duplicates(tables.registry(spark, root))


# Quality


def duplicate_address_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_rows(tables.addresses(spark, root))


def conflicting_istat_codes(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_istat_codes(tables.streets(spark, root))


def street_type_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.street_type_profile(tables.streets(spark, root))


def coordinate_outliers(spark: SparkSession, root: str) -> DataFrame:
    return quality.coordinate_outliers(tables.addresses(spark, root))


def addresses_without_street(spark: SparkSession, root: str) -> DataFrame:
    return quality.addresses_without_street(tables.addresses(spark, root), tables.streets(spark, root))


# Changes between releases


def street_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.street_changes(tables.streets(spark, root))


def municipality_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.municipality_changes(_report(spark, root), _releases(spark, root))


def address_changes(spark: SparkSession, root: str) -> DataFrame:
    return changes.address_changes(tables.addresses(spark, root))


# Approximate figures, forecast and imputation


def approx_distinct_addresses(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_addresses(tables.addresses(spark, root))


def approx_address_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_address_quantiles(_report(spark, root))


def approx_top_located(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_located(tables.addresses(spark, root))


def coverage_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast.coverage_forecast(_report(spark, root), _releases(spark, root), _figures(spark, root))


def coordinate_imputation(spark: SparkSession, root: str) -> DataFrame:
    return imputation.coordinate_imputation(tables.addresses(spark, root), tables.streets(spark, root))


def registry_without_addresses(spark: SparkSession, root: str) -> DataFrame:
    return quality.registry_without_addresses(tables.registry(spark, root), tables.addresses(spark, root))


def release_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.release_arrival_profile(tables.addresses(spark, root), tables.streets(spark, root))


# Manifests and release comparisons


def manifest_read(spark: SparkSession, root: str) -> DataFrame:
    return manifests.parse_manifests(tables.saved_manifests(spark, root))


def manifest_latest_per_release(spark: SparkSession, root: str) -> DataFrame:
    latest = _latest_manifests(spark, root)
    return latest.select("data_rilascio", "path", "data_elaborazione", *summ.TOTAL_METRICS)


def release_catalog(spark: SparkSession, root: str) -> DataFrame:
    return releases.release_catalog(tables.report_listing(spark, root))


def previous_release(spark: SparkSession, root: str) -> DataFrame:
    catalog = release_catalog(spark, root).select(RELEASE)
    current = catalog.unionByName(spark.createDataFrame([(DELIVERED_RELEASE,)], f"{RELEASE} string"))
    return releases.previous_releases(catalog, current)


def release_history(spark: SparkSession, root: str) -> DataFrame:
    return releases.release_history(_figures(spark, root))


def format_changes(spark: SparkSession, root: str) -> DataFrame:
    return releases.format_changes(release_history(spark, root))


def compare_releases(spark: SparkSession, root: str, old: str = DEFAULT_OLD, new: str = DEFAULT_NEW) -> DataFrame:
    return releases.compare_releases(_figures(spark, root), old, new)


def compare_means(spark: SparkSession, root: str, old: str = DEFAULT_OLD, new: str = DEFAULT_NEW) -> DataFrame:
    return releases.compare_means(_figures(spark, root), old, new)


# Delivered CSV files


def detect_delimiter(spark: SparkSession, root: str) -> DataFrame:
    return dl.detect_delimiter(tables.delivered_lines(spark, root))


def csv_text_scan(spark: SparkSession, root: str) -> DataFrame:
    return dl.csv_text_scan(tables.delivered_lines(spark, root), "addresses")


def csv_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    return dl.csv_typed_scan(tables.delivered_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    return dl.rejected_lines(dl.parse_lines(tables.delivered_lines(spark, root)))


def validate_release_inputs(spark: SparkSession, root: str) -> DataFrame:
    return dl.validate_inputs(tables.delivered_lines(spark, root))


def ingest_release(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "ingest")
    return pipeline.ingest_release(spark, tables.delivered_lines(spark, root), out)


def resume_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest stopped after the first file, then restarted; the stored rows
    are counted per source file."""
    out = new_work_dir(spark, "resume")
    lines = tables.delivered_lines(spark, root)
    pipeline.ingest_resumable(spark, lines, out, files_per_batch=1, stop_after=1)
    pipeline.ingest_resumable(spark, lines, out, files_per_batch=1)
    stored = pipeline.completed_rows(spark, out, "addresses").select("file_name").unionByName(
        pipeline.completed_rows(spark, out, "streets").select("file_name")
    )
    return stored.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))


# Release store and exports


def write_release_job(spark: SparkSession, root: str) -> DataFrame:
    """Store every release, store one of them again, and read the store back."""
    out = new_work_dir(spark, "store") + "/addresses"
    addresses = tables.addresses(spark, root)
    write_release(addresses, out)
    write_release(addresses.where(F.col(RELEASE) == RERUN_RELEASE), out)
    stored = read_release(spark, out)
    return stored.groupBy(RELEASE).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_coordinates()).alias("located_report"),
    )


def read_release_job(spark: SparkSession, root: str, labels: list[str] | None = None) -> DataFrame:
    labels = DEFAULT_READ if labels is None else labels
    return tables.addresses(spark, root).where(F.col(RELEASE).isin(labels))


def report_csv_export(spark: SparkSession, root: str) -> DataFrame:
    lines = exports.report_lines(_report(spark, root))
    exports.write_per_release(lines, new_work_dir(spark, "report"), exports.REPORT_PREFIX)
    return lines


def ranking_csv_export(spark: SparkSession, root: str) -> DataFrame:
    ranked = ranking.georeferenced_ranking(tables.addresses(spark, root), tables.registry(spark, root), ordered=False)
    lines = exports.ranking_lines(ranked)
    exports.write_per_release(lines, new_work_dir(spark, "ranking"), exports.RANKING_PREFIX)
    return lines


def comparison_csv_export(spark: SparkSession, root: str, old: str = DEFAULT_OLD, new: str = DEFAULT_NEW) -> DataFrame:
    lines = exports.comparison_lines(compare_releases(spark, root, old, new), old, new)
    folder = new_work_dir(spark, "comparisons")
    exports.write_lines(lines, f"{folder}/{exports.comparison_file_name(old, new)}", "\r\n")
    return lines


# End-to-end runs


def run_release(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "run")
    return pipeline.run_release(
        spark,
        tables.delivered_lines(spark, root),
        out,
        tables.registry(spark, root),
        _figures(spark, root),
    )


def backfill_all_releases(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "backfill")
    labels = sorted(r[RELEASE] for r in _releases(spark, root).collect())
    known = _figures(spark, root)
    return pipeline.process_releases(
        spark,
        tables.streets(spark, root),
        tables.addresses(spark, root),
        tables.registry(spark, root),
        known,
        out,
        labels,
    )


def rerun_release(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "rerun")
    labels = sorted(r[RELEASE] for r in _releases(spark, root).collect())
    known = _figures(spark, root)
    args = (tables.streets(spark, root), tables.addresses(spark, root), tables.registry(spark, root), known, out)
    pipeline.process_releases(spark, *args, labels)
    for _ in range(2):
        pipeline.process_releases(spark, *args, [RERUN_RELEASE])
    return exports.read_reports(spark, f"{out}/report")


# Directory and positions


def address_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every house number of each release with street, municipality, province and position."""
    return directory.address_directory(tables.addresses(spark, root), tables.streets(spark, root), tables.registry(spark, root))


def nearest_house_number(spark: SparkSession, root: str) -> DataFrame:
    """For each located house number of the new delivery, the nearest one in the newest stored release."""
    delivered = dl.csv_text_scan(tables.delivered_lines(spark, root), "addresses")
    points = delivered.select("file_name", "line_no", degrees(COORD_X, 180).alias("longitude"), degrees(COORD_Y, 90).alias("latitude"))
    addresses = tables.addresses(spark, root)
    newest = addresses.agg(F.max(RELEASE)).first()[0]
    places = directory.positions(addresses.where(F.col(RELEASE) == newest))
    return nearest.nearest(spark, points, places, ADDRESS_ID).select("file_name", "line_no", ADDRESS_ID, "distance_m")


def reissued_house_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that stayed from one release to the next while all their ids were replaced."""
    return changes.reissued_house_numbers(tables.addresses(spark, root))


def address_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the history of all releases but the newest, take that one in, and read the whole back."""
    addresses = tables.addresses(spark, root)
    newest = history.release_labels(addresses)[-1:]
    path = new_work_dir(spark, "history")
    earlier = addresses.where(~F.col(RELEASE).isin(newest))
    if not earlier.isEmpty():
        history_store.start_history(spark, path, earlier)
    history_store.extend_history(spark, path, addresses.where(F.col(RELEASE).isin(newest)))
    return history_store.read_history(spark, path)
