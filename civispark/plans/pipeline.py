"""The release pipeline: ingest a delivery, then compute and write a
release's report, summary manifest, ranking and comparison.

Output layout under an output folder::

    store/addresses/release=<r>/       accepted house-number rows (Parquet)
    store/streets/release=<r>/         accepted street rows with source_line
    store/quarantine/release=<r>/      rejected lines with file and line number
    store/ingest_log/release=<r>/      one row per ingested file
    report/report_comuni_<r>.csv/                       municipality report
    report/comuni_con_civici_georeferenziati_<r>.csv/   ranking
    metadata/stats_<r>.json/           manifest, written last
    comparisons/diff_<new>_vs_<old>.csv/

A resumable ingest keeps the same stores with a ``_by_file`` suffix,
partitioned by (release, file_name), and a log of completed files.

Every write replaces only the releases processed. Aggregations group by
release, so processing many releases at once gives the same rows as
processing each alone.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civispark.operators import releases as rel
from civispark.operators.ranking import georeferenced_ranking
from civispark.operators.report import municipality_report
from civispark.operators.sizing import broadcast_if_small
from civispark.operators.summary import release_summary
from civispark.schemas import RELEASE, SOURCE_LINE, SUMMARY_COLUMNS, TOTAL_METRICS
from civispark.sources import delivered as dl
from civispark.sources import exports
from civispark.sources.manifests import nest_manifest, processed_at, write_manifest
from civispark.sources.release_store import read_release, replace_releases, write_release

LOG = logging.getLogger(__name__)


class DeliveryError(ValueError):
    """A delivery fails validation; the message names the file."""


def _paths(out: str) -> dict[str, str]:
    out = out.rstrip("/")
    return {
        "addresses": f"{out}/store/addresses",
        "streets": f"{out}/store/streets",
        "quarantine": f"{out}/store/quarantine",
        "log": f"{out}/store/ingest_log",
        "report": f"{out}/report",
        "metadata": f"{out}/metadata",
        "comparisons": f"{out}/comparisons",
    }


def check_delivery(lines: DataFrame, file_headers: DataFrame | None = None) -> list[str]:
    """Validate a delivery; raise DeliveryError naming the first bad file.

    Returns the release labels of the delivery.
    """
    checks = dl.validate_inputs(lines, file_headers).orderBy("file_name").collect()
    if not checks:
        raise DeliveryError("the delivery holds no files")
    for c in checks:
        if c["kind"] == "unknown":
            raise DeliveryError(f"{c['file_name']}: not a house-number or street file")
        if not c["label_ok"]:
            raise DeliveryError(f"{c['file_name']}: release label {c['release']!r} is not 8 digits")
        if c["missing_columns"]:
            raise DeliveryError(f"{c['file_name']}: missing required columns {', '.join(c['missing_columns'])}")
        if not c["partner_present"]:
            other = "street" if c["kind"] == "addresses" else "house-number"
            raise DeliveryError(f"{c['file_name']}: no {other} file for release {c['release']}")
    return sorted({c["release"] for c in checks})


def street_source_lines(lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Offset of each street file within its release, so that
    ``offset + line_no`` numbers street lines in file order (file name, then
    line number) across the volumes of a release. One row per file."""
    sizes = lines.groupBy("file_name").agg(F.max("line_no").alias("_lines"))
    files = file_headers.where(F.col("kind") == "streets").select("file_name", RELEASE).join(sizes, "file_name")
    earlier = Window.partitionBy(RELEASE).orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file_name", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset"))


def delivery_outputs(
    lines: DataFrame, file_headers: DataFrame, street_offsets: DataFrame | None = None
) -> dict[str, DataFrame]:
    """Accepted addresses, accepted streets (with source_line) and rejected
    lines of a delivery, each parsing only the files it needs. A part of a
    delivery needs the ``street_offsets`` of the whole."""
    kinds = {k: file_headers.where(F.col("kind") == k) for k in ("addresses", "streets")}
    addresses = dl.accepted_rows(dl.parse_lines(lines, kinds["addresses"]), dl.header_names(file_headers, "addresses"), file_headers)
    street_text = dl.accepted_rows(dl.parse_lines(lines, kinds["streets"]), dl.header_names(file_headers, "streets"), file_headers)
    offsets = broadcast_if_small(street_offsets or street_source_lines(lines, file_headers))
    streets = (
        street_text.select(
            *(dl.typed(c, dl.STREET_TYPES[c]) if c in dl.STREET_TYPES else F.col(c) for c in street_text.columns)
        )
        .join(offsets, "file_name", "left")
        .withColumn(SOURCE_LINE, (F.coalesce("_offset", F.lit(0)) + F.col("line_no")).cast("long"))
        .drop("_offset")
    )
    rejected = dl.rejected_lines(dl.parse_lines(lines, file_headers)).join(
        broadcast_if_small(file_headers.select("file_name", RELEASE)), "file_name"
    )
    return {"addresses": addresses, "streets": streets, "quarantine": rejected}


def stored_log(
    spark: SparkSession,
    paths: dict[str, str],
    file_headers: DataFrame,
    labels: list[str],
    files: list[str] | None = None,
) -> DataFrame:
    """Per-file log counted from what was stored: accepted rows of each file
    and its rejected lines; ``files`` limits the count to those files."""
    counted = None
    for kind in ("addresses", "streets", "quarantine"):
        stored = _stored(spark, paths[kind], labels)
        if files is not None:
            stored = stored.where(F.col("file_name").isin(files))
        stored = stored.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
        stored = stored.withColumn("_output", F.lit("rejected" if kind == "quarantine" else "rows"))
        counted = stored if counted is None else counted.unionByName(stored)
    per_file = counted.groupBy("file_name").agg(
        F.sum(F.when(F.col("_output") == "rows", F.col("_n"))).alias("rows"),
        F.sum(F.when(F.col("_output") == "rejected", F.col("_n"))).alias("rejected"),
    )
    return (
        file_headers.select("file_name", RELEASE, "kind")
        .join(per_file, "file_name", "left")
        .select(
            "file_name",
            RELEASE,
            "kind",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
            F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        )
    )


def ingest_release(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Validate, parse and store a delivery; returns the per-file log
    (file_name, release, kind, rows, rejected).

    Headers are parsed once and validated before anything is written. Each
    output is written straight from the lines, parsing only the files it
    needs, and replaces only the delivered releases (a release with no rows
    for an output, say no rejected line, has that output emptied). The log is
    counted from the stored outputs and written last.
    """
    paths = _paths(out)
    file_headers = dl.headers(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = check_delivery(lines, file_headers)
        outputs = delivery_outputs(lines, file_headers)
        for name in ("addresses", "streets", "quarantine"):
            replace_releases(outputs[name], paths[name], labels)
        replace_releases(stored_log(spark, paths, file_headers, labels), paths["log"], labels)
    finally:
        file_headers.unpersist()
    return read_release(spark, paths["log"], labels).select("file_name", RELEASE, "kind", "rows", "rejected")


def ingest_resumable(
    spark: SparkSession, lines: DataFrame, out: str, files_per_batch: int = 1, stop_after: int | None = None
) -> DataFrame:
    """Ingest a delivery file by file, so a stopped run can be restarted.

    Each batch of files is written partitioned by (release, file_name), then
    recorded in the ingest log; a restart skips logged files and rewrites any
    file whose batch did not finish, replacing its partial partitions (the same
    lines give the same partitions). Readers see only logged files.
    ``stop_after`` ends the run after that many batches, as an interruption
    would.

    Returns the log of completed files.
    """
    paths = {k: v + "_by_file" for k, v in _paths(out).items()}
    all_headers = dl.headers(lines).persist(StorageLevel.MEMORY_AND_DISK)
    offsets = street_source_lines(lines, all_headers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = check_delivery(lines, all_headers)
        done = {r["file_name"] for r in _ingest_log(spark, paths["log"]).select("file_name").collect()}
        names = sorted(r["file_name"] for r in all_headers.select("file_name").collect())
        pending = [n for n in names if n not in done]
        batches = [pending[i : i + files_per_batch] for i in range(0, len(pending), files_per_batch)]
        for count, batch in enumerate(batches):
            if stop_after is not None and count >= stop_after:
                break
            batch_headers = all_headers.where(F.col("file_name").isin(batch))
            outputs = delivery_outputs(lines.where(F.col("file_name").isin(batch)), batch_headers, offsets)
            for name in ("addresses", "streets", "quarantine"):
                write_release(outputs[name], paths[name], extra_partitions=("file_name",))
            stored_log(spark, paths, batch_headers, labels, files=batch).write.mode("append").parquet(paths["log"])
    finally:
        all_headers.unpersist()
        offsets.unpersist()
    return _ingest_log(spark, paths["log"]).where(F.col(RELEASE).isin(labels))


def _stored(spark: SparkSession, path: str, labels: list[str]) -> DataFrame:
    """Stored rows of the given releases, or none when nothing is stored yet."""
    try:
        return read_release(spark, path, labels).select("file_name")
    except AnalysisException as err:
        if err.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], "file_name string")


def _ingest_log(spark: SparkSession, path: str) -> DataFrame:
    """The ingest log, or an empty one when no file has been completed yet."""
    schema = "file_name string, release string, kind string, rows bigint, rejected bigint"
    try:
        return spark.read.schema(schema).parquet(path)  # a stopped first write can leave a folder without files
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def completed_rows(spark: SparkSession, out: str, kind: str) -> DataFrame:
    """Stored rows of a resumable ingest, limited to files in its log."""
    paths = {k: v + "_by_file" for k, v in _paths(out).items()}
    log = spark.read.parquet(paths["log"]).select("file_name")
    return read_release(spark, paths[kind]).join(log, "file_name", "left_semi")


def _figures_for(figures: DataFrame, summary: DataFrame) -> DataFrame:
    """Figures of every release, the freshly computed summary taking the place
    of any older figures of the same release."""
    older = figures.select(*SUMMARY_COLUMNS).join(summary.select(RELEASE), RELEASE, "left_anti")
    return older.unionByName(summary.select(*SUMMARY_COLUMNS))


def process_releases(
    spark: SparkSession,
    streets: DataFrame,
    addresses: DataFrame,
    registry: DataFrame | None,
    other_figures: DataFrame | None,
    out: str,
    releases: list[str],
    now: str | None = None,
) -> DataFrame:
    """Report, summary, ranking, comparison and manifest for ``releases``.

    ``other_figures`` are summary-shaped rows of releases known from earlier
    runs or saved manifests; each processed release is compared with the
    greatest earlier label among all releases with figures. The manifest of a
    release is written after its other outputs.

    Returns one row per release: report_rows, ranking_rows, previous_release,
    delta_civici.
    """
    paths = _paths(out)
    wanted = F.col(RELEASE).isin(releases)
    labels = spark.createDataFrame([(r,) for r in releases], f"{RELEASE} string")
    report = municipality_report(streets.where(wanted), addresses.where(wanted)).persist(StorageLevel.MEMORY_AND_DISK)
    persisted = [report]
    try:
        exports.write_per_release(
            exports.report_lines(report, labels), paths["report"], exports.REPORT_PREFIX, labels=releases
        )
        summary = release_summary(report, labels).persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(summary)
        report_rows = report.groupBy(RELEASE).agg(F.count(F.lit(1)).alias("report_rows"))

        ranking_rows = None
        if registry is None:
            LOG.warning("no registry given: skipping the ranking of releases %s", ", ".join(releases))
        else:
            ranking = georeferenced_ranking(addresses.where(wanted), registry, ordered=False).persist(
                StorageLevel.MEMORY_AND_DISK
            )
            exports.write_per_release(
                exports.ranking_lines(ranking, labels), paths["report"], exports.RANKING_PREFIX, labels=releases
            )
            ranking_rows = ranking.groupBy(RELEASE).agg(F.count(F.lit(1)).alias("ranking_rows"))
            persisted.append(ranking)

        figures = summary if other_figures is None else _figures_for(other_figures, summary)
        figures = figures.persist(StorageLevel.MEMORY_AND_DISK)
        persisted.append(figures)
        previous = rel.previous_releases(figures.select(RELEASE), labels).select(
            RELEASE, F.col("previous_earlier").alias("previous_release")
        )
        pairs = previous.where(F.col("previous_release").isNotNull()).collect()
        for pair in pairs:
            old, new = pair["previous_release"], pair[RELEASE]
            comparison = rel.compare_releases(figures, old, new, check=False)
            exports.write_lines(
                exports.comparison_lines(comparison, old, new),
                f"{paths['comparisons']}/{exports.comparison_file_name(old, new)}",
                "\r\n",
            )

        manifest = nest_manifest(summary, processed_at(now))
        for label in releases:
            write_manifest(manifest, label, f"{paths['metadata']}/stats_{label}.json")

        old_civici = figures.select(F.col(RELEASE).alias("previous_release"), F.col("tot_civici").alias("_old"))
        result = (
            labels.join(report_rows, RELEASE, "left")
            .join(previous, RELEASE, "left")
            .join(summary.select(RELEASE, F.col("tot_civici").alias("_new")), RELEASE, "left")
            .join(old_civici, "previous_release", "left")
        )
        if ranking_rows is not None:
            result = result.join(ranking_rows, RELEASE, "left")
        else:
            result = result.withColumn("ranking_rows", F.lit(None).cast("long"))
        collected = result.select(
            RELEASE,
            F.coalesce("report_rows", F.lit(0)).cast("long").alias("report_rows"),
            F.coalesce("ranking_rows", F.lit(0) if registry is not None else F.lit(None)).cast("long").alias("ranking_rows"),
            "previous_release",
            (F.col("_new") - F.col("_old")).cast("long").alias("delta_civici"),
        ).collect()
    finally:
        for df in persisted:
            df.unpersist()
    return spark.createDataFrame(
        collected, "release string, report_rows bigint, ranking_rows bigint, previous_release string, delta_civici bigint"
    )


def run_release(
    spark: SparkSession,
    lines: DataFrame,
    out: str,
    registry: DataFrame | None,
    other_figures: DataFrame | None,
    now: str | None = None,
) -> DataFrame:
    """Ingest a delivery and process its release end to end.

    Returns one row per output written: addresses, streets (accepted lines),
    report (rows), manifest (1), ranking (rows; absent without a registry) and
    comparison (5; absent without a previous release).
    """
    log = ingest_release(spark, lines, out).collect()
    labels = sorted({r[RELEASE] for r in log})
    paths = _paths(out)
    streets = read_release(spark, paths["streets"], labels)
    addresses = read_release(spark, paths["addresses"], labels)
    result = process_releases(spark, streets, addresses, registry, other_figures, out, labels, now).collect()
    counts: dict[str, int] = {}
    for r in log:
        counts[r["kind"]] = counts.get(r["kind"], 0) + r["rows"]
    rows = [("addresses", counts.get("addresses", 0)), ("streets", counts.get("streets", 0))]
    rows.append(("report", sum(r["report_rows"] for r in result)))
    rows.append(("manifest", len(result)))
    if registry is not None:
        rows.append(("ranking", sum(r["ranking_rows"] or 0 for r in result)))
    compared = [r for r in result if r["previous_release"] is not None]
    if compared:
        rows.append(("comparison", len(TOTAL_METRICS) * len(compared)))
    return spark.createDataFrame(rows, "output string, rows bigint")
