"""CSV exports of the report, the ranking and the comparison.

Each export is first built as text lines (release, line_no, line), so its
content can be checked as data, then written as one named file per release,
since a release's report or ranking has one row per municipality.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civispark.functions.csvtext import csv_line
from civispark.operators.ranking import ranking_order
from civispark.schemas import COMPARISON_COLUMNS, MUNICIPALITY, RANKING_COLUMNS, RELEASE, REPORT_COLUMNS

REPORT_PREFIX = "report_comuni_"
RANKING_PREFIX = "comuni_con_civici_georeferenziati_"


def csv_lines(rows: DataFrame, columns: list[str], order: list[Column], labels: DataFrame | None = None) -> DataFrame:
    """Header plus data lines per release, numbered from 1 (the header), in
    ``order`` within each release. ``labels`` (one row per release) gives a
    header to releases without rows too."""
    labels = rows.select(RELEASE).distinct() if labels is None else labels.select(RELEASE).distinct()
    header = labels.select(RELEASE, F.lit(1).cast("long").alias("line_no"), F.lit(",".join(columns)).alias("line"))
    numbered = rows.select(
        RELEASE,
        (F.row_number().over(Window.partitionBy(RELEASE).orderBy(*order)) + 1).cast("long").alias("line_no"),
        csv_line(*columns).alias("line"),
    )
    return header.unionByName(numbered)


def report_lines(report: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The report CSV of each release, ordered by municipality code."""
    return csv_lines(report, REPORT_COLUMNS, [F.asc(MUNICIPALITY)], labels)


def ranking_lines(ranking: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """The ranking CSV of each release, in ranking order."""
    return csv_lines(ranking, RANKING_COLUMNS, ranking_order(), labels)


def comparison_file_name(old: str, new: str) -> str:
    """Comparison files are named new-then-old."""
    return f"diff_{new}_vs_{old}.csv"


def comparison_lines(comparison: DataFrame, old: str, new: str) -> DataFrame:
    """The comparison CSV of two releases: header, then the five totals in
    manifest order."""
    name = comparison_file_name(old, new)
    header = comparison.sparkSession.range(1).select(
        F.lit(name).alias("file_name"), F.lit(1).cast("long").alias("line_no"), F.lit(",".join(COMPARISON_COLUMNS)).alias("line")
    )
    body = comparison.select(
        F.lit(name).alias("file_name"),
        (F.col("ordinal") + 1).cast("long").alias("line_no"),
        csv_line(*COMPARISON_COLUMNS).alias("line"),
    )
    return header.unionByName(body)


def _move_part_file(spark: SparkSession, written: str, path: str) -> None:
    """Rename the only part file in the folder ``written`` to ``path``, in place
    of an earlier file of that name."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    source = hadoop.Path(written)
    part = source.getFileSystem(conf).globStatus(hadoop.Path(source, "part-*"))[0].getPath()
    overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(part.toUri(), conf).rename(part, part.getFileSystem(conf).makeQualified(hadoop.Path(path)), overwrite)


def write_lines(lines: DataFrame, path: str, line_sep: str = "\n") -> None:
    """Write numbered lines as the text file ``path``, in line order.

    The file is written in a folder of its own beside ``path``, hidden from
    Spark's readers, and renamed when it is whole. So a stopped write leaves an
    earlier file as it was.
    """
    folder, name = path.rsplit("/", 1)
    written = f"{folder}/_{name}-{uuid.uuid4().hex}"
    (
        lines.select("line_no", "line")
        .repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.option("lineSep", line_sep)
        .text(written)
    )
    spark = lines.sparkSession
    _move_part_file(spark, written, path)
    own = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(written)
    own.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(own, True)


def write_per_release(
    lines: DataFrame, folder: str, prefix: str, line_sep: str = "\n", labels: list[str] | None = None
) -> list[str]:
    """Write each release's lines to ``folder/<prefix><release>.csv``; returns
    the paths written. Only the given releases (by default those present in
    ``lines``) are replaced."""
    if labels is None:
        labels = sorted(r[RELEASE] for r in lines.select(RELEASE).distinct().collect())
    paths = []
    for label in labels:
        target = f"{folder.rstrip('/')}/{prefix}{label}.csv"
        write_lines(lines.where(F.col(RELEASE) == label), target, line_sep)
        paths.append(target)
    return paths


def write_csv(
    rows: DataFrame, folder: str, prefix: str, columns: list[str], order: list[Column], line_sep: str = "\n"
) -> list[str]:
    """Write each release's rows as ``folder/<prefix><release>.csv``: a header
    and the rows in ``order``, comma-separated with CSV quoting."""
    return write_per_release(csv_lines(rows, columns, order), folder, prefix, line_sep)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files under a folder as (path, size, modified_at), paths relative to the
    folder's parent, read from file metadata only (contents are not read)."""
    base = folder.rstrip("/")
    name = base.rsplit("/", 1)[-1]
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select("path", "length", "modificationTime")
    )
    relative = F.concat(F.lit(name + "/"), F.regexp_extract("path", "^(?:file:)?" + re.escape(base) + "/(.*)$", 1))
    return listing.select(relative.alias("path"), F.col("length").alias("size"), F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of written text files back as (file_path, line) rows."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report CSV files written by ``write_per_release`` back as report rows.

    The release comes from the file name; an empty code field reads back as
    the empty string it was written from.
    """
    schema = "CODICE_COMUNE string, num_strade long, num_civici long, num_civici_con_coord long, CODICE_ISTAT string"
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(f"{folder.rstrip('/')}/{REPORT_PREFIX}*.csv")
    )
    label = F.regexp_extract(F.col("_metadata.file_path"), REPORT_PREFIX + r"([0-9]{8})\.csv$", 1)
    return rows.select(
        label.alias(RELEASE),
        MUNICIPALITY,
        "num_strade",
        "num_civici",
        "num_civici_con_coord",
        F.coalesce("CODICE_ISTAT", F.lit("")).alias("CODICE_ISTAT"),
    )
