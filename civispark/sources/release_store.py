"""Release-partitioned Parquet tables.

Writing replaces only the releases written (dynamic partition overwrite), and
reading declares ``release`` as text, since partition discovery would
otherwise turn the label into a number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civispark.schemas import RELEASE

#: Files that a task writes at once, and the bytes that each holds back before it writes them.
OPEN_FILES, ROW_GROUP = 8, 32 << 20
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def write_release(
    df: DataFrame,
    path: str,
    clear: list[str] | None = None,
    compression: str = "snappy",
    extra_partitions: tuple[str, ...] = (),
) -> None:
    """Write every row and column, partitioned by release, replacing only the
    releases present in ``df``.

    Rows are written by the tasks that hold them, so one large release is
    spread over many tasks and files. A task keeps a file open for each of its
    first ``OPEN_FILES`` partitions and sorts only the rows of any further ones, so its
    memory does not grow with the rows it writes. Dynamic overwrite only replaces
    partitions that receive rows, so each release in ``clear`` (one with no
    rows to write) is replaced by an empty partition.
    """
    conf = df.sparkSession.conf
    before = conf.get(_WRITERS)
    conf.set(_WRITERS, str(OPEN_FILES))
    try:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", compression)
            .option("parquet.block.size", ROW_GROUP)
            .partitionBy(RELEASE, *extra_partitions)
            .parquet(path)
        )
    finally:
        conf.set(_WRITERS, before)
    for label in clear or []:
        empty = df.where(F.lit(False)).drop(RELEASE, *extra_partitions)
        empty.write.mode("overwrite").option("compression", compression).parquet(f"{path}/{RELEASE}={label}")


def replace_releases(df: DataFrame, path: str, releases: list[str], compression: str = "snappy") -> None:
    """Replace the given releases with the rows of ``df``.

    Each release is written straight into its own partition folder, replacing
    that folder only, so a release without rows ends up empty rather than
    keeping older rows, and other releases are untouched. Writing one folder
    needs no sort of the rows by partition; a delivery usually holds a
    single release, so this is one pass over ``df``.
    """
    for label in releases:
        (
            df.where(F.col(RELEASE) == label)
            .drop(RELEASE)
            .write.mode("overwrite")
            .option("compression", compression)
            .parquet(f"{path}/{RELEASE}={label}")
        )


def read_release(spark: SparkSession, path: str, releases: list[str] | None = None) -> DataFrame:
    """Scan a release-partitioned table with ``release`` as text; a list of
    releases prunes the partitions read."""
    inferred = spark.read.parquet(path).schema
    if RELEASE not in inferred.fieldNames() or isinstance(inferred[RELEASE].dataType, T.StringType):
        df = spark.read.parquet(path)
        return df if releases is None else df.where(F.col(RELEASE).isin(list(releases)))
    schema = T.StructType(
        [T.StructField(f.name, T.StringType(), True) if f.name == RELEASE else f for f in inferred.fields]
    )
    df = spark.read.schema(schema).parquet(path)
    if releases is not None:
        df = df.where(F.col(RELEASE).isin(list(releases)))
    return df
