"""The address history as stored tables that take in one release at a time.

Under the history's folder, ``current/<release>`` holds the rows valid after that
release, and ``ended/<release>`` those that it ended. Taking in a release reads the
latest current rows, writes two new folders and touches no other: an interrupted
run can simply be repeated, and the history as of an earlier release stays readable.
``current`` folders before the latest can be deleted to save space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civispark.operators.history import VERSION, add_release, address_history, release_labels
from civispark.schemas import RELEASE
from civispark.session import stored


def _labels(spark: SparkSession, path: str, part: str) -> list[str]:
    """Releases whose folder under ``part`` was written completely."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(f"{path}/{part}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = files.globStatus(jvm.org.apache.hadoop.fs.Path(folder, "*/_SUCCESS"))
    return sorted(f.getPath().getParent().getName() for f in done or [])


def stored_releases(spark: SparkSession, path: str) -> list[str]:
    """Releases after which the history can be read, oldest first."""
    return _labels(spark, path, "current")


def start_history(spark: SparkSession, path: str, addresses: DataFrame) -> None:
    """Write the history of all releases in ``addresses`` to a new folder."""
    labels = release_labels(addresses)
    if not labels or stored_releases(spark, path):
        raise ValueError("no release to start from" if not labels else f"{path} already holds a history")
    history = stored(spark, address_history(addresses, labels), "history")
    history.where("valid_to is not null").write.mode("overwrite").parquet(f"{path}/ended/{labels[-1]}")
    history.where("valid_to is null").write.mode("overwrite").parquet(f"{path}/current/{labels[-1]}")


def extend_history(spark: SparkSession, path: str, addresses: DataFrame) -> None:
    """Take in the releases of ``addresses``, all newer than those stored, one by one."""
    for label in release_labels(addresses):
        known = stored_releases(spark, path)
        if known and label <= known[-1]:
            raise ValueError(f"release {label} is not newer than {known[-1]}")
        rows = addresses.where(F.col(RELEASE) == label)
        if not known:
            start_history(spark, path, rows)
            continue
        current, ended = add_release(spark.read.parquet(f"{path}/current/{known[-1]}"), rows, label)
        ended.write.mode("overwrite").parquet(f"{path}/ended/{label}")
        current.write.mode("overwrite").parquet(f"{path}/current/{label}")


def read_history(spark: SparkSession, path: str, after: str | None = None) -> DataFrame:
    """The whole history, or as it stood after an earlier release."""
    last = after or stored_releases(spark, path)[-1]
    parts = [f"{path}/ended/{label}" for label in _labels(spark, path, "ended") if label <= last]
    return spark.read.parquet(f"{path}/current/{last}", *parts).select(*VERSION, "valid_from", "valid_to")
