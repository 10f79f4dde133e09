"""Access to the stored tables of a register folder.

A register folder holds one Parquet table per name: ``address_rows``,
``street_rows``, ``delivered_lines``, ``registry_entries``,
``saved_manifests`` and ``report_listing``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civispark.sources.release_store import read_release

TABLE_NAMES = (
    "address_rows",
    "street_rows",
    "delivered_lines",
    "registry_entries",
    "saved_manifests",
    "report_listing",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table; columns and filters are pruned by the optimizer.

    A table may be a single Parquet file or a folder partitioned by release
    (``release=<label>``); either way ``release`` comes back as text.
    """
    return read_release(spark, table_path(root, name))


def addresses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "address_rows")


def streets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "street_rows")


def registry(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_entries")


def delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "delivered_lines")


def saved_manifests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "saved_manifests")


def report_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_listing")
