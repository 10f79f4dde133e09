"""The municipality report: streets, house numbers and located house numbers
per release and municipality, with the statistical code of its first street.

Null municipality codes are left out, and every row counts, repeats included.
Both sides are aggregated before they are joined, each with partial
(map-side) aggregation, so a municipality holding a large share of the rows
never reaches a single task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civispark.functions.coordinates import has_coordinates
from civispark.schemas import ISTAT, MUNICIPALITY, RELEASE, SOURCE_LINE, require_columns

KEY = [RELEASE, MUNICIPALITY]


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col(MUNICIPALITY).isNotNull())


def street_counts(streets: DataFrame) -> DataFrame:
    """``num_strade``: street rows per release and non-null municipality code."""
    require_columns(streets, KEY, "streets")
    return _keyed(streets).groupBy(*KEY).agg(F.count(F.lit(1)).alias("num_strade"))


def address_counts(addresses: DataFrame) -> DataFrame:
    """``num_civici`` and ``num_civici_con_coord`` (report rule) per release and
    non-null municipality code, in one pass over the rows."""
    require_columns(addresses, KEY, "addresses")
    return (
        _keyed(addresses)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("num_civici"),
            F.count_if(has_coordinates()).alias("num_civici_con_coord"),
        )
    )


def first_code(streets: DataFrame, order: str = SOURCE_LINE) -> DataFrame:
    """The statistical code on each municipality's first street line in file
    order, exactly as stored (null stays null)."""
    require_columns(streets, [*KEY, ISTAT, order], "streets")
    return _keyed(streets).groupBy(*KEY).agg(F.min_by(ISTAT, order).alias(ISTAT))


def _street_side(streets: DataFrame, order: str) -> DataFrame:
    """Street count and first code in one aggregation."""
    return (
        _keyed(streets)
        .groupBy(*KEY)
        .agg(
            F.count(F.lit(1)).alias("num_strade"),
            F.min_by(ISTAT, order).alias("first_istat"),
        )
    )


def municipality_keys(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct non-null municipality codes per release, with where they occur."""
    s = _keyed(streets).select(*KEY).distinct().withColumn("in_streets", F.lit(True))
    a = _keyed(addresses).select(*KEY).distinct().withColumn("in_addresses", F.lit(True))
    return s.join(a, KEY, "full").select(
        *KEY,
        F.coalesce("in_streets", F.lit(False)).alias("in_streets"),
        F.coalesce("in_addresses", F.lit(False)).alias("in_addresses"),
    )


def municipality_report(streets: DataFrame, addresses: DataFrame, order: str = SOURCE_LINE) -> DataFrame:
    """One row per release and municipality occurring in either table.

    Columns: release, CODICE_COMUNE, num_strade, num_civici,
    num_civici_con_coord, CODICE_ISTAT. Absent counts are 0; the code is ''
    when the first street line has none or the municipality has no streets.
    """
    require_columns(streets, [*KEY, ISTAT, order], "streets")
    require_columns(addresses, KEY, "addresses")
    joined = _street_side(streets, order).join(address_counts(addresses), KEY, "full")
    return joined.select(
        RELEASE,
        MUNICIPALITY,
        F.coalesce("num_strade", F.lit(0)).cast("long").alias("num_strade"),
        F.coalesce("num_civici", F.lit(0)).cast("long").alias("num_civici"),
        F.coalesce("num_civici_con_coord", F.lit(0)).cast("long").alias("num_civici_con_coord"),
        F.coalesce("first_istat", F.lit("")).alias(ISTAT),
    )


def release_labels(*tables: DataFrame) -> DataFrame:
    """Distinct release labels occurring in any of the tables."""
    labels = None
    for t in tables:
        part = t.select(RELEASE)
        labels = part if labels is None else labels.unionByName(part)
    return labels.distinct()


def release_row_counts(streets: DataFrame, addresses: DataFrame) -> DataFrame:
    """Physical row counts per release, and those with a null municipality code."""
    a = addresses.groupBy(RELEASE).agg(
        F.count(F.lit(1)).alias("address_rows_total"),
        F.count_if(F.col(MUNICIPALITY).isNull()).alias("address_null_code"),
    )
    s = streets.groupBy(RELEASE).agg(
        F.count(F.lit(1)).alias("street_rows_total"),
        F.count_if(F.col(MUNICIPALITY).isNull()).alias("street_null_code"),
    )
    return a.join(s, RELEASE, "full").select(
        RELEASE,
        *(
            F.coalesce(c, F.lit(0)).cast("long").alias(c)
            for c in ["address_rows_total", "address_null_code", "street_rows_total", "street_null_code"]
        ),
    )
