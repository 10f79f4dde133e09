"""Checks on the delivered data: repeated rows, conflicting codes, the text
found in coordinate fields, and house numbers pointing to no street."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civispark.functions.coordinates import coordinate_class, coordinate_value
from civispark.operators.sizing import broadcast_if_small
from civispark.schemas import ADDRESS_ID, COORD_X, COORD_Y, ISTAT, MUNICIPALITY, RELEASE, SOURCE_LINE, STREET_ID


def duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Groups of rows equal in every given column (nulls equal), seen more than
    once, with their number of copies. One aggregation on all columns."""
    columns = columns or df.columns
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def conflicting_istat_codes(streets: DataFrame, order: str = SOURCE_LINE) -> DataFrame:
    """Municipalities whose street rows carry different statistical codes, or
    a null next to a code, per release."""
    grouped = (
        streets.where(F.col(MUNICIPALITY).isNotNull())
        .groupBy(RELEASE, MUNICIPALITY)
        .agg(
            F.min_by(ISTAT, order).alias("first_code"),
            F.array_sort(F.collect_set(ISTAT)).alias("codes"),
            F.count_if(F.col(ISTAT).isNull()).alias("null_rows"),
        )
    )
    conflict = (F.size("codes") > 1) | ((F.size("codes") >= 1) & (F.col("null_rows") > 0))
    return grouped.where(conflict)


def coordinate_value_classes(addresses: DataFrame, x: str = COORD_X, y: str = COORD_Y) -> DataFrame:
    """Values per release, axis and class of coordinate text.

    One pass: rows are counted per (release, class of x, class of y), at most
    49 groups per release, and only those counts are split by axis.
    """
    pairs = addresses.groupBy(
        RELEASE, coordinate_class(x).alias("class_x"), coordinate_class(y).alias("class_y")
    ).agg(F.count(F.lit(1)).alias("n"))
    by_axis = pairs.select(
        RELEASE,
        "n",
        F.inline(
            F.array(
                F.struct(F.lit("x").alias("axis"), F.col("class_x").alias("class")),
                F.struct(F.lit("y").alias("axis"), F.col("class_y").alias("class")),
            )
        ),
    )
    return by_axis.groupBy(RELEASE, "axis", "class").agg(F.sum("n").cast("long").alias("values"))


def addresses_without_street(addresses: DataFrame, streets: DataFrame) -> DataFrame:
    """Per release and municipality (null its own group): rows without a street
    id, and rows whose street id names no street of that release.

    House numbers are counted per street id before the join, so the join sees
    one row per (release, municipality, street id) rather than one per house
    number.
    """
    per_street = addresses.groupBy(RELEASE, MUNICIPALITY, STREET_ID).agg(F.count(F.lit(1)).alias("n"))
    known = streets.select(RELEASE, F.col(STREET_ID).alias("_street")).distinct().withColumn("_known", F.lit(True))
    joined = per_street.join(
        known, (per_street[RELEASE] == known[RELEASE]) & (per_street[STREET_ID] == known["_street"]), "left"
    ).select(per_street[RELEASE], MUNICIPALITY, STREET_ID, "n", "_known")
    counted = joined.groupBy(RELEASE, MUNICIPALITY).agg(
        F.sum(F.when(F.col(STREET_ID).isNull(), F.col("n")).otherwise(0)).cast("long").alias("no_street_id"),
        F.sum(F.when(F.col(STREET_ID).isNotNull() & F.col("_known").isNull(), F.col("n")).otherwise(0))
        .cast("long")
        .alias("unknown_street"),
    )
    return counted.where((F.col("no_street_id") > 0) | (F.col("unknown_street") > 0))


def street_type_profile(streets: DataFrame, column: str = "DUG") -> DataFrame:
    """Street types per release after folding case and spaces (trimmed, runs
    of whitespace made one space, upper case): streets, and the raw spellings
    found, sorted. Null types form their own row."""
    folded = F.upper(F.trim(F.regexp_replace(F.col(column), r"\s+", " ")))
    return (
        streets.select(RELEASE, folded.alias("street_type"), F.col(column).alias("_raw"))
        .groupBy(RELEASE, "street_type")
        .agg(
            F.count(F.lit(1)).alias("streets"),
            F.array_sort(F.collect_set("_raw")).alias("variants"),
        )
        .withColumn("variant_count", F.size("variants").cast("int"))
    )


def coordinate_outliers(addresses: DataFrame, max_degrees: float = 0.5, accuracy: int = 1000) -> DataFrame:
    """Located house numbers whose parsed position lies more than
    ``max_degrees`` (in longitude or latitude) from their municipality's
    median position in the same release.

    Medians are approximate (rank error 1/``accuracy``) and computed with
    partial aggregation, one row per municipality; only those rows meet the
    house numbers in the join.
    """
    points = addresses.select(
        RELEASE,
        MUNICIPALITY,
        ADDRESS_ID,
        coordinate_value(COORD_X).alias("x"),
        coordinate_value(COORD_Y).alias("y"),
    ).where(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col(MUNICIPALITY).isNotNull())
    centres = points.groupBy(RELEASE, MUNICIPALITY).agg(
        F.percentile_approx("x", 0.5, accuracy).alias("median_x"),
        F.percentile_approx("y", 0.5, accuracy).alias("median_y"),
        F.count(F.lit(1)).alias("located"),
    )
    # One row per municipality and release: broadcast when small, so the
    # rows of a very large municipality are never gathered in one task.
    joined = points.join(broadcast_if_small(centres), [RELEASE, MUNICIPALITY])
    distance = F.greatest(F.abs(F.col("x") - F.col("median_x")), F.abs(F.col("y") - F.col("median_y")))
    return joined.select(
        RELEASE, MUNICIPALITY, ADDRESS_ID, "x", "y", "median_x", "median_y", distance.alias("distance")
    ).where(F.col("distance") > max_degrees)


def registry_without_addresses(registry: DataFrame, addresses: DataFrame) -> DataFrame:
    """Per release, current registry codes that no house number carries, with
    the names of their current entries. Codes compare exactly."""
    current = registry.where(F.col("DATACESSAZIONE").isNull() & F.col("CODISTAT").isNotNull())
    current = current.groupBy("CODISTAT").agg(F.array_sort(F.collect_set("DENOMINAZIONE_IT")).alias("names"))
    carried = addresses.select(RELEASE, F.col("CODICE_ISTAT").alias("CODISTAT")).distinct()
    # a registry has a few thousand codes, and there is one row per release
    expected = carried.select(RELEASE).distinct().crossJoin(current)
    return expected.join(carried, [RELEASE, "CODISTAT"], "left_anti").select(RELEASE, "CODISTAT", "names")


def release_arrival_profile(addresses: DataFrame, streets: DataFrame) -> DataFrame:
    """Rows per delivered volume (all rows of a kind and release with one
    arrival time), next to all rows of that kind and release on the same day."""
    kinds = [t.select(RELEASE, F.lit(kind).alias("kind"), "received_at") for kind, t in (("addresses", addresses), ("streets", streets))]
    volumes = kinds[0].union(kinds[1]).groupBy(RELEASE, "kind", "received_at").agg(F.count(F.lit(1)).alias("rows"))
    volumes = volumes.withColumn("received_day", F.to_date("received_at"))
    day = Window.partitionBy(RELEASE, "kind", "received_day")
    return volumes.select(RELEASE, "kind", "received_at", "received_day", "rows", F.sum("rows").over(day).alias("day_rows"))
