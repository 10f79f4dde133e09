"""What changed from each release to the next: streets, municipalities and
house numbers.

Releases are paired with their predecessor in label order through a small
table of (release, previous_release). Each row is tagged, by a broadcast join
with two rows per release, as a ``new`` row of its own release's comparison and
an ``old`` row of the next release's; one aggregation per (comparison, key)
then holds both sides, so a diff costs one shuffle and no join of large
tables. House numbers, the largest table, are not even copied: see
``address_changes``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civispark.functions.coordinates import has_coordinates
from civispark.schemas import ADDRESS_ID, MUNICIPALITY, RELEASE, SOURCE_LINE, STREET_ID


def consecutive_releases(labels: DataFrame) -> DataFrame:
    """(release, previous_release) for every label but the first, in label order.

    One row per release label: a short list, sorted in one task.
    """
    ordered = Window.orderBy(RELEASE)
    return (
        labels.select(RELEASE)
        .distinct()
        .withColumn("previous_release", F.lag(RELEASE).over(ordered))
        .where(F.col("previous_release").isNotNull())
    )


def pair_roles(pairs: DataFrame) -> DataFrame:
    """Where each release's rows go: as ``new`` rows of the pair named by their
    own release, and as ``old`` rows of the pair of the release after it.

    Two rows per release label, broadcast to the scan.
    """
    roles = F.array(
        F.struct(F.col(RELEASE).alias("_from"), F.lit(True).alias("_new")),
        F.struct(F.col("previous_release").alias("_from"), F.lit(False).alias("_new")),
    )
    return pairs.select(F.col(RELEASE).alias("_pair"), "previous_release", F.inline(roles))


def tag_with_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every row once per comparison it takes part in, with ``_pair`` (the
    later release of the comparison), ``previous_release`` and ``_new``.

    A broadcast join with two rows per release: no shuffle, at most two copies
    of a row, and the aggregation that follows combines them map-side.
    """
    roles = F.broadcast(pair_roles(pairs))
    return rows.join(roles, rows[RELEASE] == roles["_from"]).drop("_from")


def as_new(c: Column) -> Column:
    return F.when(F.col("_new"), c)


def as_old(c: Column) -> Column:
    return F.when(~F.col("_new"), c)


def align_with_previous(
    rows: DataFrame, pairs: DataFrame, key: list[str], values: list[str]
) -> DataFrame:
    """Line up each release's rows with its predecessor's rows of the same key.

    ``rows`` has one row per (release, key). The result has release,
    previous_release, the key, ``<v>_old`` and ``<v>_new`` for every value, and
    ``in_old`` / ``in_new`` presence flags, from one aggregation.
    """
    tagged = tag_with_pairs(rows, pairs)
    return (
        tagged.groupBy("_pair", "previous_release", *key)
        .agg(
            *(agg for v in values for agg in (F.max(as_old(F.col(v))).alias(f"{v}_old"), F.max(as_new(F.col(v))).alias(f"{v}_new"))),
            F.bool_or(~F.col("_new")).alias("in_old"),
            F.bool_or(F.col("_new")).alias("in_new"),
        )
        .withColumnRenamed("_pair", RELEASE)
    )


def _change(renamed: Column) -> Column:
    return (
        F.when(~F.col("in_old"), F.lit("added"))
        .when(~F.col("in_new"), F.lit("removed"))
        .when(renamed, F.lit("renamed"))
    )


def street_changes(streets: DataFrame, order: str = SOURCE_LINE, name: str = "DENOMINAZIONE") -> DataFrame:
    """Streets added, removed or renamed between consecutive releases. A
    street's name in a release is the name on its first line.

    Street rows are tagged with the comparisons they take part in and reduced
    in one aggregation per (comparison, street).
    """
    tagged = tag_with_pairs(streets.select(RELEASE, STREET_ID, name, order), consecutive_releases(streets))
    names = tagged.groupBy("_pair", STREET_ID).agg(
        F.min_by(as_old(F.col(name)), as_old(F.col(order))).alias("old_name"),
        F.min_by(as_new(F.col(name)), as_new(F.col(order))).alias("new_name"),
        F.bool_or(~F.col("_new")).alias("in_old"),
        F.bool_or(F.col("_new")).alias("in_new"),
    )
    change = _change(~F.col("old_name").eqNullSafe(F.col("new_name")))
    return (
        names.select(F.col("_pair").alias(RELEASE), STREET_ID, change.alias("change"), "old_name", "new_name")
        .where(F.col("change").isNotNull())
    )


def municipality_changes(report: DataFrame, labels: DataFrame) -> DataFrame:
    """Streets, house numbers and located house numbers of every municipality,
    in each release and the one before; 0 where it is absent."""
    values = ["num_strade", "num_civici", "num_civici_con_coord"]
    aligned = align_with_previous(report.select(RELEASE, MUNICIPALITY, *values), consecutive_releases(labels), [MUNICIPALITY], values)
    zero = F.lit(0).cast("long")
    return aligned.select(
        RELEASE,
        "previous_release",
        MUNICIPALITY,
        F.coalesce("num_strade_old", zero).alias("strade_old"),
        F.coalesce("num_strade_new", zero).alias("strade_new"),
        F.coalesce("num_civici_old", zero).alias("civici_old"),
        F.coalesce("num_civici_new", zero).alias("civici_new"),
        F.coalesce("num_civici_con_coord_old", zero).alias("coord_old"),
        F.coalesce("num_civici_con_coord_new", zero).alias("coord_new"),
    )


TASK_ROWS = 500_000  # house-number rows that a task groups at once
_WORD = 63  # releases per bit set, a non-negative long


def address_changes(addresses: DataFrame) -> DataFrame:
    """House numbers added, removed, or that gained or lost coordinates between
    consecutive releases. A house number is located in a release when any of
    its rows there has both coordinates (report rule).

    One aggregation per house number notes the releases that have it, and those
    that locate it, as bits in label order; neighbouring bits then give the
    changes. No row is copied, and only bit sets are shuffled. The list of
    release labels is read first.
    """
    found = addresses.select(RELEASE).where(F.col(RELEASE).isNotNull()).distinct().collect()
    labels = sorted(row[RELEASE] for row in found)
    rows = addresses.select(RELEASE, ADDRESS_ID, has_coordinates().alias("_located")).where(F.col(RELEASE).isin(labels))
    sets = []
    for word in range(0, len(labels), _WORD):
        part = labels[word : word + _WORD]
        place = F.array_position(F.array(*map(F.lit, part)), F.col(RELEASE)).cast("int")
        bit = F.when(place > 0, F.call_function("shiftleft", F.lit(1).cast("long"), place - 1)).otherwise(F.lit(0).cast("long"))
        sets.append(F.bit_or(bit).alias(f"_in{word // _WORD}"))
        sets.append(F.bit_or(F.when(F.col("_located"), bit).otherwise(F.lit(0).cast("long"))).alias(f"_at{word // _WORD}"))

    def has(kind: str, release: int) -> Column:
        return F.getbit(F.col(f"_{kind}{release // _WORD}"), F.lit(release % _WORD)) == 1

    changes = []
    for new in range(1, len(labels)):
        old = new - 1
        change = (
            F.when(has("in", new) & ~has("in", old), F.lit("added"))
            .when(has("in", old) & ~has("in", new), F.lit("removed"))
            .when(has("at", new) & ~has("at", old), F.lit("gained_coordinates"))
            .when(has("at", old) & ~has("at", new), F.lit("lost_coordinates"))
        )
        changes.append(F.struct(F.lit(labels[new]).alias(RELEASE), change.alias("change")))
    if not changes:
        return rows.select(RELEASE, ADDRESS_ID, F.lit(None).cast("string").alias("change")).where(F.lit(False))
    state = rows.groupBy(ADDRESS_ID).agg(*sets)
    return state.select(ADDRESS_ID, F.inline(F.array(*changes))).where("change is not null").select(RELEASE, ADDRESS_ID, "change")


def _tidy(c: str) -> Column:
    """Text without any Unicode white space, ASCII letters in upper case; null as empty."""
    bare = F.regexp_replace(F.coalesce(F.col(c), F.lit("")), r"(?U)\s", "")
    return F.translate(bare, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _tasks_for(rows: DataFrame) -> int:
    """Shuffle partitions that hold about ``TASK_ROWS`` rows each, at least as many as are set."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // TASK_ROWS)


def reissued_house_numbers(addresses: DataFrame) -> DataFrame:
    """Addresses of two consecutive releases whose ids were all replaced.

    An address is a street id with a house number and suffix, whatever their case
    and white space; ``SNC``, ``0`` and the like name no single address. Only the
    addresses found to have no id in common have their ids listed, so an address
    with a huge number of rows is never gathered unless it is part of the result.

    Nearly every row is a house number of its own within a file, so grouping files
    before the shuffle would hold them whole in memory. Rows are dealt out first, to
    as many tasks as their number asks for, and a task's memory stays the same
    however large the files and the register are.
    """
    key = [STREET_ID, "civico", "esponente"]
    named = addresses.where(F.col(STREET_ID).isNotNull() & F.col("CIVICO").rlike("[1-9]"))
    ids = named.select(RELEASE, ADDRESS_ID, STREET_ID, _tidy("CIVICO").alias("civico"), _tidy("ESPONENTE").alias("esponente"))
    dealt = ids.repartition(_tasks_for(addresses), *key, ADDRESS_ID)
    tagged = tag_with_pairs(dealt, consecutive_releases(addresses))
    sides = tagged.groupBy("_pair", *key, ADDRESS_ID).agg(F.bool_or(~F.col("_new")).alias("_in_old"), F.bool_or("_new").alias("_in_new"))
    stayed = F.bool_or("_in_old") & F.bool_or("_in_new") & ~F.bool_or(F.col("_in_old") & F.col("_in_new"))
    replaced = sides.groupBy("_pair", *key).agg(stayed.alias("_replaced")).where("_replaced").drop("_replaced")
    return (
        sides.join(replaced, ["_pair", *key])
        .groupBy(F.col("_pair").alias(RELEASE), *key)
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("_in_old"), F.col(ADDRESS_ID)))).alias("old_ids"),
            F.array_sort(F.collect_list(F.when(F.col("_in_new"), F.col(ADDRESS_ID)))).alias("new_ids"),
        )
    )
