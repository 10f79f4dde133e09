"""One history of all releases: each content of a house number once, with the
releases it was valid for.

``valid_from`` is the first release that holds the content, ``valid_to`` the
first one after that which does not (null while it is current). A content that
disappears and returns has a row for each stay. Releases hardly differ, so the
history is little larger than one of them, and any release can be rebuilt from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civispark.operators.directory import CONTENT
from civispark.schemas import ADDRESS_ID, RELEASE

VERSION = [ADDRESS_ID, *CONTENT]


def release_labels(addresses: DataFrame) -> list[str]:
    """All release labels in order: a short list, one per delivery."""
    return sorted(r[RELEASE] for r in addresses.select(RELEASE).where(F.col(RELEASE).isNotNull()).distinct().collect())


def address_history(addresses: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """The history of all releases at once, in a single aggregation.

    Each content notes its releases by their place in ``labels``; a place starts a
    stay if the one before is missing, and ends it if the next one is.
    """
    labels = release_labels(addresses) if labels is None else sorted(labels)
    if not labels:
        return addresses.select(*VERSION, F.col(RELEASE).alias("valid_from"), F.col(RELEASE).alias("valid_to")).where(F.lit(False))
    names = F.array(*map(F.lit, labels))
    held = F.array_sort(F.collect_set(F.array_position(names, F.col(RELEASE)).cast("int"))).alias("_held")
    versions = addresses.where(F.col(RELEASE).isin(labels)).groupBy(*VERSION).agg(held)
    # the starts and the ends of the stays come in the same order, so the n-th of each belong together
    starts = F.filter("_held", lambda p: ~F.array_contains("_held", p - 1))
    ends = F.filter("_held", lambda p: ~F.array_contains("_held", p + 1))
    stays = F.arrays_zip(starts.alias("first"), ends.alias("last"))
    rows = versions.select(*VERSION, F.explode(stays).alias("_stay"))
    return rows.select(*VERSION, F.get(names, F.col("_stay.first") - 1).alias("valid_from"), F.get(names, F.col("_stay.last")).alias("valid_to"))


def add_release(current: DataFrame, addresses: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
    """``(current, ended)`` after a new release, from the rows that were current before it.

    ``addresses`` holds the rows of release ``label``, which must be newer than all
    in the history. Rows that ended earlier are not needed and do not change.
    """
    new = addresses.select(*VERSION, F.lit(True).alias("_new")).distinct()
    old = current.select(*VERSION, "valid_from")
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*VERSION).agg(F.max("valid_from").alias("_from"), F.bool_or("_new").alias("_new"))
    still = both.where("_new").select(*VERSION, F.coalesce("_from", F.lit(label)).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"))
    ended = both.where("_new is null").select(*VERSION, F.col("_from").alias("valid_from"), F.lit(label).alias("valid_to"))
    return still, ended


def as_of(history: DataFrame, label: str) -> DataFrame:
    """The distinct contents of release ``label``, rebuilt from the history."""
    ended = F.col("valid_to").isNotNull() & (F.col("valid_to") <= label)
    return history.where((F.col("valid_from") <= label) & ~ended).select(*VERSION)

