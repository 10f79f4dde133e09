"""The municipality registry: merged codes, provinces and unmatched codes.

Registry codes of ceased municipalities point to a successor, which may itself
have ceased. Chains are resolved by pointer doubling: each round joins the
table with itself, so a chain of length L needs about log2(L) rounds. Chains
that run into a cycle are recognised as soon as the open codes are closed
under the successor map.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civispark.functions.coordinates import has_coordinates_trimmed
from civispark.functions.formatting import percent
from civispark.operators.sizing import BROADCAST_ROW_LIMIT
from civispark.session import checkpoint_root
from civispark.schemas import (
    ISTAT,
    REGISTRY_CEASED,
    REGISTRY_CODE,
    REGISTRY_NAME,
    REGISTRY_PROVINCE,
    REGISTRY_SUCCESSOR,
    RELEASE,
)


def successors(registry: DataFrame) -> DataFrame:
    """One row per distinct code with its successor: the smallest non-null
    successor among its entries, or null."""
    return registry.groupBy(REGISTRY_CODE).agg(F.min(REGISTRY_SUCCESSOR).alias("successor"))


def _progress(state: DataFrame, small: bool) -> tuple[int, int]:
    """(chains still open, open chains whose next code is not open).

    When every open chain's next code is open too, the open codes are closed
    under the successor map, so they all run into a cycle and no further
    round can end them.
    """
    nxt = state.select(F.col(REGISTRY_CODE).alias("_s"), F.col("open").alias("_s_open"))
    if small:
        nxt = F.broadcast(nxt)
    row = (
        state.join(nxt, state["successor"] == nxt["_s"], "left")
        .agg(
            F.count_if(F.col("open")).alias("open"),
            F.count_if(F.col("open") & ~F.coalesce(F.col("_s_open"), F.lit(False))).alias("ending"),
        )
        .first()
    )
    return row["open"], row["ending"]


def resolve_merged_codes(registry: DataFrame, checkpoint_every: int = 4) -> DataFrame:
    """Map each registry code to the current code it became.

    Columns: CODISTAT, current_code, hops. A code without a successor is its
    own current code (0 hops); a successor missing from the registry ends the
    chain there; a chain that runs into a cycle gives null, null.

    Only codes with a successor take part in the rounds; their count is known,
    so below the broadcast limit each self-join is a broadcast join. Rounds
    stop once no open chain can still end; a chain without a cycle also ends
    within as many steps as there are codes with a successor. Each round is
    persisted, and every few rounds a checkpoint cuts the lineage, which
    doubles with each self-join.
    """
    checkpoint_root(registry.sparkSession)
    succ = successors(registry)
    known = succ.select(F.col(REGISTRY_CODE).alias("_code"), F.col("successor").alias("_next"))
    links = succ.where(F.col("successor").isNotNull())
    # state: the code reached after `hops` steps, and whether it has a successor
    state = (
        links.join(known, links["successor"] == known["_code"], "left")
        .select(
            REGISTRY_CODE,
            "successor",
            F.col("successor").alias("reach"),
            F.lit(1).alias("hops"),
            F.col("_next").isNotNull().alias("open"),
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n_links = state.count()
    small = n_links <= BROADCAST_ROW_LIMIT
    still_open, ending = _progress(state, small)
    span, rounds = 1, 0
    while span <= n_links and still_open > 0 and ending > 0:
        hop = state.select(
            F.col(REGISTRY_CODE).alias("_from"),
            F.col("reach").alias("_reach"),
            F.col("hops").alias("_hops"),
            F.col("open").alias("_open"),
        )
        if small:
            hop = F.broadcast(hop)
        previous = state
        state = (
            state.join(hop, state["reach"] == hop["_from"], "left")
            .select(
                REGISTRY_CODE,
                "successor",
                F.when(F.col("open"), F.col("_reach")).otherwise(F.col("reach")).alias("reach"),
                F.when(F.col("open"), F.col("hops") + F.col("_hops")).otherwise(F.col("hops")).alias("hops"),
                F.when(F.col("open"), F.col("_open")).otherwise(F.lit(False)).alias("open"),
            )
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        rounds += 1
        if rounds % checkpoint_every == 0:
            state = state.checkpoint()
        still_open, ending = _progress(state, small)
        previous.unpersist()
        span *= 2
    resolved = state.select(
        REGISTRY_CODE,
        F.when(~F.col("open"), F.col("reach")).alias("_current"),
        F.when(~F.col("open"), F.col("hops")).alias("_hops"),
        F.lit(True).alias("_linked"),
    )
    return succ.select(REGISTRY_CODE).join(resolved, REGISTRY_CODE, "left").select(
        REGISTRY_CODE,
        F.when(F.col("_linked").isNull(), F.col(REGISTRY_CODE)).otherwise(F.col("_current")).alias("current_code"),
        F.when(F.col("_linked").isNull(), F.lit(0)).otherwise(F.col("_hops")).cast("int").alias("hops"),
    )


def located_by_current_code(addresses: DataFrame, resolved: DataFrame) -> DataFrame:
    """House numbers and located house numbers per release under today's codes.

    Rows are counted per (release, code) first; only those counts meet the
    mapping, then they are summed again under the resulting code.
    """
    counted = addresses.groupBy(RELEASE, ISTAT).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_coordinates_trimmed()).alias("located"),
    )
    mapping = resolved.select(F.col(REGISTRY_CODE).alias("_code"), F.col("current_code").alias("_current"))
    joined = counted.join(mapping, counted[ISTAT] == mapping["_code"], "left")
    replaced = F.col("_current").isNotNull() & (F.col("_current") != F.col(ISTAT))
    return (
        joined.select(
            RELEASE,
            F.when(replaced, F.col("_current")).otherwise(F.col(ISTAT)).alias("current_code"),
            "rows",
            "located",
            F.when(replaced, F.col("rows")).otherwise(F.lit(0)).alias("merged"),
        )
        .groupBy(RELEASE, "current_code")
        .agg(
            F.sum("rows").cast("long").alias("rows"),
            F.sum("located").cast("long").alias("located"),
            F.sum("merged").cast("long").alias("merged_rows"),
        )
    )


def current_provinces(registry: DataFrame) -> DataFrame:
    """One row per code of a current (not ceased) entry: its smallest
    non-null province."""
    return (
        registry.where(F.col(REGISTRY_CEASED).isNull())
        .groupBy(REGISTRY_CODE)
        .agg(F.min(REGISTRY_PROVINCE).alias("provincia"))
    )


def province_coverage(report: DataFrame, registry: DataFrame) -> DataFrame:
    """Municipalities, house numbers and located share per release and province."""
    provinces = current_provinces(registry)
    joined = report.join(provinces, report[ISTAT] == provinces[REGISTRY_CODE], "left")
    return (
        joined.groupBy(RELEASE, "provincia")
        .agg(
            F.count(F.lit(1)).alias("comuni"),
            F.sum("num_civici").cast("long").alias("num_civici"),
            F.sum("num_civici_con_coord").cast("long").alias("num_civici_con_coord"),
        )
        .withColumn("perc_civici_con_coord", percent("num_civici_con_coord", "num_civici"))
    )


def unmatched_istat_codes(addresses: DataFrame, registry: DataFrame) -> DataFrame:
    """Non-null address codes equal to no registry code, with rows and located
    rows. Codes are counted first; the anti join sees one row per code."""
    counted = (
        addresses.where(F.col(ISTAT).isNotNull())
        .groupBy(RELEASE, ISTAT)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(has_coordinates_trimmed()).alias("located"),
        )
    )
    codes = registry.select(F.col(REGISTRY_CODE).alias("_code")).distinct()
    return counted.join(codes, counted[ISTAT] == codes["_code"], "left_anti")


def registry_duplicates(registry: DataFrame) -> DataFrame:
    """Codes with more than one registry entry, with their names sorted."""
    return (
        registry.groupBy(REGISTRY_CODE)
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.array_sort(F.collect_list(REGISTRY_NAME)).alias("names"),
        )
        .where(F.col("entries") > 1)
    )
