"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by the reference points (pivots) nearest to it. Close
vectors see the same pivots first, so the inverted lists are kept by sets of
pivots: a vector stands in one list for every two of its first ``NEAREST``, and
two vectors meet when they share at least two pivots. All candidates are verified
by their cosine in double precision.

A list is compared block by block in NumPy, and only counts of links and the
links of a spanning forest leave a task, never all pairs of a list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civispark.llm.components import connected_components
from civispark.llm.workspace import stored

COSINE = 0.93
#: Vectors of a list that are compared with each other in one task.
BLOCK = 1000
NEAREST = 6
_PAIRS = np.array(list(combinations(range(NEAREST), 2)))


def _pivots(count: int, width: int) -> np.ndarray:
    """Fixed random directions; every vector is indexed by them."""
    points = np.random.default_rng(7).normal(size=(count, width))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _described(parts: Iterator[pd.DataFrame], pivots: int) -> Iterator[pd.DataFrame]:
    """The pivot pairs of each vector, as sorted numbers."""
    for part in parts:
        lists = [[]] * len(part)
        for width, rows in part.groupby(part["vector"].map(len)).indices.items():
            x = np.stack(part["vector"].iloc[rows].to_numpy())
            # a vector's pairs are sorted, so that two tasks agree on the first that two vectors share
            near = np.sort(np.argsort(-(x @ _pivots(pivots, width).T), axis=1, kind="stable")[:, :NEAREST], axis=1)
            keys = near[:, _PAIRS[:, 0]] * pivots + near[:, _PAIRS[:, 1]]
            for r, k in zip(rows, np.sort(keys, axis=1), strict=True):
                lists[r] = k
        yield part.assign(lists=lists)


def _compared(part: pd.DataFrame) -> pd.DataFrame:
    """Links between the two sides of a pair of blocks; each pair of vectors counts in the first list it shares."""
    key = part["list"].iloc[0]
    same = (part["left"] == part["right"]).all()
    sides = [part[part["side"] == s].sort_values("vertex") for s in (0, 0 if same else 1)]
    if not all(map(len, sides)):
        return pd.DataFrame({"vertex": [], "n": [], "root": []})
    (x, a), (y, b) = ((np.stack(s["vector"].to_numpy()), np.stack(s["lists"].to_numpy())) for s in sides)
    near = x @ y.T >= COSINE
    if same:
        np.fill_diagonal(near, False)
    i, j = np.nonzero(near)
    shared = (a[i][:, :, None] == b[j][:, None, :]).any(axis=2)
    first = a[i][np.arange(len(i)), shared.argmax(axis=1)] == key
    i, j = i[first], j[first]
    vertex = [s["vertex"].to_numpy() for s in sides]
    copies = [s["copies"].to_numpy() for s in sides]
    ends = pd.DataFrame({"vertex": vertex[0][i], "n": copies[1][j], "root": vertex[1][j]})
    if not same:
        ends = pd.concat([ends, pd.DataFrame({"vertex": vertex[1][j], "n": copies[0][i], "root": vertex[0][i]})])
    return _with_forest(ends)


def _with_forest(ends: pd.DataFrame) -> pd.DataFrame:
    """Number of links by vertex, and the smallest vertex that these links lead to."""
    root = {v: v for v in pd.unique(ends["vertex"])}

    def find(v: int) -> int:
        while root[v] != v:
            root[v] = v = root[root[v]]
        return v

    for v, w in zip(ends["vertex"], ends["root"], strict=True):
        v, w = find(v), find(w)
        root[max(v, w)] = min(v, w)
    counts = ends.groupby("vertex", as_index=False)["n"].sum()
    return counts.assign(root=[find(v) for v in counts["vertex"]])


def link_vectors(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``, one row per row of ``vectors`` (vec_id, embedding, label).

    Vectors of the same label with a cosine of at least 0.93 are linked.
    ``component_id`` is the smallest vec_id reachable over links. A vector that is
    null, zero or holds a null or a non-finite component, and one without a label
    or id, is linked with nothing. Equal vectors are compared once and counted as
    often as they occur; rows that share an id are one vertex of the graph.
    """
    vector = F.transform("embedding", lambda v: v.cast("double"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    label = F.concat(F.col("label").cast("string"), F.lit("/"), F.size("embedding"))  # vectors of unequal length never meet
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), label.alias("label"), vector.alias("vector"))
    good = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite).withColumn("norm", norm).where("norm > 0")
    good = good.select("vec_id", "label", F.transform("vector", lambda v: v / F.col("norm")).alias("vector"))
    good = stored(spark, good.withColumn("class", F.sha2(F.concat_ws(",", "label", F.transform("vector", lambda v: v.cast("string"))), 256)), "vectors")
    members = good.select("class", "vec_id")
    classes = members.groupBy("class").agg(F.min("vec_id").alias("vertex"), F.count("*").alias("copies"))
    unique = good.join(classes, "class").where("vec_id = vertex").dropDuplicates(["class"]).select("class", "vertex", "copies", "label", "vector")
    pivots = max(16, math.isqrt(classes.count()) // 7)  # so that lists grow slower than the table
    unique = stored(spark, unique.mapInPandas(lambda parts: _described(parts, pivots), "class string, vertex long, copies long, label string, vector array<double>, lists array<long>"), "described")

    lists = unique.select("*", F.explode("lists").alias("list"))
    size = lists.groupBy("label", "list").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    lists = lists.join(size, ["label", "list"]).withColumn("block", F.pmod(F.xxhash64("class"), blocks).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least("block", other).alias("left"), F.greatest("block", other).alias("right"), (F.col("block") > other).cast("int").alias("side")))
    dealt = lists.select("vertex", "copies", "label", "vector", "lists", "list", F.explode(meets).alias("meet")).select("*", "meet.*").drop("meet")
    found = stored(spark, dealt.groupBy("label", "list", "left", "right").applyInPandas(_compared, "vertex long, n long, root long"), "links")

    components = connected_components(spark, found.select(F.col("vertex").alias("a"), F.col("root").alias("b")))
    counts = found.groupBy("vertex").agg(F.sum("n").alias("n"))
    named = classes.join(counts, "vertex", "left").join(components.withColumnRenamed("id", "vertex"), "vertex", "left")
    named = named.select("class", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vertex").alias("component_id"))
    linked = members.join(named, "class").select("vec_id", "n_links", "component_id")
    alone = rows.join(members.select("vec_id").distinct(), "vec_id", "left_anti").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
