"""Near-duplicate documents by fast similarity sketching.

Each document's set of five-word shingles gets a sketch of 128 coordinates. In
every turn the shingles are hashed into coordinates anew and fill those still
empty; later turns serve one coordinate each, so every coordinate fills even for
a single shingle. Four coordinates make a band; documents that share a band are
candidates, and a candidate pair becomes a link only after its full shingle sets
have been compared.

Groups are never expanded into all their pairs:

* documents with equal sets are one class, represented by its smallest id;
* each representative is first compared with one document only, the smallest id
  of the bucket with which it shares the most bands;
* documents that share a bucket but not yet a component are compared next, if
  their sketches agree in about as many coordinates as similar ones do, and if
  their differences from the document that both were compared with allow it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civispark.llm import text
from civispark.llm.components import connected_components
from civispark.llm.workspace import stored

SIZE, BAND = 128, 4
#: Percent of the union that the intersection must reach.
SIMILARITY = 75
#: Differing coordinates, of 4 bits each, above which a pair is not compared. Pairs at the
#: least similarity differ in 30 with a deviation of 4.8, so about 1 in 10,000 differs in more.
DIFFERENT = 48
_NIBBLES = 0x1111111111111111
_MARKS = [f"mark{k}" for k in range(SIZE // 16)]
_TURN = text.mix(np.arange(1, 2 * SIZE + 1, dtype=np.uint64))


def similarity_sketches(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of ``SIZE`` coordinates per set; ``at`` are the offsets of the sets.

    Two sets agree in a coordinate with the chance of their Jaccard similarity.
    """
    rows = len(at) - 1
    sketch, filled = np.zeros(rows * SIZE, np.uint64), np.zeros(rows * SIZE, bool)
    row = np.repeat(np.arange(rows), np.diff(at))
    for turn in range(2 * SIZE):
        if not len(row):
            break
        x = text.mix(values ^ _TURN[turn])
        place = (x & np.uint64(SIZE - 1)).astype(np.int64) if turn < SIZE else turn - SIZE
        key = ((row * SIZE + place).astype(np.uint64) << np.uint64(44)) | (x >> np.uint64(20))
        key.sort()
        slot = (key >> np.uint64(44)).astype(np.int64)
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        first = first[~filled[slot[first]]]
        sketch[slot[first]] = text.mix(key[first] << np.uint64(20) ^ _TURN[turn])
        filled[slot[first]] = True
        left = ~filled.reshape(rows, SIZE).all(axis=1)[row]
        row, values = row[left], values[left]
    return sketch.reshape(rows, SIZE)


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weight = text.mix(np.arange(7, 7 + BAND, dtype=np.uint64)) | np.uint64(1)
    for whole in batches:
        for batch in text.slices(whole):
            values, at = text.shingles(batch.column(1))
            count = np.diff(at)
            sketch = similarity_sketches(values, at)
            bands = (sketch.reshape(len(count), -1, BAND) * weight).sum(axis=2, dtype=np.uint64)
            bands = text.mix(bands + np.arange(bands.shape[1], dtype=np.uint64))[count > 0]
            width = np.where(count > 0, SIZE // BAND, 0)
            marks = ((sketch.reshape(len(count), -1, 16) & np.uint64(15)) << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
            sums = [np.concatenate([[0], np.cumsum(text.mix(values + np.uint64(salt)), dtype=np.uint64)]).astype(np.uint64) for salt in (1, 2)]
            names = [pa.array((s[at[1:]] - s[at[:-1]]).view(np.int64)) for s in sums]
            listed = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(width)]), pa.int32()), pa.array(bands.reshape(-1).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(count), *names, listed, *map(pa.array, marks.T.view(np.int64))], ["id", "n_shingles", "set_a", "set_b", "bands", *_MARKS])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the full shingle sets of each pair: is it similar, and what does ``a`` lack and add."""
    for whole in batches:
        for batch in text.slices(whole, 1024):
            (one, at), (other, other_at) = (text.shingles(batch.column(c)) for c in (2, 3))
            row, other_row = (np.repeat(np.arange(batch.num_rows, dtype=np.uint64), np.diff(x)) for x in (at, other_at))
            both = np.isin(row << np.uint64(51) | one, other_row << np.uint64(51) | other, assume_unique=True)
            shared = np.bincount(row[both].astype(np.int64), minlength=batch.num_rows)
            size, union = np.diff(other_at), np.diff(at) + np.diff(other_at) - shared
            ends = np.concatenate([[0], np.cumsum(np.diff(at) - shared)])
            added = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(one[~both].astype(np.uint32).view(np.int32)))
            similar = (100 * shared >= SIMILARITY * union) & (union > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, (similar, size, size - shared)), added], ["a", "b", "similar", "size", "missing", "added"])


def _compare(spark: SparkSession, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` (``a``, ``b``) with how their documents differ."""
    pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    pairs = pairs.select("a", "b", "text_a", "text_b").mapInArrow(_compared, "a long, b long, similar boolean, size long, missing long, added array<int>")
    return stored(spark, pairs, "compared")


def _differing(a: str, b: str) -> Column:
    """Coordinates in which two sketches differ."""
    total = F.lit(0)
    for mark in _MARKS:
        x = F.col(f"{a}.{mark}").bitwiseXOR(F.col(f"{b}.{mark}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        total += F.bit_count(x.bitwiseAND(F.lit(_NIBBLES)))
    return total


def _can_be_similar() -> Column:
    """Whether ``x`` and ``y``, not both similar to the document they were compared with, can be similar.

    If they add no shingle in common to that document's set, their intersection
    is largest and their union smallest when one lacks all that the other lacks.
    So every pair that fails both tests is below the similarity for certain.
    """
    lacking = [F.col("x.missing"), F.col("y.missing")]
    most = F.col("x.size") - F.greatest(*lacking)
    least = F.col("x.size") - F.least(*lacking) + F.size("x.added") + F.size("y.added")
    return (100 * most >= SIMILARITY * least) | F.arrays_overlap("x.added", "y.added")


def _further_pairs(crowded: DataFrame, reps: DataFrame, compared: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs that share a bucket but no component so far, and that can still be similar."""
    named = crowded.join(components.toDF("rep", "component"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    several = named.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    # an id whose rows have different texts was compared several times, and its differences rule nothing out
    once = compared.groupBy("a").count().where("count = 1").select("a")
    differences = compared.join(once, "a").select(F.col("a").alias("rep"), F.col("b").alias("met"), "size", "missing", "added")
    several = named.join(several.select("key"), "key").select("key", "rep", "component").join(reps.drop("bands"), "rep").join(differences, "rep", "left")
    alike = (F.col("x.key") == F.col("y.key")) & (F.col("x.rep") > F.col("y.rep")) & (F.col("x.component") != F.col("y.component")) & (_differing("x", "y") <= DIFFERENT)
    # sets of too different sizes cannot be similar
    alike &= 100 * F.least("x.n_shingles", "y.n_shingles") >= SIMILARITY * F.greatest("x.n_shingles", "y.n_shingles")
    alike &= F.coalesce(F.col("x.met") != F.col("y.rep"), F.lit(True))
    alike &= F.coalesce(F.col("x.met") != F.col("y.met"), F.lit(True)) | _can_be_similar()
    return several.alias("x").join(several.alias("y"), alike).select(F.col("x.rep").alias("a"), F.col("y.rep").alias("b")).distinct()


def near_duplicates(spark: SparkSession, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, n_shingles, component_id, kept)``, one row per row of ``documents``.

    Documents with a similarity of at least 0.75 are linked; ``component_id`` is
    the smallest id reachable over links and ``kept`` marks the document that
    carries it. A null or wordless text has no shingles and no links. Rows that
    share an id count as one document with several texts. A row without an id
    has no component and is kept. Other columns are ignored.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketched = stored(spark, documents.mapInArrow(_sketched, "id long, n_shingles long, set_a long, set_b long, bands array<long>" + "".join(f", {m} long" for m in _MARKS)), "sketches")
    usable = sketched.where("id is not null and n_shingles > 0")
    classes = stored(spark, usable.groupBy("set_a", "set_b").agg(F.min("id").alias("rep")), "classes")
    reps = usable.join(classes, ["set_a", "set_b"]).where("id = rep").select("rep", "n_shingles", "bands", *_MARKS)

    buckets = reps.select("rep", F.explode("bands").alias("key"))
    shared = buckets.groupBy("key").agg(F.min("rep").alias("hub"), F.max("rep").alias("last")).where("hub < last")
    crowded = stored(spark, buckets.join(shared.select("key", "hub"), "key"), "buckets")
    nearest = crowded.where("rep > hub").groupBy("rep", "hub").count().groupBy("rep").agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("hub"))
    texts = documents.join(classes.select("rep").distinct(), F.col("id") == F.col("rep"), "left_semi")
    compared = _compare(spark, nearest.toDF("a", "b"), texts)
    links = compared.where("similar").select("a", "b")
    components = connected_components(spark, links)
    further = _compare(spark, _further_pairs(crowded, reps, compared, components), texts).where("similar").select("a", "b")
    if not further.isEmpty():
        components = connected_components(spark, links.union(further))

    # an id stands in several classes when its rows differ, so ids are joined to their classes as links too
    renamed = classes.join(components, F.col("rep") == F.col("id"), "left").select("set_a", "set_b", F.coalesce("component", "rep").alias("component"))
    out = sketched.join(renamed, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return out.select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
