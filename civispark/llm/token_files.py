"""Token counts of documents in flat token files.

A token file holds the ids of many documents one after the other, each closed by
an end-of-document id, and nothing else: no lengths and no index. To count tokens,
files are read in blocks of equal size and NumPy searches each block for the
separator. A document can begin in one block and end in another, so a running
window over each file's blocks carries the documents seen so far and the place of
the last separator into the next block.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civispark.llm import files, text
from civispark.llm.workspace import new_work_dir, stored

#: Split pattern of the vocabularies that are read here.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space that the split pattern would need too deep a stack for.
LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{100000,}")
#: Ids read at a time, and ids after which a new file is begun.
BLOCK, FILE = 1 << 22, 1 << 28
_ID = np.dtype("<u2")


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={})


def encode(encoding, body: str, long_space: re.Pattern = LONG_SPACE) -> list[int]:
    """Token ids of a text; long runs of white space skip the split pattern, with the same result."""
    ids, at = [], 0
    for run in long_space.finditer(body):
        end = run.end() - (run.end() < len(body))  # the last space goes with the word behind it
        ids += encoding.encode_ordinary(body[at : run.start()])
        ids += encoding._encode_single_piece(body[run.start() : end])
        at = end
    return ids + encoding.encode_ordinary(body[at:])


def write_token_files(spark: SparkSession, documents: DataFrame, folder: str, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write the documents as token files in ``folder``; returns ``(file, first, ids)``.

    ``vocabulary`` is a rank file with fewer than 65,536 ids; the first free id ends
    a document. ``ids`` are the documents in a stretch of a file whose first one has
    the number ``first``. Only files named in the result are complete: a task that is
    repeated writes a new file.
    """
    with open(vocabulary, "rb") as f:
        ranks = f.read()
    end = ranks.count(b"\n") + (not ranks.endswith(b"\n"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, ids, first = "", None, 0, 0
        for whole in batches:
            for batch in text.slices(whole, 1024):
                if out is None or ids >= FILE:
                    if out:
                        out.close()
                    name, ids, first = f"{uuid.uuid4().hex}.tokens", 0, 0
                    out = files.create(folder, name)
                for body in batch.column(1):
                    tokens = np.array([*encode(_encoding(ranks), body.as_py() or ""), end], _ID)
                    out.write(tokens.tobytes())
                    ids += len(tokens)
                listed = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
                yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([first]), listed], ["file", "first", "ids"])
                first += batch.num_rows
        if out:
            out.close()

    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return stored(spark, rows.mapInArrow(written, "file string, first long, ids array<long>"), "token-index")


def count_tokens(spark: SparkSession, names: DataFrame, folder: str, end: int) -> DataFrame:
    """``(file, number, n_tokens)`` of every document in the token files ``names`` (column ``file``).

    ``number`` counts the documents of a file from 0; ``end`` is the id that closes
    each and is not counted. Ids after a file's last separator belong to no document.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = files.place(folder)
        for batch in batches:
            sizes = [system.get_file_info(f"{path}/{name}").size // _ID.itemsize for name in batch.column(0).to_pylist()]
            for name, size in zip(batch.column(0), sizes, strict=True):
                starts = pa.array(range(0, size, BLOCK), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(starts), pa.string()), starts], ["file", "start"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = files.place(folder)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_file(f"{path}/{name}") as f:
                    ids = np.frombuffer(f.read_at(BLOCK * _ID.itemsize, start * _ID.itemsize), _ID)
                found = np.flatnonzero(ids == end)
                columns = [pa.array([name]), pa.array([start]), pa.array([start + found[-1] if len(found) else None], pa.int64()), pa.array([np.diff(found, prepend=-1) - 1], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["file", "start", "last", "counts"])

    starts = names.select("file").distinct().mapInArrow(blocks, "file string, start long")
    found = starts.repartition(F.col("file"), F.col("start")).mapInArrow(searched, "file string, start long, last long, counts array<long>")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    # what a block's first document has in earlier blocks: all ids since the last separator
    carried = F.col("start") - 1 - F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1))
    found = found.select("file", "counts", carried.alias("carried"), F.coalesce(F.sum(F.size("counts")).over(before), F.lit(0)).alias("first"))
    found = found.select("file", "first", "carried", F.posexplode("counts").alias("place", "count"))
    return found.select("file", (F.col("first") + F.col("place")).alias("number"), (F.col("count") + F.when(F.col("place") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"))


def document_tokens(spark: SparkSession, documents: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, n_tokens)``, one row per row of ``documents``; null and empty texts have none.

    ``vocabulary`` defaults to a rank file in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(vocabulary, "rb") as f:
        end = sum(1 for line in f if line.strip())
    folder = new_work_dir(spark, "tokens")
    index = write_token_files(spark, documents, folder, vocabulary, id_column, text_column)
    ids = index.select("file", "first", F.posexplode("ids").alias("place", id_column))
    ids = ids.select("file", (F.col("first") + F.col("place")).alias("number"), id_column)
    return ids.join(count_tokens(spark, index, folder, end).hint("merge"), ["file", "number"]).select(id_column, "n_tokens")
