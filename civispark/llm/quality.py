"""Text quality judged by compression.

Two Zstandard dictionaries are built, from text labelled good and from text labelled
bad. A document is cut into short pieces, each compressed with either dictionary:
text like the good examples comes out smaller with theirs. The difference of the
two totals, as a share of their sum, is calibrated to the chance of a good label.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Labelled documents that are learned from, and the most characters that such a text may have.
TRAINING_ROWS, TRAINING_CHARS = 4000, 50_000
#: Bytes of a dictionary, and of the pieces that are compressed one by one.
DICTIONARY, PIECE = 112_640, 256
_LEVEL = 3


class Judge(NamedTuple):
    """What scoring needs: two dictionaries and the calibration of the size difference."""

    good: bytes
    bad: bytes
    start: float
    slope: float


def _pieces(text: bytes) -> Iterator[bytes]:
    return (text[at : at + PIECE] for at in range(0, len(text), PIECE))


def _dictionaries(texts: list[bytes], good: np.ndarray) -> tuple[bytes, bytes]:
    """Dictionaries of the good and the bad texts.

    A line counts once however often it is repeated, and lines that both kinds have
    tell nothing, so passages copied all over a corpus do not fill the dictionaries.
    """
    lines = [{line for text, g in zip(texts, good, strict=True) if g == kind for line in text.split(b"\n")} for kind in (True, False)]
    built = []
    for own, other in (lines, lines[::-1]):
        pieces = [piece for line in sorted(own - other, key=lambda x: (zlib.crc32(x), x)) for piece in _pieces(line)]
        if sum(map(len, pieces)) <= 2 * DICTIONARY:  # too little to choose from
            built.append(b"\n".join(pieces)[-DICTIONARY:])
        else:
            built.append(zstandard.train_dictionary(DICTIONARY, pieces).as_bytes())
    return built[0], built[1]


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False)


def size_difference(text: bytes, good: bytes, bad: bytes) -> float:
    """How much smaller a text gets with the good dictionary: from -1 to 1, 0 for an empty text."""
    with_good = with_bad = 0
    for piece in _pieces(text):
        with_good += len(_compressor(good).compress(piece))
        with_bad += len(_compressor(bad).compress(piece))
    return (with_bad - with_good) / max(1, with_bad + with_good)


def _calibrated(differences: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Start and slope of the logistic curve through the labels, by Newton's method."""
    x = np.stack([np.ones(len(good)), differences], axis=1)
    weights, prior = np.zeros(2), np.array([0.0, 1e-3])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + np.diag(prior + 1e-6)
        weights = weights + np.clip(np.linalg.solve(curve, x.T @ (good - chance) - prior * weights), -20, 20)
    return float(weights[0]), float(weights[1])


def learn(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Judge:
    """A judge from labelled documents; ``labels`` has ``id`` and ``good``, a boolean.

    Learns from about ``TRAINING_ROWS`` labelled documents, chosen by the hashes of
    their ids, less those of more than ``TRAINING_CHARS`` characters and repeated
    texts. The calibration sees each text with dictionaries built from the other half
    of them. Labels and texts that are null are ignored. With one kind of label only,
    all scores are the share of good texts.
    """
    labels = labels.where("id is not null and good is not null").select("id", "good").distinct()
    few = labels.where(F.pmod(F.xxhash64("id"), F.lit(max(1, labels.count()))) < TRAINING_ROWS)
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(few), "id")
    chosen = rows.where(F.length("text") <= TRAINING_CHARS).select("text", "good").distinct().orderBy(F.xxhash64("text"), "text", "good").collect()
    texts, good = [r["text"].encode() for r in chosen], np.array([r["good"] for r in chosen], bool)
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return Judge(b"", b"", float(np.log(share / (1 - share))), 0.0)
    differences = np.zeros(len(texts))
    for half in (0, 1):
        others = _dictionaries(texts[1 - half :: 2], good[1 - half :: 2])
        differences[half::2] = [size_difference(text, *others) for text in texts[half::2]]
    return Judge(*_dictionaries(texts, good), *_calibrated(differences, good))


def score(documents: DataFrame, judge: Judge, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``(document, score)``, one row per row of ``documents``.

    ``document`` is a struct of the columns in ``keep`` (all by default), so their
    names clash with nothing. ``score`` is the chance, from 0 to 1, that the whole
    text is good; null counts as empty, and an empty text gets the score of one that
    both dictionaries fit alike.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([size_difference(text.as_buffer().to_pybytes() if text.is_valid else b"", judge.good, judge.bad) for text in batch.column(1)])
            scores = 1 / (1 + np.exp(-np.clip(judge.start + judge.slope * found, -700, 700)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["document", "score"])

    document = F.struct(*[F.col(f"`{c}`") for c in keep or documents.columns]).alias("document")
    rows = documents.select(document, F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(judged, StructType([rows.schema["document"], StructField("score", DoubleType())]))
