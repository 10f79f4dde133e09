"""Benchmark decontamination: find test items inside training documents.

The test items form a BM25 index and every passage of every document is a query
against it. Items are grouped into blocks, and for each word and block the index
holds the largest impact of any item. The sum of these maxima bounds what a
passage can score in a block, so only blocks that can reach their items'
thresholds are scored exactly, and nothing above a threshold is missed. Retrieved
items count as leaked when both their question and their answer occur in the
passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civispark.llm import text

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach to retrieve it.
RETRIEVE = 0.6
#: Share of the question's five-word runs, and of the answer's word pairs, that the passage must hold.
OVERLAP = 0.5
#: Words that an answer has at least.
ANSWER_WORDS = 5
#: Items indexed at a time; more items mean more passes over the documents.
ITEMS = 512
_BLOCK, _STRIDE = 4, 64
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SENTENCE = re.compile(r"[.?!:]\s+(?=\S)|\n+(?=\S)")


def _runs(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words; a shorter text is one run."""
    n = max(1, min(n, len(words)))
    count = len(words) - n + 1
    return text.mix(sum((words[j : j + count] * np.uint64(2 * j + 3) for j in range(n)), np.zeros(max(0, count), np.uint64)))


class ItemIndex:
    """Impacts of words on items, scaled so that an item is retrieved at a score of 1."""

    def __init__(self, items: tuple[tuple[int, str], ...]):
        words, at = text.words(pc.utf8_lower(pa.array([t for _, t in items], pa.string())))
        use = [i for i in range(len(items)) if at[i + 1] - at[i] >= text.SHINGLE_WORDS]
        self.ids = np.array([items[i][0] for i in use], np.int64)
        own = [words[at[i] : at[i + 1]] for i in use]
        self.terms = np.unique(np.concatenate(own)) if own else np.zeros(0, np.uint64)
        self.seen = np.zeros(1 << 18, bool)
        self.seen[self.terms >> np.uint64(46)] = True
        tf = np.zeros((len(self.terms), len(own)), np.float32)
        for i, w in enumerate(own):
            np.add.at(tf[:, i], np.searchsorted(self.terms, w), 1)
        df = (tf > 0).sum(axis=1, keepdims=True)
        length = tf.sum(axis=0)
        impact = np.log1p((len(own) - df + 0.5) / (df + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / max(1e-9, length.mean() if own else 1)))
        self.impact = (impact / np.maximum(1e-9, RETRIEVE * impact.sum(axis=0))).astype(np.float32)
        self.bound = np.stack([self.impact[:, i : i + _BLOCK].max(axis=1) for i in range(0, len(own), _BLOCK)], axis=1) if own else self.impact
        self.stride = max([_STRIDE, *map(len, own)])
        self.parts = []
        for i, w in zip(use, own, strict=True):
            cuts = [len(_WORD.findall(items[i][1][: m.end()])) for m in _SENTENCE.finditer(items[i][1])]
            cut = max([c for c in cuts if c <= len(w) - ANSWER_WORDS], default=0) or 2 * len(w) // 3
            self.parts.append([(n, np.unique(_runs(part, n))) for part, n in ((w[:cut], min(5, cut)), (w[cut:], min(2, len(w) - cut)))])

    def leaks(self, column: pa.Array) -> list[tuple[int, int, float, float, float]]:
        """``(row, item id, score, question overlap, answer overlap)`` of a text column, once per row and item."""
        words, at = text.words(pc.utf8_lower(column))
        if not len(words) or not len(self.ids):
            return []
        halves = np.maximum(1, -(-np.diff(at) // self.stride))  # a passage is two neighbouring halves
        first = np.cumsum(halves) - halves
        place = np.flatnonzero(self.seen[words >> np.uint64(46)])
        term = np.minimum(np.searchsorted(self.terms, words[place]), len(self.terms) - 1)
        place, term = (x[self.terms[term] == words[place]] for x in (place, term))
        row = np.searchsorted(at, place, "right") - 1
        half = first[row] + (place - at[row]) // self.stride
        key = np.sort(half << 32 | term)
        key = key[np.diff(key, prepend=-1) > 0]
        half, term = key >> 32, key & 0xFFFFFFFF
        start = np.searchsorted(half, np.arange(halves.sum() + 1))
        full = np.flatnonzero(np.diff(start))
        best = np.zeros((halves.sum(), self.bound.shape[1]), np.float32)
        if len(full):
            best[full] = np.add.reduceat(self.bound[term], start[full], axis=0)
        inner = np.ones(len(best), bool)
        inner[first + halves - 1] = False  # the last half of a row stands alone
        reach = best.copy()
        reach[:-1] += np.where(inner[:-1, None], best[1:], 0)
        found: dict[tuple[int, int], tuple[float, float, float]] = {}
        for h in np.flatnonzero((reach >= 1).any(axis=1)):
            blocks = np.flatnonzero(reach[h] >= 1)
            items = (blocks[:, None] * _BLOCK + np.arange(_BLOCK)).reshape(-1)
            items = items[items < len(self.ids)]
            terms = np.unique(term[start[h] : start[h + 1 + inner[h]]])
            score = self.impact[np.ix_(terms, items)].sum(axis=0)
            r = int(np.searchsorted(first, h, "right")) - 1
            for i, s in zip(items[score >= 1], score[score >= 1], strict=True):
                begin = at[r] + (h - first[r]) * self.stride
                passage = words[begin : min(begin + 2 * self.stride, at[r + 1])]
                asked, answered = (float(np.isin(part, _runs(passage, n)).mean()) for n, part in self.parts[i])
                if min(asked, answered) >= OVERLAP:
                    found[r, i] = max(found.get((r, i), (0.0, 0.0, 0.0)), (asked, answered, float(s)))
        return [(r, int(self.ids[i]), s * RETRIEVE, asked, answered) for (r, i), (asked, answered, s) in sorted(found.items())]


@lru_cache(maxsize=2)
def _index(items: tuple[tuple[int, str], ...]) -> ItemIndex:
    return ItemIndex(items)


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(<id_column>, item_id, score, question_overlap, answer_overlap)`` for every leaked item.

    ``benchmark`` has ``item_id`` and ``text``. The answer of an item is its last
    sentences or lines of five words together, or else its last third. Case is ignored. ``score`` is the
    passage's BM25 score as a share of the item's own. Items are indexed ``ITEMS``
    at a time, with word weights taken within such a set, so any number of items
    can be searched in bounded memory. Items that are null or shorter than five
    words prove nothing and are left out; null and empty documents have no leaks.
    A repeated row is reported as often as it occurs.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    sets = max(1, -(-items.count() // ITEMS))
    rows = documents.select(F.col(id_column).cast("long").alias(id_column), F.col(text_column).cast("string").alias(text_column))
    schema = f"`{id_column}` long, item_id long, score double, question_overlap double, answer_overlap double"

    def search(part: tuple[tuple[int, str], ...]) -> DataFrame:
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = _index(part)
            for whole in batches:
                for batch in text.slices(whole, 512):
                    found = list(zip(*index.leaks(batch.column(1)), strict=True)) or [()] * 5
                    columns = [pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), *[pa.float64()] * 3), strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(columns[0]), *columns[1:]], [id_column, "item_id", "score", "question_overlap", "answer_overlap"])

        return rows.mapInArrow(searched, schema)

    chosen = (items.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == k).orderBy("item_id", "text").collect() for k in range(sets))
    return reduce(DataFrame.unionAll, [search(tuple(map(tuple, part))) for part in chosen])
