"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language accepts every substring of that
text. A document is parsed greedily into the longest phrases each automaton
accepts; a language whose text resembles the document needs few phrases. Phrase
counts are weighted with the bits that point into the language's text, so samples
of different lengths compare fairly, and the smallest total wins.

The automata are tables of next states. Documents are cut into lanes of equal
length and all lanes of a batch take one step at a time, in every language at
once. A cut costs at most one phrase, the same for all languages.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from civispark.llm import text

UNDETERMINED = "und"
#: Labelled texts per language that the automata are built from, and the most characters that one may have.
SAMPLE_TEXTS, SAMPLE_CHARS = 40, 2000
_LANE, _END = 512, 1 << 31


def sample(labelled: DataFrame, text_column: str, language_column: str) -> tuple[tuple[str, str], ...]:
    """``(language, text)`` pairs, at most ``SAMPLE_TEXTS`` for each language.

    Whole texts of at most ``SAMPLE_CHARS`` characters; those with the smallest
    hashes are taken, so the choice does not depend on the order of rows. Repeated
    texts count once.
    """
    parts = labelled.where(F.col(language_column).isNotNull()).select(F.col(language_column).cast("string").alias("language"), F.col(text_column).cast("string").alias("part"))
    parts = parts.where(F.length("part").between(1, SAMPLE_CHARS)).withColumn("rank", F.pmod(F.xxhash64("part"), F.lit(1 << 30)))
    counts = parts.groupBy("language").agg(F.approx_count_distinct("part").alias("n")).collect()
    if not counts:
        return ()
    low = [(F.col("language") == r["language"]) & (F.col("rank") <= (1 << 30) * 3 * SAMPLE_TEXTS // max(1, r["n"])) for r in counts]
    few = parts.where(reduce(Column.__or__, low)).distinct()
    found = few.withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy("rank", "part"))).where(F.col("place") <= SAMPLE_TEXTS)
    return tuple((r["language"], r["part"]) for r in found.orderBy("language", "place").collect())


def _automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a sequence; state 0 is its root."""
    follow: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in follow[p]:
            follow[p][c] = new
            p = link[p]
        if p >= 0:
            q = follow[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                split = len(follow)
                follow.append(dict(follow[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and follow[p].get(c) == q:
                    follow[p][c] = split
                    p = link[p]
                link[q] = link[new] = split
        last = new
    return follow


@lru_cache(maxsize=2)
def _tables(samples: tuple[tuple[str, str], ...]) -> tuple[list[str], np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]:
    """Languages, byte classes, number of classes, transitions, roots, and bits for each phrase."""
    joined: dict[str, bytes] = {}
    for language, part in samples:
        joined[language] = joined.get(language, b"") + part.encode() + b" "
    classes = np.zeros(256, np.int64)  # 0: all that is no letter
    used = np.unique(np.frombuffer(b"".join(joined.values()), np.uint8))
    letters = [*range(ord("a"), ord("z") + 1), *(b for b in used if b >= 0x80)]
    classes[letters] = np.arange(1, len(letters) + 1)
    classes[ord("A") : ord("Z") + 1] = classes[ord("a") : ord("z") + 1]
    other = len(letters) + 1
    classes[(classes == 0) & (np.arange(256) >= 0x80)] = other
    width, tables, roots, bits, base = other + 2, [], [], [], 0  # the last class fills up short lanes
    for language in sorted(joined):
        symbols = _gaps_joined(classes[np.frombuffer(joined[language], np.uint8)])
        follow = _automaton(symbols.tolist())
        fresh = np.full(width, base + _END, np.uint32)
        for c, to in follow[0].items():
            fresh[c] = base + to * width + _END
        table = np.tile(fresh, (len(follow), 1))
        for state, out in enumerate(follow):
            table[state, list(out)] = [base + to * width for to in out.values()]
        table[:, -1] = base + np.arange(len(follow)) * width
        tables.append(table.reshape(-1))
        roots.append(base)
        bits.append(np.log2(len(symbols) + 1))
        base += table.size
    return sorted(joined), classes, width, np.concatenate(tables), np.array(roots), np.array(bits)


def _gaps_joined(symbols: np.ndarray) -> np.ndarray:
    """Runs of characters that are no letters become one."""
    return symbols[(symbols != 0) | (np.concatenate([[1], symbols[:-1]]) != 0)]


def phrase_bits(column: pa.Array, samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """Bits that each language (sorted) needs for each text."""
    _, classes, width, table, roots, bits = _tables(samples)
    data, offsets = text.utf8(column)
    symbols = classes[data]
    keep = symbols != 0
    keep[1:] |= symbols[:-1] != 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    symbols = symbols[keep]
    lanes = -(-np.diff(offsets) // _LANE)
    row = np.repeat(np.arange(len(lanes)), lanes)
    start = offsets[row] + _LANE * (np.arange(len(row)) - np.repeat(np.cumsum(lanes) - lanes, lanes))
    phrases = np.zeros((len(roots), len(lanes)))
    for at in range(0, len(row), 4096):
        begin, stop = start[at : at + 4096], offsets[row[at : at + 4096] + 1]
        state = np.repeat(roots[:, None], len(begin), axis=1)
        count = np.zeros_like(state)
        for step in range(_LANE):
            place = begin + step
            symbol = np.where(place < stop, symbols[np.minimum(place, len(symbols) - 1)], width - 1)
            state = table[state + symbol].astype(np.int64)
            count += state >> 31
            state &= _END - 1
        for k in range(len(roots)):
            phrases[k] += np.bincount(row[at : at + 4096], count[k], len(lanes))
    return (phrases + 1) * bits[:, None]


def identify(documents: DataFrame, samples: tuple[tuple[str, str], ...], text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``(document, lang_pred, score)``, one row per row of ``documents``.

    ``document`` is a struct of the columns in ``keep`` (all by default), so their
    names clash with nothing. ``lang_pred`` is one of the languages in
    ``samples``, or ``und`` for a text that is null or has no letter, and for all
    texts if there are no samples. ``score`` runs from 0 (the two best languages
    fit alike; the first by name is taken) towards 1. Only the text decides.
    """
    names = sorted({language for language, _ in samples})

    # only texts go to Python and only answers come back; the documents wait where they are
    @F.arrow_udf(StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())]))
    def judged(texts: pa.Array) -> pa.Array:
        languages, scores = [], [np.zeros(0)]
        for at in range(0, len(texts), 512):
            column = texts.slice(at, 512)
            data, offsets = text.utf8(column)
            latin = np.concatenate([[0], np.cumsum((data | 0x20) - np.uint8(97) < 26)])[offsets]
            lettered = np.diff(latin) > 0
            for i in np.flatnonzero(~lettered & (np.diff(offsets) > 0)):
                lettered[i] = any(map(str.isalpha, column[i].as_py()))
            if not names:
                lettered[:] = False
            best, score = np.zeros(len(lettered), int), np.zeros(len(lettered))
            if lettered.any():
                cost = phrase_bits(column, samples)
                best, ordered = cost.argmin(axis=0), np.sort(cost, axis=0)
                score = 1 - ordered[0] / ordered[1] if len(names) > 1 else np.ones(len(lettered))
            languages += [names[k] if ok else UNDETERMINED for k, ok in zip(best, lettered, strict=True)]
            scores.append(np.where(lettered, score, 0.0))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    document = F.struct(*[F.col(f"`{c}`") for c in keep or documents.columns]).alias("document")
    # called once per text, however often its answer is used
    answer = judged.asNondeterministic()(F.col(text_column).cast("string")).alias("answer")
    return documents.select(document, answer).select("document", "answer.lang_pred", "answer.score")
