"""Spelling variants: rare words that are one edit away from a frequent one.

One inserted or deleted letter changes the letter counts of a word by a squared
distance of 1, one replaced letter by 2. Words are dealt to blocks of adjacent
lengths, and a matrix product of letter counts gives all squared distances of a
block at once; only pairs at a distance of at most 2 have their letters compared.

One edit also leaves the first or the last half of a word as it is. Blocks are
therefore kept by halves, so that they stay small however many words there are,
and no pair is missed. Only the number and the best of a word's near words leave a
task, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civispark.llm.workspace import stored

#: Letters of the shortest words compared, and occurrences of the rarest.
LETTERS, OCCURRENCES = 7, 2
#: How much more frequent than a word its accepted form is at least.
TIMES = 10
#: Size of a block: each word counts its letters and the columns of its letter counts.
BLOCK = 1_000_000
#: Words of a block whose distances are computed at a time.
_ROWS = 128
_CODES = 26 + 64  # a-z, and U+00C0 to U+00FF
_FOUND = "word string, n_near long, below long, form string"


def letter_runs(text: Column, letters: int = LETTERS) -> Column:
    """Maximal runs of Latin letters in a text, A-Z lower-cased, of at least ``letters`` letters; none for null."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{letters},}}"), F.lit(0))


def _letters(words: np.ndarray, width: int) -> np.ndarray:
    """Code points of words, one row each; shorter words end in zeros."""
    return words.astype(f"U{width}").view(np.uint32).reshape(-1, width)


def _counts(letters: np.ndarray) -> np.ndarray:
    code = np.where(letters >= 0xC0, letters - 0xC0 + 26, letters - ord("a")).astype(np.int64)
    place = (np.arange(len(letters))[:, None] * _CODES + code)[letters > 0]
    return np.bincount(place, minlength=len(letters) * _CODES).reshape(-1, _CODES).astype(np.float32 if letters.shape[1] < 2000 else np.float64)


def _one_edit(short: np.ndarray, long: np.ndarray, same: np.ndarray, length: int) -> np.ndarray:
    """Whether words of ``length`` letters and of as many (``same``) or one more differ by one edit."""
    front = np.minimum.accumulate(short[:, :length] == long[:, :length], axis=1).sum(axis=1)
    back = short[:, :length] == np.where(same[:, None], long[:, :length], long[:, 1 : length + 1])
    return front + np.minimum.accumulate(back[:, ::-1], axis=1).sum(axis=1) >= length - same


def _compared(part: pd.DataFrame) -> pd.DataFrame:
    """For each word of a pair of blocks: how many near words it has there, and the best of them."""
    length, last = int(part["length"].iloc[0]), bool(part["last"].iloc[0])
    alone = (part["left"] == part["right"]).all()
    part = part.sort_values("half")
    sides = [part[part["side"] == s] for s in (0, 0 if alone else 1)]
    letters = [_letters(s["word"].to_numpy(object), length + 1) for s in sides]
    counts = [_counts(x) for x in letters]
    squares = [np.square(c).sum(axis=1) for c in counts]
    shorter = [x[:, length] == 0 for x in letters]
    halves = [s["half"].to_numpy() for s in sides]
    pairs = [(np.zeros(0, int), np.zeros(0, int))]
    for at in range(0, len(halves[0]), _ROWS):
        rows = slice(at, at + _ROWS)
        begin, end = np.searchsorted(halves[1], halves[0][rows][0]), np.searchsorted(halves[1], halves[0][rows][-1], "right")
        distance = squares[0][rows, None] + squares[1][begin:end] - 2 * counts[0][rows] @ counts[1][begin:end].T
        i, j = np.nonzero(distance <= 2)
        i, j = i + at, j + begin
        # two words of the greater length meet in their own blocks
        use = (halves[0][i] == halves[1][j]) & (shorter[0][i] | shorter[1][j]) & ((i < j) | (not alone))
        i, j = i[use], j[use]
        swap = ~shorter[0][i][:, None]
        short, long = (np.where(swap, *x) for x in ((letters[1][j], letters[0][i]), (letters[0][i], letters[1][j])))
        near = _one_edit(short, long, shorter[0][i] & shorter[1][j], length) & (short != long).any(axis=1)
        if last:  # pairs that also share their first half are found by that
            near &= (short[:, : length // 2] != long[:, : length // 2]).any(axis=1)
        pairs.append((i[near], j[near]))
    i, j = (np.concatenate(x) for x in zip(*pairs, strict=True))
    order, words = pd.factorize(np.concatenate([s["word"].to_numpy(object) for s in sides]), sort=True)
    n = np.concatenate([s["n"].to_numpy() for s in sides])
    j = j + len(halves[0])
    word, form = np.concatenate([i, j]), np.concatenate([j, i])
    best = np.lexsort((order[form], -n[form], order[word]))
    word, form = word[best], form[best]
    first = np.flatnonzero(np.diff(order[word], prepend=-1))
    return pd.DataFrame({"word": words[order[word[first]]], "n_near": np.diff(first, append=len(word)), "below": -n[form[first]], "form": words[order[form[first]]]})


def near_words(counted: DataFrame) -> DataFrame:
    """``(word, n_near, form, form_n)`` for every word of ``counted`` (word, n) that has near words.

    ``form`` is the most frequent near word, of equally frequent ones the first in
    order of code points, and ``form_n`` its count.
    """
    size = F.length("word")
    halves = [(length, last, F.when(F.lit(last), F.right("word", F.floor(length / 2).cast("int"))).otherwise(F.left("word", F.floor(length / 2).cast("int")))) for length in (size, size - 1) for last in (False, True)]
    keys = F.array(*[F.struct(length.alias("length"), F.lit(last).alias("last"), F.xxhash64(half).alias("half")) for length, last, half in halves])
    dealt = counted.select("word", "n", F.inline(keys))
    # several halves share a bucket, so that most blocks are neither tiny nor split
    weight = F.length("word") + _CODES
    totals = dealt.groupBy("length", "last").agg(F.ceil(F.sum(weight) / (BLOCK / 2)).cast("long").alias("buckets"))
    dealt = dealt.join(F.broadcast(totals), ["length", "last"]).withColumn("bucket", F.pmod("half", "buckets"))
    blocks = dealt.groupBy("length", "last", "bucket").agg(F.ceil(F.sum(weight) / BLOCK).cast("int").alias("blocks"))
    dealt = dealt.join(blocks, ["length", "last", "bucket"]).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("block", other).alias("left"), F.greatest("block", other).alias("right"), (F.col("block") > other).cast("int").alias("side")))
    met = dealt.select("word", "n", "half", "length", "last", "bucket", F.inline(meets))
    found = met.groupBy("length", "last", "bucket", "left", "right").applyInPandas(_compared, _FOUND)
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("below", "form")).alias("best"))
    return found.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.below")).alias("form_n"))


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of each word lead in the end.

    Every turn doubles the steps taken. Counts grow tenfold with each step, so a
    chain is short and never comes back to itself.
    """
    roots = stored(spark, forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(spark, roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(spark: SparkSession, words: DataFrame, word_column: str = "word") -> DataFrame:
    """``(word, form, root, n, n_near, form_n)``, one row per different word.

    ``words`` has one row per occurrence; nulls are ignored, as are words of fewer
    than ``LETTERS`` letters or ``OCCURRENCES`` occurrences. Words are made of a-z
    and U+00C0 to U+00FF (see ``letter_runs``). Two words are near if one letter
    inserted, deleted or replaced turns one into the other. A word's ``form`` is its
    most frequent near word, if that is at least ``TIMES`` times as frequent, else
    null; ``root`` is where following the forms ends, the word itself without one.
    """
    counted = words.where(F.length(word_column) >= LETTERS).groupBy(F.col(word_column).alias("word")).agg(F.count("*").alias("n"))
    counted = stored(spark, counted.where(F.col("n") >= OCCURRENCES), "words")
    near = counted.join(near_words(counted), "word", "left")
    accepted = F.col("form_n") >= TIMES * F.col("n")
    near = near.select("word", F.when(accepted, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(accepted, F.col("form_n")).alias("form_n"))
    near = stored(spark, near, "near-words")
    roots = _roots(spark, near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
