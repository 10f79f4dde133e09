"""Spelling variants against a comparison of all pairs. All words are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civispark.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(words):
    n = {w: k for w, k in Counter(words).items() if w and len(w) >= 7 and k >= 2}
    found, form = {}, {}
    for w in n:
        near = sorted((-n[v], v) for v in n if one_edit(w, v))
        form[w] = near[0][1] if near and -near[0][0] >= 10 * n[w] else None
        found[w] = len(near)
    rows = []
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n[w], found[w], n[form[w]] if form[w] else None))
    return sorted(rows)


def made_up(seed, words):
    rng, out = random.Random(seed), []
    for _ in range(words):
        word = "".join(rng.choices(["er", "th", "é", "÷", "an", "re", "s"], k=rng.randint(3, 6)))
        out += [word] * rng.choice([1, 2, 3, 40, 500])
        for _ in range(3):
            at, new = rng.randrange(len(word)), rng.choice("ehtrnàÿ")
            out += [word[:at] + rng.choice(["", new, new + word[at]]) + word[at + 1 :]] * rng.choice([1, 2, 4, 30])
    return out


@pytest.mark.parametrize("block", [spelling.BLOCK, 3000])  # in one block, and split into many
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    words = [*made_up(1, 150), None, None, "", "", "short", "short", *["a" * 5000] * 2, *["a" * 4999 + "b"] * 30]
    words += ["abcdefgh"] * 2 + ["abcdefgi"] * 20 + ["abcdefi"] * 200 + ["abcdei"] * 9  # a chain of forms
    got = spelling.spelling_variants(spark, spark.createDataFrame([(w, 1) for w in words], "word string, n int"))
    assert sorted(map(tuple, got.collect())) == plain(words)


def test_empty_and_letter_runs(spark):
    assert spelling.spelling_variants(spark, spark.createDataFrame([], "word string")).count() == 0
    rows = spark.createDataFrame([("ABCDEFG hijklm, ÀÉÿabcd-xyzxyzxyz1",), (None,), ("",)], "t string")
    assert [r[0] for r in rows.select(spelling.letter_runs(F.col("t"))).collect()] == [["abcdefg", "ÀÉÿabcd", "xyzxyzxyz"], [], []]
