"""Quality scores by compression. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from civispark.llm import quality

SCHEMA = "doc_id long, text string, score int, document string"


def sentence(rng, noisy):
    words = ["".join(rng.choices(["ta", "lo", "min", "ser", "qua", "do"], k=rng.randint(1, 4))) for _ in range(rng.randint(8, 80))]
    return " ".join(f"{w}{rng.choice(['%%', '##', '&&'])}" if noisy else w for w in words)


def corpus(spark, rows=400):
    rng = random.Random(1)
    made = [(i, "common notice on every page\n" + sentence(rng, i % 4 == 0), 1, "d") for i in range(rows)]
    odd = [(None, "no id", 1, "d"), (1000, None, 1, "d"), (1001, "", 1, "d"), (1002, "ta lo min ser " * 200_000, 1, "d"), (1003, "x", 1, "d"), (1003, "x", 1, "d")]
    return spark.createDataFrame(made + odd, SCHEMA)


def labels(documents):
    return documents.select(F.col("doc_id").alias("id"), (F.col("doc_id") % 4 != 0).alias("good"))


def test_held_out_documents(spark):
    documents = corpus(spark)
    judge = quality.learn(documents, labels(documents).where("id % 5 <> 0 or id > 999"))
    got = quality.score(documents, judge).select("document.*", F.col("score").alias("chance")).collect()
    assert len(got) == 406 and all(0 <= r["chance"] <= 1 for r in got)
    held = [r for r in got if r["doc_id"] is not None and r["doc_id"] % 5 == 0 and r["doc_id"] < 400]
    assert np.mean([(r["chance"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in held]) > 0.95
    by_id = {r["doc_id"]: r["chance"] for r in got}
    assert by_id[1000] == by_id[1001]  # null is empty
    assert by_id[1002] > 0.5


def test_without_labels_of_both_kinds(spark):
    documents = corpus(spark, 20)
    none = quality.learn(documents, labels(documents).where("false"))
    assert {r["score"] for r in quality.score(documents, none, keep=["doc_id"]).collect()} == {0.5}
    good = quality.learn(documents, labels(documents).withColumn("good", F.lit(True)))
    assert all(r["score"] > 0.9 for r in quality.score(documents, good).collect())
    assert quality.score(documents.where("false"), good).count() == 0


def test_lines_of_both_kinds_tell_nothing():
    good, bad = quality._dictionaries([b"shared\nfine words in a row", b"shared\n%%% !!! &&& ###"], np.array([True, False]))
    assert (good, bad) == (b"fine words in a row", b"%%% !!! &&& ###")
    assert quality.size_difference(b"fine words in a row", good, bad) > 0 > quality.size_difference(b"%%% !!! &&& ###", good, bad)
    assert quality.size_difference(b"", good, bad) == 0
