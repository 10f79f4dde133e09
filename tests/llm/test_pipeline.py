"""Stages of the corpus pipeline on small documents, made up for the tests, whose
columns have the names that the stages themselves add."""

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, lang_pred string, domain string, n_tokens string, rate string"
ENGLISH = ["the weather was fine and we went to the river", "this is the house that they built with their own hands", "there was nothing on the table but a book"]
GERMAN = ["das Wetter war schön und wir gingen an den Fluss", "dies ist das Haus das sie mit eigenen Händen bauten", "auf dem Tisch lag nichts als ein Buch"]


def documents(spark):
    rows = [(i, t, lang, "s", len(t), "x", "x", "x", "x") for i, (t, lang) in enumerate([(t, "en") for t in ENGLISH] + [(t, "de") for t in GERMAN])]
    odd = [(10, "we went to the house", None, "s", 20, *"xxxx"), (11, None, None, "s", 0, *"xxxx"), (12, "123 !?", None, "s", 6, *"xxxx"), (None, "wir gingen an den Fluss", None, "s", 23, *"xxxx")]
    return spark.createDataFrame(rows + odd, SCHEMA)


def test_languages_are_filled_in(spark):
    docs = documents(spark)
    got = pipeline.identify_languages(spark, docs, "")
    assert got.columns == docs.columns
    assert {(r["doc_id"], r["lang"]) for r in got.collect()} == {(i, "en" if i < 3 else "de") for i in range(6)} | {(10, "en"), (None, "de")}


def test_secrets_are_replaced(spark):
    docs = documents(spark).selectExpr("doc_id", "concat(text, ' password=abcdef123456xyz') as text", "lang", "source", "n_chars", "lang_pred", "domain", "n_tokens", "rate")
    got = {r["doc_id"]: r for r in pipeline.redact_secrets(spark, docs, "").collect()}
    assert len(got) == 10 and got[0]["text"] == ENGLISH[0] + " [SECRET]" and got[0]["n_chars"] == len(ENGLISH[0]) + 9
    assert got[11]["text"] is None


def test_near_duplicates_go(spark):
    docs = documents(spark)
    got = pipeline.drop_near_duplicates(spark, docs.union(docs.selectExpr("doc_id + 100", *docs.columns[1:])), "")
    assert sorted(r["doc_id"] for r in got.where("doc_id is not null").collect()) == [*range(6), 10, 11, 12, 111]


def test_leaks_go_even_without_an_id(spark, scratch):
    item = "which river runs past the old mill at noon? the quiet green one behind seven tall hills"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark)
    leaks = [(i, f"before it {item} and after it", "en", "s", 9, *"xxxx") for i in (20, 0, None)]  # 0 is also the id of a clean text
    got = pipeline.drop_benchmark_leaks(spark, docs.union(spark.createDataFrame(leaks, SCHEMA)), scratch)
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, docs.collect()))


def test_domains_replace_columns_of_their_names(spark, scratch):
    spark.createDataFrame([(0, 1, 0), (3, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = pipeline.weigh_domains(spark, documents(spark), scratch)
    assert got.columns.count("domain") == 1 and got.count() == 10
    assert all(r["rate"] >= 0 for r in got.where("doc_id is not null").collect())
