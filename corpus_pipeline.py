"""Turns raw documents into a clean, weighted training corpus, stage by stage.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last adds the rate at which to sample each document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civispark.llm import decontamination, jobs, language_id, mixing, near_duplicates, secret_scan
from civispark.llm.workspace import stored


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Fill in missing languages; documents without any recognisable language go."""
    found = language_id.identify(docs, language_id.sample(docs, "text", "lang"))
    found = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return found.select(F.col("document").withField("lang", F.coalesce("document.lang", "lang_pred")).alias("document")).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates.

    Rows that share an id are one document; those without an id all stay.
    """
    kept = near_duplicates.near_duplicates(spark, docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark item go, with or without an id; those without text stay.

    A leak is a property of the text, so rows are told apart by a hash of it.
    """
    texts = docs.select(F.xxhash64("text").alias("hash"), "text")
    leaked = decontamination.find_leaks(texts, jobs.table(spark, folder, "benchmark"), id_column="hash").select("hash").distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["hash"], "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; all documents stay."""
    found = secret_scan.scan(spark, docs)
    text = secret_scan.redacted(F.col("document.text"), F.col("spans"))
    clean = F.col("document").withField("text", text)
    length = F.when(F.size("spans") > 0, F.length(text).cast("long")).otherwise(F.col("document.n_chars"))
    return found.select(clean.withField("n_chars", length).alias("document")).select("document.*")


def weigh_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``domain``, ``n_tokens`` and the sampling ``rate`` that brings domains to their target weights.

    All documents stay; one without an id gets no rate. Columns that already have
    one of these names are replaced.
    """
    rates = mixing.mix(spark, docs, jobs.domain_labels(jobs.table(spark, folder, "labels")), jobs.TARGETS)
    rates = rates.groupBy("doc_id").agg(F.min("domain").alias("domain"), F.sum("n_tokens").alias("n_tokens"), F.avg("rate").alias("rate"))
    return docs.drop("domain", "n_tokens", "rate").join(rates, "doc_id", "left")


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("redact secrets", redact_secrets),
    ("weigh domains", weigh_domains),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
