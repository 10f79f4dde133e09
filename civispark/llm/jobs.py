"""Jobs over a folder of Parquet tables: ``documents`` (doc_id, text, lang,
source, n_chars), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding, label), ``benchmark`` (item_id, text) and ``labels`` (doc_id,
quality, toxic). Each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civispark.llm import decontamination, language_id, mixing, near_duplicates, quality, repeated_text, secret_scan, token_files, url_filter, vector_links, warc
from civispark.llm.workspace import new_work_dir

#: Share of the corpus's tokens that each domain of the labelled table should get.
TARGETS = {"sound": 0.95, "poor": 0.03, "toxic": 0.02}

#: Sites, and parts of them, that are always taken or never.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def domain_labels(labels: DataFrame) -> DataFrame:
    """Labelled documents by domain: toxic before poor before sound; unclear ones have none."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "sound")
    return labels.select(F.col("doc_id").alias("id"), domain.alias("domain"))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, kept from the language samples to measure accuracy on."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts and a digest of the strong matches, and all spans."""
    found = secret_scan.scan(spark, table(spark, folder, "documents"), keep=["doc_id"])
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in ("assign", "access", "hex")]
    counts = [n.cast("long").alias(f"n_{k}") for n, k in zip(counts, ("assign", "access", "hex"), strict=True)]
    return found.select("document.doc_id", *counts, F.sha2(secret_scan.written(F.col("base")), 256).alias("base_sha256"), secret_scan.written(F.col("spans")).alias("spans"))


def sampling_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often to sample each document for the domains to get their target weights."""
    return mixing.mix(spark, table(spark, folder, "documents"), domain_labels(table(spark, folder, "labels")), TARGETS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    documents = table(spark, folder, "documents")
    samples = language_id.sample(documents.where(~held_out(F.col("doc_id"))), "text", "lang")
    found = language_id.identify(documents, samples, keep=["doc_id"])
    return found.select("document.doc_id", held_out(F.col("document.doc_id")).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, one row per document and item."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles are at least 75 % alike."""
    return near_duplicates.near_duplicates(spark, table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, counted in token files."""
    return token_files.document_tokens(spark, table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to take, by their urls and the labels of documents made from pages like them."""
    pages = table(spark, folder, "pages").withColumn("document", url_filter.document_number(F.col("url")))
    labels = domain_labels(table(spark, folder, "labels")).select(F.col("id").alias("document"), (F.col("domain") != "sound").alias("unwanted"))
    return url_filter.judge_pages(pages, URL_RULES, labels)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and report each capture."""
    archive = new_work_dir(spark, "warc")
    captures = warc.read_transactions(spark, warc.write_archives(spark, table(spark, folder, "pages"), archive), archive)
    fields = F.col("metadata.fields")
    size = F.coalesce("response.payload_bytes", fields["payload-bytes"].cast("long"))
    return captures.select(
        fields["page-id"].cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        fields["refers-to-page"].cast("long").alias("refers_to"),
    )


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages that an earlier one has."""
    return repeated_text.remove_repeats(table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of the same label that nearly coincide."""
    return vector_links.link_vectors(spark, table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, learned from three quarters of the labelled ones."""
    documents = table(spark, folder, "documents")
    kept_back = lambda doc_id: F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))
    labels = table(spark, folder, "labels").where(~kept_back(F.col("doc_id"))).select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    judge = quality.learn(documents, labels)
    found = quality.score(documents, judge, keep=["doc_id"])
    return found.select("document.doc_id", kept_back(F.col("document.doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
