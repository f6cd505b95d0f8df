"""The text-corpus jobs: each applies one operator to its whole table.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
Parquet, and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bpe import token_digests
from eventlens.llm.contamination import benchmark_overlap
from eventlens.llm.credentials import find_secrets, labelled_strings, train_pairs
from eventlens.llm.fingerprints import compare_neighbours
from eventlens.llm.interactions import audit_filters
from eventlens.llm.language import predict_language, train_language
from eventlens.llm.lattice import text_likelihood
from eventlens.llm.minhash import near_duplicates
from eventlens.llm.pagetext import extract_text
from eventlens.llm.repeats import cut_repeats
from eventlens.llm.toxicity import score_severity, train_severity
from eventlens.llm.urls import judge_urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents: four-word shingles, similarity of 0.8 or more."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=4, percent=80)


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document; the vocabulary's folder is in TOKENIZER_DIR."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(_table(spark, folder, "documents"), ranks)


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents")
    model = train_severity(docs, _table(spark, folder, "labels"))
    return score_severity(docs.select("doc_id", "text"), model).drop("text")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words or more in every document."""
    found = benchmark_overlap(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that came before."""
    cut = cut_repeats(_table(spark, folder, "documents").select("doc_id", "text"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the ids is kept from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = train_language(docs.where(~held_out))
    return predict_language(docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page."""
    return extract_text(_table(spark, folder, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))


# Hosts and paths with a known verdict.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the address of every page."""
    pages = judge_urls(_table(spark, folder, "pages").select("page_id", "url"), URL_RULES)
    return pages.select("page_id", "host", "path", "rule", "verdict")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fifth of the ids is kept from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scores = text_likelihood(_table(spark, folder, "documents").select("doc_id", "text"), held_out, pieces)
    return scores.withColumn("held_out", held_out)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose second half comes from the next one."""
    return compare_neighbours(_table(spark, folder, "documents").select("doc_id", "text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts and places of the known kinds, and all places."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_pairs(labelled_strings(docs))).select("doc_id", "secrets")
    count = lambda name: F.size(F.filter("secrets", lambda span: span["kind"] == name)).cast("long").alias(f"n_{name}")
    places = lambda spans: F.concat_ws(",", F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])))
    known = F.filter("secrets", lambda span: span["kind"] != "random")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(places(known), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"), count("random"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes in every order, for each source."""
    return audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
