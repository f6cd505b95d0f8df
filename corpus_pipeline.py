"""Clean a text corpus for training: five stages, each written as Parquet and read again.

Toxic documents go, one document of each group of near copies stays, passages
that came before are cut out, documents with benchmark passages go, and what
is left is encoded as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.bpe import encode_texts
from eventlens.llm.contamination import benchmark_overlap
from eventlens.llm.minhash import near_duplicates
from eventlens.llm.repeats import cut_repeats, kept_texts
from eventlens.llm.toxicity import score_severity, train_severity
from eventlens.session import work_dir


def _same_row(docs: DataFrame, listed: DataFrame):
    """True where a row of ``docs`` and one of ``listed`` (doc_id, row_key) are the same document."""
    return docs["doc_id"].eqNullSafe(listed["listed_id"]) & (F.xxhash64(docs["doc_id"], docs["text"]) == listed["row_key"])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the severity model calls toxic."""
    model = train_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rows = docs.select(F.struct("*").alias("row"), "text")
    return score_severity(rows, model).where("not toxic").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id in each group of near copies; a repeated row stays once."""
    groups = near_duplicates(docs, shingle_words=5, percent=80)
    kept = groups.where("kept or doc_id is null").select(F.col("doc_id").alias("listed_id"), "row_key").distinct()
    twice = groups.groupBy("doc_id", "row_key").count().where("count > 1").limit(1).count()
    docs = docs.join(kept, _same_row(docs, kept), "left_semi")
    return docs.dropDuplicates() if twice else docs


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that the corpus has had before.

    A column ``n_chars`` follows the text, where there is one. A null text stays null.
    """
    rest = [c for c in docs.columns if c != "text"]
    row = F.struct(F.struct(*rest).alias("rest"), F.col("text").isNull().alias("empty")).alias("row")
    cut = cut_repeats(docs.select("doc_id", "text", row), length=100, whole_characters=True).select("row", "kept_bytes")
    texts = kept_texts(cut).select("row.rest.*", F.when(~F.col("row.empty"), F.col("text")).alias("text"))
    if "n_chars" in rest:
        texts = texts.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return texts.select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of the benchmark.

    That is a run of ten of its words. Items may be shorter, down to a word that
    any text can have; these count where they make up most of the document.
    """
    found = benchmark_overlap(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), window=10)
    found = found.where("longest = 10 or 2 * n_hit > n_words").select(F.col("doc_id").alias("listed_id"), "row_key").distinct()
    return docs.join(found, _same_row(docs, found), "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every document; the vocabulary's folder is in TOKENIZER_DIR."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is kept in the shared working folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
