"""From raw documents to token ids for language-model training, in five stages.

Each stage is a function of ``(spark, docs, base_dir)`` and works on all that the one before it kept.
``run`` applies them to the table ``documents`` in ``base_dir`` and writes each stage's result as Parquet
before the next one reads it.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import bpe, decontaminate, ngram_join, quality, suffix_dedup
from meteolake.session import checkpoint_dir

#: Repeated passages shorter than this (some 35 words) are common phrases and stay.
PASSAGE_BYTES = 200


def keep_good_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds too surprising, and those with toxic words."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    trusted = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0))
    return quality.score_quality(docs, trusted, "_quality", labels.where("toxic = 1")).where("_quality.passes").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its five-word shingles."""
    return ngram_join.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return suffix_dedup.dedup_texts(docs, PASSAGE_BYTES).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that share ten words in a row with the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit), and whether they decode to its text."""
    encode, decode = bpe.codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = docs.withColumn("token_ids", encode("text"))
    return ids.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                      (decode("token_ids") == F.coalesce("text", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    docs = spark.read.parquet(f"{base}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, base).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
