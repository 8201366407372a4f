"""The corpus operators applied to whole tables, each a function of ``(spark, base_dir)``.

``base_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages``,
``conversations`` and ``embeddings``.  Vocabulary files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm import (bpe, chat, decontaminate, factor_dedup, neighbours, ngram_join, quality, quality_rules, suffix_dedup,
                           token_counts, warc, whitening)
from meteolake.llm.term_blocks import written
from meteolake.session import checkpoint_dir


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document to token ids and decode it again, with digests of both to compare runs."""
    encode, decode = bpe.codec(spark, _vocabulary("byte_bpe_50k.json"))
    ids = _table(spark, base, "documents").select("doc_id", encode("text").alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(decode("ids").cast("binary"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a 4096-token context."""
    counts = token_counts.count_tokens(_table(spark, base, "documents"), _vocabulary("piece_bpe_32k.model"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def nearest_vectors(spark: SparkSession, base: str, every: int = 20, k: int = 20) -> DataFrame:
    """The 20 nearest vectors of every twentieth id, searched for among all vectors."""
    vectors = _table(spark, base, "embeddings")
    index = neighbours.build_index(vectors, k)
    return neighbours.nearest(index, vectors.where(F.col("vec_id") % every == 0), k)


def benchmark_hits(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document lie in passages of the benchmark, and of which items."""
    docs = decontaminate.find_matches(_table(spark, base, "documents").select("doc_id", "text"), _table(spark, base, "benchmark"))
    items = F.array_sort(F.array_distinct(F.array_compact(F.col("found.matches.item_id"))))
    return docs.select("doc_id", "found.n_words", "found.n_hit", items.alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def web_archive(spark: SparkSession, base: str) -> DataFrame:
    """Store all pages in web archives and list the records that a reader finds in them."""
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    warc.write_archives(_table(spark, base, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: digests of their turns and of the text under the loss mask."""
    formatted = chat.format_conversations(turns)
    told = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    read = chat.parse_conversations(formatted.withColumn("loss", chat.loss_text(formatted)))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(told).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), digest(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that an earlier place of the corpus has."""
    cut = suffix_dedup.remove_repeated_bytes(_table(spark, base, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that occur more than once."""
    cut = factor_dedup.remove_repeated_words(_table(spark, base, "documents").select("doc_id", "text"))
    return cut.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it passes its language's limits for that and for toxic words."""
    labels = _table(spark, base, "labels")
    trusted = labels.where((F.col("quality") == 1) & (F.col("toxic") == 0))
    docs = quality.score_quality(_table(spark, base, "documents").select("doc_id", "text", "lang"), trusted, toxic=labels.where("toxic = 1"))
    return docs.select("doc_id", "lang", "quality.perplexity", "quality.threshold", "quality.passes")


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which documents belong together by at least 85 % common four-word shingles, directly or through others."""
    return ngram_join.near_duplicates(_table(spark, base, "documents"), words=4, percent=85)


def whitened_embeddings(spark: SparkSession, base: str, components: int = 8) -> DataFrame:
    """All embeddings on their strongest components, uncorrelated and of unit variance, with how much each component explains."""
    vectors = _table(spark, base, "embeddings")
    model = whitening.fit(vectors, components)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    found = whitening.whiten(vectors, model)
    error = whitening.identity_error(found, len(model.explained))
    explained = F.array(*map(F.lit, model.explained))
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        F.col("value").alias("whitened"), F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Counts that describe each document, and whether fixed limits and then rules learned from the labels keep it."""
    texts = written(quality_rules.add_statistics(_table(spark, base, "documents")).withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))))
    labels = _table(spark, base, "labels").select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = quality_rules.learn(texts.where(~F.col("base_failed")).join(labels, "doc_id"), F.col("bad"))
    return texts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & quality_rules.accepted(rules)).alias("kept"))
