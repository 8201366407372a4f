"""Exact removal of repeated byte strings, by grouping windows of a fixed length.

Windows of ``length`` bytes are grouped by the least fingerprint inside them, then by the text around it, then one by
one; windows that stay together are equal.  No suffix array is built.  ``repeats`` has these steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.repeats import Bytes, remove_repeats


def remove_repeated_bytes(docs: DataFrame, length: int = 100, text: str = "text") -> DataFrame:
    """``docs`` without the bytes that lie in a ``length``-byte string which also starts earlier in the corpus.

    Earlier means in a smaller ``doc_id`` or further left.  ``text`` becomes binary; ``n_units`` counts its
    bytes, ``n_removed`` those removed in ``n_spans`` runs.  Null text counts as empty.
    """
    return remove_repeats(docs, Bytes, length, keep_first=True, text=text)


def dedup_texts(docs: DataFrame, length: int = 100, text: str = "text") -> DataFrame:
    """``docs`` with the same columns and no repeated passages.

    Characters cut in half are dropped, and with them U+FFFD in texts that lose a passage; other texts stay as they are.
    """
    aside = {c: f"_own_{c}" for c in docs.columns if c in ("n_units", "n_removed", "n_spans")}
    cut = remove_repeated_bytes(docs.withColumnsRenamed(aside), length, text)
    kept = F.col(text).cast("string")
    whole = F.when(F.col("n_removed") == 0, kept).otherwise(F.regexp_replace(F.make_valid_utf8(kept), "�+", ""))
    cut = cut.withColumn(text, whole).drop("n_units", "n_removed", "n_spans")
    return cut.withColumnsRenamed({own: c for c, own in aside.items()}).select(*docs.columns)
