"""Token counts of whole texts without tokenizing any text.

A SentencePiece BPE model never joins a word to the white space after it, so a text has as many
tokens as its space-led words have together.  Each task counts every distinct word of a block of texts
once and joins the counts to the texts' words.  Nothing is shuffled, so a frequent word costs no more
than a rare one, and a lost task is simply run again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.fingerprints import chunks
from meteolake.llm.term_blocks import BLOCK_BYTES

#: A word with the spaces before it, spaces before a line's end, or the line's end.
WORDS = re.compile(r"\n| *[^ \n]+| +")
#: How the models write a space.
SPACE = "▁"


class _Places(dict):
    def __missing__(self, word):
        self[word] = n = len(self)
        return n


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Every word occurrence as (place of text, place of word), and the distinct words."""
    places, found = _Places(), []
    for text in texts.to_pylist():
        found.append([places[w] for w in WORDS.findall(" " + text.replace(SPACE, " "))] if text else [])
    counts = [len(x) for x in found]
    flat = np.fromiter((w for x in found for w in x), np.int64, sum(counts))
    return np.repeat(np.arange(len(found)), counts), flat, pa.array(list(places), pa.string())


def _piece_counter(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    with open(path, "rb") as file:
        model = file.read()
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [own.id_to_piece(i) for i in range(own.get_piece_size())]
    if any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError(f"{path} has pieces that reach across words")
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        # A line's end keeps the space that the library puts before a text away from the word.
        alone = len(own.encode("\n"))
        for texts in batches:
            found = [np.zeros(0, np.int64)]
            for piece in chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text", BLOCK_BYTES):
                doc, word, distinct = words(piece.column(0))
                sizes = []
                for start in range(0, len(distinct), 10_000):
                    some = distinct.slice(start, 10_000).to_pylist()
                    sizes += [len(x) - alone for x in own.encode(["\n" + w for w in some], num_threads=1)]
                found.append(np.bincount(doc, np.array(sizes, np.int64)[word], piece.num_rows).astype(np.int64))
            yield pa.array(np.concatenate(found))

    return count


def count_tokens(docs: DataFrame, model_path: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of every row, with ``n_bytes`` (UTF-8) and ``n_tokens`` of its text.

    Null and empty texts have no tokens.  Rows are counted one by one, so repeated rows stay.
    ``model_path`` is a SentencePiece BPE model that the driver can read.
    """
    count = _piece_counter(docs.sparkSession, model_path)
    return docs.select(*keep, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), count(text).alias("n_tokens"))
