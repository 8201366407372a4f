"""The terms of documents in blocks, for joins that carry each term once a block.

A join of every (document, term) pair with a table of term values moves as many rows as the corpus
has words, and a frequent term puts a row of each document into one task.  Here the terms of a
few thousand documents stay together, packed in their order, and only the block's distinct terms are joined.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from meteolake.llm.fingerprints import chunks
from meteolake.session import checkpoint_dir

#: Bytes of text whose terms share one block.
BLOCK_BYTES = 16 << 20


class Workspace:
    """Tables that a job writes on its way, in a folder of its own in the cluster's shared checkpoint folder.

    ``clear`` deletes the folder, so that a job of many steps holds no more than its last ones need.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark)}/{uuid.uuid4()}"

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4()}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def clear(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def written(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once as a table in the cluster's shared checkpoint folder."""
    return Workspace(df.sparkSession).write(df)


#: Rows of a join's smaller side that every task may hold.
HELD_ROWS = 2_000_000


def small_side(df: DataFrame) -> DataFrame:
    """``df``, a few numbers a row, marked for broadcast if it is small enough; else the join shuffles."""
    return F.broadcast(df) if df.count() <= HELD_ROWS else df


def term_blocks(docs: DataFrame, text: str, keep: list[str], term_type: T.DataType,
                terms_of: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, pa.Array]]) -> DataFrame:
    """Write one row per block: its documents' ``keep`` columns, its distinct terms, where they occur.

    ``terms_of`` gets some texts and returns the offsets of each text's terms, the place of every term among
    the distinct ones, and the distinct terms.
    """
    kept = T.StructType([docs.schema[c] for c in keep])
    schema = T.StructType([
        T.StructField("block", T.LongType()), T.StructField("docs", T.ArrayType(kept)),
        T.StructField("terms", T.ArrayType(term_type)), T.StructField("entries", T.BinaryType()), T.StructField("size", T.LongType())])
    arrow = to_arrow_schema(schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(chunks(batches, text, BLOCK_BYTES)):
            offsets, place, terms = terms_of(batch.column(text))
            entries = np.concatenate([offsets, place], dtype=np.int32, casting="unsafe")
            size, entries = len(entries), pa.compress(entries.tobytes(), "zstd", asbytes=True)
            rows = pa.StructArray.from_arrays([batch.column(c) for c in keep], fields=list(arrow.field("docs").type.value_type))
            one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values).cast(kind)
            yield pa.RecordBatch.from_arrays([
                pa.array([first + number]), one(rows, arrow.field("docs").type), one(terms, arrow.field("terms").type),
                pa.array([entries], pa.binary()), pa.array([size])], schema=arrow)

    return written(docs.select(*keep, text).mapInArrow(blocks, schema))


def summaries(blocks: DataFrame, values: DataFrame, names: list[str], results: list[str], summarise: Callable[..., tuple[np.ndarray, ...]]) -> DataFrame:
    """Per document the numbers ``results`` that ``summarise`` makes of the values of its terms, in their order.

    ``values`` has one row per term, in column ``term``, and the value columns ``names``; terms without a row
    count as zero.  ``summarise`` gets offsets of texts and an array for each name.
    """
    kept = blocks.schema["docs"].dataType.elementType
    schema = T.StructType([*kept.fields, *(T.StructField(n, T.DoubleType()) for n in results)])
    arrow = to_arrow_schema(schema)
    terms = blocks.select("block", F.posexplode("terms").alias("place", "term"))
    found = (terms.join(values, "term").groupBy("block")
             .agg(F.collect_list(F.struct("place", *(F.col(n).cast("double").alias(n) for n in names))).alias("found")))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, found, size = batch.column("docs")[i].values, batch.column("found")[i].values, batch.column("size")[i].as_py()
                entries = np.frombuffer(pa.decompress(batch.column("entries")[i].as_py(), size * 4, "zstd", asbytes=True), np.int32)
                offsets, place = entries[:len(rows) + 1], entries[len(rows) + 1:]
                value = np.zeros((len(names), place.max(initial=-1) + 1))
                if found is not None and len(found):
                    for own, n in zip(value, names, strict=True):
                        own[found.field("place").to_numpy()] = found.field(n).to_numpy(zero_copy_only=False)
                told = [summarise(np.array([0, b - a]), *value[:, place[a:b]]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*rows.flatten(), *(pa.array(np.concatenate(x)) for x in zip(*told, strict=True))], schema=arrow)

    return (blocks.select("block", "docs", "entries", "size").join(found, "block", "left")
            .mapInArrow(each, schema))
