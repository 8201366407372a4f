"""Batch-keyed output folders written by streaming micro-batches.

Each micro-batch writes its rows to ``<table>/batch_id=<n>`` with mode
``overwrite``.  When a query restarts from its checkpoint, Spark replays the
last uncommitted batch with the same input, and the replay overwrites the
folder - so each batch lands exactly once.  A folder only counts once Spark's
job commit has written its ``_SUCCESS`` marker, so a batch killed half-way is
invisible to readers until its replay replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def batch_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(table_dir, batch_id))


def committed_batch_paths(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of ``table_dir`` whose batch write completed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("batch_id=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append(p.toString())
    return sorted(out)


def read_batches(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    paths = committed_batch_paths(spark, table_dir)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
