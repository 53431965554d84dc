"""The message inbox: a folder of Parquet files read as a stream.

Producers land files of queue deliveries in the inbox; the stream reads them
with the declared schema and a per-micro-batch limit on files, and the
checkpoint records which files were consumed.  ``stage_inbox`` lands an
existing table as such a folder, split into files in time order, to replay
history through the streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from meterflow.sources.tables import QUEUE_MESSAGES_SCHEMA, SCHEMAS, table_path

#: Input bytes of one micro-batch when a whole table is streamed (a file is never split).
BATCH_BYTES = 64 << 30


def read_inbox_stream(
    spark: SparkSession,
    inbox_dir: str,
    max_files_per_trigger: int = 1,
    schema=QUEUE_MESSAGES_SCHEMA,
) -> DataFrame:
    """Stream the inbox with a fixed schema, at most ``max_files_per_trigger`` files per batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", int(max_files_per_trigger))
        .parquet(inbox_dir)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream table ``name`` of ``data_dir`` where it lies, in micro-batches of about ``batch_bytes``.

    Nothing is copied and the batches follow no order.  The table may be one file or a folder of files.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    if fs.getFileStatus(path).isDirectory():
        return stream.parquet(path.toString())
    # A stream reads folders; the filter leaves the one file.
    return stream.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())


def stage_inbox(
    df: DataFrame, inbox_dir: str, slices: int, order_by: str = "received_at", files_per_slice: int = 1
) -> int:
    """Land ``df`` in ``inbox_dir`` as ``slices`` time slices in ``order_by`` order.

    Cut points come from ``approxQuantile`` (``slices - 1`` values reach the
    driver).  One pass over ``df`` sorts the rows into slices, in a folder beside the inbox.  Each slice is then
    landed oldest first as ``files_per_slice`` files, since a stream takes files by age; a stream reading
    ``files_per_slice`` files per trigger takes one slice per micro-batch, with one task per file.  Every row,
    identical ones included, lands in exactly one slice; rows without a time are in the first.  Returns the number
    of slices written.
    """
    slices = max(1, int(slices))
    key = F.unix_micros(F.col(order_by))
    probs = [i / slices for i in range(1, slices)]
    cuts = sorted(set(df.select(key.alias("at")).approxQuantile("at", probs, 0.001))) if probs else []
    number = sum((F.when(key > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    sorted_dir = f"{inbox_dir}-sorted"
    df.withColumn("_slice", number).write.partitionBy("_slice").parquet(sorted_dir)
    in_slices = df.sparkSession.read.schema(StructType([*df.schema, StructField("_slice", IntegerType())])).parquet(sorted_dir)
    for n in range(len(cuts) + 1):
        part = in_slices.where(F.col("_slice") == n).drop("_slice")
        part.repartition(files_per_slice).write.mode("append").parquet(inbox_dir)
    return len(cuts) + 1


def land_heartbeat(spark: SparkSession, inbox_dir: str, schema, **values) -> None:
    """Land one row with the given values, all others null, after the files already in the inbox.

    A stream only judges what lies behind its newest row; a heartbeat with a later time lets it finish
    with the rows before it when a bounded input ends.
    """
    row = tuple(values.get(name) for name in schema.names)
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(inbox_dir)
