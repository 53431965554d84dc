"""Tables that an operator writes between its steps, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.session import run_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Writes the frame once as Parquet and reads it back.

    Later steps then start from the files, also when executors are lost.
    """
    path = run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
