"""Session settings the operators rely on, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Within a JSON object a repeated key takes its last value, as in Python's
# json module; Spark's variant parser refuses such objects unless told so.
_JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the JSON operators need (idempotent)."""
    for key, value in _JSON_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only when
    neither is set, as in a local test session, a fresh local folder is made and
    registered, so that lineage cuts and job outputs always land in the folder
    the cluster names.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current and not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not current:
        current = tempfile.mkdtemp(prefix="meterflow-")
        sc.setCheckpointDir(current)
    return current.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def landed(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps and lost executors do not compute it again."""
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def landed_apart(df: DataFrame, label: str, name: str, value: Column) -> DataFrame:
    """``df`` with the text ``value`` as column ``name``, landed in a folder per text.

    A filter on that column reads only the files of the texts it asks for, dealt evenly to the tasks.
    """
    path = run_dir(df.sparkSession, label)
    df.withColumn(name, value).write.partitionBy(name).parquet(path)
    return df.sparkSession.read.schema(StructType([*df.schema, StructField(name, StringType())])).parquet(path)
