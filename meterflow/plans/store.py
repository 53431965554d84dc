"""Table store: the routed reading tables, the rejects table and the delivery ledger.

Each table is a folder of Parquet files (the format is a parameter), or, with
``NamedTables``, a table of the session catalog.  An append is a
dynamic-partition overwrite of one ``ingest_batch`` partition: re-running a
micro-batch under the same key replaces its own earlier output and touches
nothing else, so a replay after a crash adds no duplicate, while distinct
batches only ever add rows.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "ingest_batch"


class SchemaMismatch(ValueError):
    """The rows to append do not have the target table's columns and types."""


def _columns_of(schema) -> list[tuple[str, str]]:
    """Names and declared types; Spark reads a ``varchar(3)`` as a string and keeps its type aside."""
    return [(f.name, (f.metadata or {}).get("__CHAR_VARCHAR_TYPE_STRING", f.dataType.simpleString())) for f in schema.fields]


def _in_any_order(columns: list[tuple[str, str]]) -> list[tuple[str, str]]:
    return sorted((name.lower(), data_type) for name, data_type in columns)


class TableStore:
    """Tables kept under one root folder, one sub-folder per table name."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        # Schemas of tables seen by this store.  A long-running stream appends
        # thousands of batch partitions; reading the schema back would list
        # them all on every append.
        self._known: dict[str, list[tuple[str, str]]] = {}

    def location(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        path = jvm.org.apache.hadoop.fs.Path(self.location(table))
        fs = path.getFileSystem(jsc.hadoopConfiguration())
        return fs.exists(path) and len(fs.globStatus(jvm.org.apache.hadoop.fs.Path(
            self.location(table) + f"/{BATCH_COLUMN}=*/*.{self.fmt}"))) > 0

    def schema(self, table: str):
        return self.spark.read.format(self.fmt).load(self.location(table)).drop(BATCH_COLUMN).schema

    def columns(self, table: str) -> list[tuple[str, str]] | None:
        """Names and types of an existing table's columns, in its order; None if there is no such table."""
        if table not in self._known and self.exists(table):
            self._known[table] = _columns_of(self.schema(table))
        return self._known.get(table)

    def check_schema(self, df: DataFrame, table: str) -> None:
        """Refuse rows whose columns or types differ from the existing table; order and letter case do not matter."""
        want, have = _columns_of(df.schema), self.columns(table)
        if have is not None and _in_any_order(have) != _in_any_order(want):
            raise SchemaMismatch(f"schema of {table!r} is {have}, rows to append have {want}")

    def _as_stored(self, df: DataFrame, table: str, batch_key: str) -> DataFrame:
        """``df`` with the table's column order and the batch column."""
        self.check_schema(df, table)
        order = self._known.setdefault(table, _columns_of(df.schema))
        return df.select(*[F.col(f"`{name}`") for name, _ in order], F.lit(batch_key).alias(BATCH_COLUMN))

    def append(self, df: DataFrame, table: str, batch_key: str) -> None:
        """Append ``df`` to ``table`` as batch ``batch_key`` (idempotent per key)."""
        (
            self._as_stored(df, table, batch_key)
            .write.format(self.fmt)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .save(self.location(table))
        )

    def read_batches(self, table: str) -> DataFrame:
        """The table's rows with the key of the batch that wrote each."""
        return self.spark.read.format(self.fmt).load(self.location(table))

    def read(self, table: str) -> DataFrame:
        return self.read_batches(table).drop(BATCH_COLUMN)


class NamedTables(TableStore):
    """Tables of the session catalog, addressed by name, with the same calls as a folder store.

    With ``database`` all tables live there.  The catalog takes only plain names and ignores letter case, so any
    other name gets the digest of its exact text as an ending, and different names are different tables.
    Without it names are used as they are.  ``create`` False refuses appends to tables that do not exist.
    """

    def __init__(self, spark: SparkSession, database: str | None = None, create: bool = True):
        super().__init__(spark, "")
        self.database = database
        self.create_missing = create

    def name_of(self, table: str) -> str:
        if not self.database:
            return table
        if re.fullmatch(r"[a-z][a-z0-9_]*(?<!_x[0-9a-f]{8})", table):
            return f"{self.database}.{table}"
        return f"{self.database}.{re.sub('[^a-z0-9]', '_', table.lower())}_x{hashlib.sha256(table.encode()).hexdigest()[:8]}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name_of(table))

    def schema(self, table: str):
        return self.read(table).schema

    def create(self, table: str, columns: list[tuple[str, str]]) -> None:
        """Create an empty table with the given column names and types."""
        fields = ", ".join(f"`{name}` {data_type}" for name, data_type in columns)
        self.spark.sql(
            f"CREATE TABLE {self.name_of(table)} ({fields}, {BATCH_COLUMN} STRING) "
            f"USING {self.fmt} PARTITIONED BY ({BATCH_COLUMN})"
        )

    def append(self, df: DataFrame, table: str, batch_key: str) -> None:
        if not self.exists(table):
            if not self.create_missing:
                raise SchemaMismatch(f"there is no table {self.name_of(table)!r}")
            self.create(table, _columns_of(df.schema))
        # Naming the partition leaves all others as they are.  A micro-batch has a session of its own.
        df.sparkSession.sql(
            f"INSERT OVERWRITE {self.name_of(table)} PARTITION ({BATCH_COLUMN} = '{batch_key}') SELECT * FROM {{rows}}",
            rows=self._as_stored(df, table, batch_key).drop(BATCH_COLUMN),
        )

    def read_batches(self, table: str) -> DataFrame:
        return self.spark.table(self.name_of(table))
