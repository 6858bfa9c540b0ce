"""Append-only tables on Parquet, with insert-if-absent and replay safety.

Parquet has no UPDATE and no unique constraint.  A stored table is therefore
a read-only base (the table as it was handed over) plus appended batches in a
folder partitioned by ``batch_id``.  Writing a batch id that already exists is
a no-op, so a retried or replayed batch never adds rows twice, and readers
see a batch only after Spark's commit protocol has moved it into place.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

BATCH = "batch_id"
# For tables of very many short rows: neighbouring rows that are alike compress well, if a page holds enough of them.
LONG_PAGES = {"compression": "zstd", "parquet.page.size": 8 << 20, "parquet.page.row.count.limit": 8 << 20}


def read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


class AppendOnlyTable:
    """A base DataFrame plus batches appended below ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.base = base

    def _stored_schema(self) -> T.StructType:
        return T.StructType([*self.schema.fields, T.StructField(BATCH, T.StringType())])

    def delta(self) -> DataFrame:
        """Every appended row, with its ``batch_id``."""
        df = read_or_none(self.spark, self.path, self._stored_schema())
        if df is None:
            return self.spark.createDataFrame([], self._stored_schema())
        return df

    def read(self) -> DataFrame:
        """Base rows plus appended rows, in the declared columns."""
        appended = self.delta().select(*self.schema.names)
        if self.base is None:
            return appended
        return self.base.select(*self.schema.names).unionByName(appended)

    def batch(self, batch_id: str) -> DataFrame:
        """Rows appended by one batch (partition-pruned read)."""
        return self.delta().filter(F.col(BATCH) == batch_id).select(*self.schema.names)

    def has_batch(self, batch_id: str) -> bool:
        return self.delta().filter(F.col(BATCH) == batch_id).limit(1).count() > 0

    def append(self, rows: DataFrame, batch_id: str, rows_per_file: int = 0) -> DataFrame:
        """Append ``rows`` as batch ``batch_id`` unless that batch is stored already.

        Readers take thousands of rows of a file at once, so a table of very
        long rows needs a bound on ``rows_per_file``.
        """
        if not self.has_batch(batch_id):
            (rows.select(*self.schema.names).withColumn(BATCH, F.lit(batch_id))
             .write.mode("append").option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).partitionBy(BATCH).parquet(self.path))
        return self.batch(batch_id)

    def append_if_absent(self, rows: DataFrame, keys: list[str], batch_id: str) -> DataFrame:
        """Append the rows whose ``keys`` are not stored yet; return what was appended.

        Existing keys are found with an anti join against the stored table,
        so the store is never collected; the batch itself must already hold
        one row per key (see ``first_per_key``).
        """
        if self.has_batch(batch_id):
            return self.batch(batch_id)
        fresh = rows.join(self.read().select(*keys).distinct(), keys, "left_anti")
        return self.append(fresh, batch_id)


def first_per_key(rows: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row per ``keys`` by ``order`` (the first row wins)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def read_published(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table published at ``path``, if there is one."""
    root = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(root):
        return None
    versions = sorted((s.getPath() for s in files.listStatus(root)), key=lambda p: p.getName(), reverse=True)
    done = (p for p in versions if files.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))
    newest = next(done, None)
    return None if newest is None else spark.read.parquet(newest.toString())


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Publish ``df`` in full as the newest version at ``path`` and return it as stored.

    Readers see a version only once it is complete.  Older versions stay, so a
    result handed out earlier, or the version ``df`` is made from, stays readable.
    """
    return write_table(df, f"{path.rstrip('/')}/version-{time.time_ns():020d}", LONG_PAGES)


def write_table(df: DataFrame, path: str, options: dict[str, str | int] | None = None) -> DataFrame:
    """Write ``df`` to a new folder and return the stored copy (cuts lineage)."""
    df.write.mode("errorifexists").options(**(options or {})).parquet(path)
    return df.sparkSession.read.parquet(path)
