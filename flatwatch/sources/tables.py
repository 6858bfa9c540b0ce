"""Typed scans of the stored tables.

A table is one Parquet file or folder named ``<name>.parquet`` below a data
folder.  The file's own schema is checked against the declared one before any
row is read, so a renamed or retyped column stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flatwatch.schemas import TABLES


class SchemaMismatch(ValueError):
    """A stored file's columns differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a table is stored as a folder of part files, in any file system Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(at) and files.getFileStatus(at).isDirectory()


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking that every part file agrees."""
    found = spark.read.option("mergeSchema", is_folder(spark, path)).parquet(path).schema
    if _shape(found) != _shape(schema):
        raise SchemaMismatch(f"{path}: expected {_shape(schema)}, found {_shape(found)}")
    return spark.read.schema(schema).parquet(path)


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Typed scan of one of the declared tables (every row, unchanged)."""
    return read_declared(spark, table_path(data_dir, name), TABLES[name])


class Tables:
    """Lazy access to the declared tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = scan_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self[name]
        raise AttributeError(name)
