"""Intermediate tables of one run in the shared folder, removable once they have served."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flatwatch.session import run_dir
from flatwatch.sources.store import write_table


class Scratch:
    """Tables below a new folder of ``spark.checkpoint.dir``; any executor can read them again after a loss."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.root, self.made = spark, run_dir(spark, name), set()

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        self.made.add(name)
        return write_table(rows, f"{self.root}/{name}")

    def remove(self, *names: str) -> None:
        """Delete tables that this object wrote and nothing reads any more."""
        for name in names:
            self.made.remove(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
