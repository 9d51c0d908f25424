"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from refenrich.session import run_dir


def helper_prefix(df: DataFrame) -> str:
    """Underscores that no column of ``df`` starts with, for names of helper columns."""
    prefix = "_"
    while any(c.startswith(prefix) for c in df.columns):
        prefix += "_"
    return prefix


class Scratch:
    """Tables that one run of a job writes, reads again and may drop.

    Writing cuts the lineage: an executor lost later costs a read of the
    shared folder, not a recomputation.  Only folders made here are removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = run_dir(spark, job)
        self._made: dict[int, tuple[DataFrame, str]] = {}

    def path(self, name: str) -> str:
        """A path of this run for data that stays."""
        return f"{self._root}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` written as Parquet and read back."""
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._made[id(table)] = (table, path)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables that ``keep`` returned and nothing reads any more."""
        for table in tables:
            _, path = self._made.pop(id(table))
            hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            conf = self._spark._jsparkSession.sessionState().newHadoopConf()
            hadoop_path.getFileSystem(conf).delete(hadoop_path, True)
