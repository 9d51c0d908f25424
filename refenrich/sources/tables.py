"""Batch and streaming readers for the tables, with declared schemas.

Jobs take a ``source``: the folder that holds the tables as Parquet, or the
tables themselves as DataFrames by name, such as a stream read from a topic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from refenrich.sources.schemas import TABLES

Source = str | Mapping[str, DataFrame]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """One table of ``source``, read with its declared schema."""
    if not isinstance(source, str):
        return source[name]
    return spark.read.schema(TABLES[name]).parquet(table_path(source, name))


def stream_table(spark: SparkSession, source: Source, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """One table of ``source`` as a stream, from its files (``<name>.parquet``) or as given.

    A table stored as a folder is streamed from that folder.  One stored as
    single files is streamed by pointing the file source at the folder with a
    glob filter, so new files of the same name pattern are picked up as they land.
    """
    if not isinstance(source, str):
        return source[name]
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source, name)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(source.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.exists(hadoop_path) and files.getFileStatus(hadoop_path).isDirectory()


def read_trades(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "trades")


def read_instrument_changes(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "instrument_changes")


def read_topic_messages(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "topic_messages")


def read_lookup_probes(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "lookup_probes")
