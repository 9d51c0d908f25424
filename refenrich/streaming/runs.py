"""Running streams: checkpoints, state, and outputs written batch by batch.

A micro-batch is written as plain Parquet to a folder of its own, named after
the stream and the number of the batch.  A batch that is replayed after a
failure writes its folder anew if it was not complete and leaves it alone if it
was, and a stream with a new checkpoint adds folders, so readers of the whole
output see every batch once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from refenrich.sources.kafka import Topic

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the
    checkpoint folder) rather than in executor memory.  A restarted query
    keeps the provider recorded in its checkpoint."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def checkpoint_location(out: str, checkpoint_dir: str | None, name: str) -> str:
    return checkpoint_dir.rstrip("/") if checkpoint_dir else f"{out}/_checkpoints/{name}"


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Start a stream writer with its checkpoint and an availableNow trigger,
    and wait until it has processed everything present."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def run_into(rows: DataFrame, sink: str | Topic, checkpoint: str) -> DataFrame | None:
    """Append a stream to a folder or a topic until it has caught up; a
    folder's rows are read back."""
    if isinstance(sink, Topic):
        run_until_caught_up(sink.writer(rows), checkpoint)
        return None
    run_until_caught_up(rows.writeStream.format("parquet").outputMode("append").option("path", sink), checkpoint)
    return rows.sparkSession.read.schema(rows.schema).parquet(sink)


def batch_name(df: DataFrame, batch_id: int) -> str:
    """A name for a micro-batch that no other batch or stream has."""
    return f"{df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(hadoop_path)


def write_batch(df: DataFrame, path: str, batch_id: int, part: str | None = None, **options) -> None:
    """Write a micro-batch as one folder of the table at ``path``, unless that is complete."""
    folder = f"{path}/writer={batch_name(df, batch_id)}"
    if path_exists(df.sparkSession, f"{folder}/_SUCCESS"):
        return
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**options)
    (writer.partitionBy(part) if part else writer).parquet(folder)


def batch_writer(path: str, prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
                 part: str | None = None, **options) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that writes what ``prepare`` makes of a batch."""
    return lambda df, batch_id: write_batch(prepare(df), path, batch_id, part, **options)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of all batches written to ``path``; none before the first batch."""
    # An empty folder keeps the table readable from the start.
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/writer=none")
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def read_state(spark: SparkSession, checkpoint: str, schema: str, **options: str) -> DataFrame:
    """What a stream keeps in its state after the last batch, as columns of ``schema``.

    ``options`` name the part: stateVarName for a state variable of user code,
    joinSide for a side of a join.  Nothing before the first batch.
    """
    if not path_exists(spark, f"{checkpoint}/commits/0"):
        return spark.createDataFrame([], schema)
    return spark.read.format("statestore").option("path", checkpoint).options(**options).load()


def compact_batches(latest: DataFrame, path: str) -> None:
    """Write the latest rows of a table to another one, which needs no older batches.

    A stream that goes on from the same checkpoint may add its batches there.
    """
    latest.write.mode("overwrite").parquet(f"{path}/writer=compacted")
