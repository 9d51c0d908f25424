"""Topics of a Kafka cluster as streams in and out.

These need Spark's Kafka connector (``spark-sql-kafka-0-10``) on the session's
class path.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter


def read_topics(spark: SparkSession, servers: str, topics: list[str], start: str = "earliest",
                **options: str) -> DataFrame:
    """Records of ``topics`` as a stream with the columns of topic_messages.

    ``start`` is earliest, latest or JSON with an offset for each partition; a
    run with a checkpoint goes on where the last one stopped.  ``options`` go to
    the connector, such as maxOffsetsPerTrigger.
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", ",".join(topics)).option("startingOffsets", start).options(**options).load())


def topic_records(rows: DataFrame, key: str) -> DataFrame:
    """Rows as topic records: the text of column ``key``, and all columns as a JSON object."""
    value = F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"})
    return rows.select(F.encode(F.col(key).cast("string"), "UTF-8").alias("key"),
                       F.encode(value, "UTF-8").alias("value"))


class Topic(NamedTuple):
    """A topic that a stream is written to, with the column that becomes the record key."""

    servers: str
    name: str
    key: str

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        return (topic_records(rows, self.key).writeStream.format("kafka")
                .option("kafka.bootstrap.servers", self.servers).option("topic", self.name))
