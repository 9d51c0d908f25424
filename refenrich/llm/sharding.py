"""Random order for tables larger than memory, written as shards of equal length."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from refenrich.llm.scratch import Scratch

# Bytes that a record takes besides its text.
RECORD_BYTES = 16


def record_size(text: str = "text") -> F.Column:
    """Bytes of a record: its text in UTF-8 (none if null) and a fixed share."""
    return F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long") + RECORD_BYTES


def shuffled_shards(docs: DataFrame, shards: int, seed: int, bucket_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` (with a column text) in random order, dealt to ``shards`` shards.

    The first pass scatters rows over buckets of about ``bucket_bytes`` by a
    seeded hash of the whole row.  The second reads each bucket into memory and
    puts it in random order, each order being equally likely.  Buckets one
    after another are the whole order, which is cut into shards whose numbers
    of rows differ by one at most.  A task needs several times ``bucket_bytes``
    of memory; large tables need large buckets, as each is a shuffle partition.

    Returns all columns and shard (from 0) and slot (the place in the shard,
    from 0), which replace columns of the same names.  The order of rows within
    a partition is that of their slots, so writing the result by shard needs no
    further shuffle.  Null and empty texts and repeated rows are dealt like any
    others; rows equal in every column fall into the same bucket.
    """
    rows, size = docs.agg(F.count("*"), F.sum(record_size())).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    record = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("shard", "slot")])
    scattered = (docs.select(record.alias("record"))
                 .withColumn("order", F.xxhash64(F.lit(seed), "record"))
                 .withColumn("bucket", F.coalesce(F.pmod("order", F.lit(buckets)).cast("int"), F.lit(0))))
    starts = (scattered.groupBy("bucket").agg(F.count("*").alias("n"))
              .select(F.col("bucket").alias("of"),
                      (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("start")))
    # Sorted first, so that a repeated run gives the same order.
    filled = (scattered.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket", "order")
              .groupBy("bucket").agg(F.collect_list("record").alias("records")))
    place = F.col("start") + F.col("at")
    # A row for each bucket is small enough to broadcast, and spares records a second shuffle.
    return (filled.join(F.broadcast(starts), F.col("bucket") == F.col("of"))
            .select("start", F.posexplode(F.shuffle("records", F.lit(seed))).alias("at", "record"))
            .withColumn("shard", F.call_function("div", (place + 1) * shards - 1, F.lit(rows)).cast("int"))
            .withColumn("slot", place - F.call_function("div", F.col("shard") * F.lit(rows).cast("long"), F.lit(shards)))
            .select("record.*", "shard", "slot"))


def write_shards(docs: DataFrame, path: str, shards: int, seed: int, **options) -> None:
    """Write ``docs`` in random order as one folder of Parquet files for each shard."""
    (shuffled_shards(docs, shards, seed, **options).sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to 40 shards in random order; where each one stands."""
    path = Scratch(spark, "shards").path("documents")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_shards(docs, path, shards=40, seed=7)
    schema = docs.schema.add("slot", LongType()).add("shard", IntegerType())
    return spark.read.schema(schema).parquet(path).select(
        "doc_id", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
