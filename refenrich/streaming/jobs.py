"""Streaming jobs over the trade stream, the instrument changelog and raw
topic records.

Every job reads its input with a declared schema through the file source
(the same plans run on the Kafka source), writes with a checkpoint, and is
run here with an ``availableNow`` trigger: it processes everything present,
commits, and stops; started again with the same checkpoint it resumes after
the last committed micro-batch.  Each job returns its final result read back
from what it wrote.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BinaryType, BooleanType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)

from refenrich.functions.times import utc_date_text
from refenrich.operators.lookup import lookup_flag, lookup_inner
from refenrich.operators.routing import found_route, read_routes, write_routes
from refenrich.operators.tables import latest_per_key
from refenrich.plans.common import current_table, output_dir
from refenrich.plans.enrichment import CURRENT_INSTRUMENTS_CTE as _CIT
from refenrich.plans.topics import DECODED_INSTRUMENT_UPDATES_SQL as _DECODED_UPDATES
from refenrich.plans.topics import DECODED_TRADE_EVENTS_SQL as _DECODED_EVENTS
from refenrich.sources.schemas import (
    INSTRUMENT, INSTRUMENT_UPDATE_VALUE, MONEY, TRADE_EVENT_VALUE, TRADES,
)
from refenrich.sources.kafka import Topic
from refenrich.sources.tables import Source, stream_table
from refenrich.sources.topics import decode_topic, utf8_text
from refenrich.streaming.runs import (
    batch_name, batch_writer, checkpoint_location, read_batches, run_into, run_until_caught_up, write_batch,
)

TRADE_COLUMNS = [f.name for f in TRADES.fields]
# Offsets of a topic partition that are compared and written together.
OFFSETS_PER_PART = 1_000_000


def _first_delivery_writer(path: str, keys: list[str], part: Column):
    """foreachBatch function that writes each distinct record once, however late
    it comes.

    Records are compared on ``keys`` with those of the batch and those already
    written.  Output is partitioned by ``part``, a function of the keys, and
    only the parts that a batch touches are read.  A replayed micro-batch
    replaces what it wrote; a stream with a new checkpoint adds what is new.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        writer = batch_name(df, batch_id)
        schema = StructType([*df.schema.fields, StructField("writer", StringType()), StructField("part", StringType())])
        # An empty folder keeps the output readable before the first batch.
        spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{path}/writer=none/part=none")
        fresh = df.dropDuplicates(keys).withColumn("part", part.cast("string")).persist()
        try:
            parts = [r["part"] for r in fresh.select("part").distinct().collect()]
            written = (spark.read.schema(schema).parquet(path)
                       .where(F.col("part").isin(parts) & (F.col("writer") != writer))
                       .select(*[F.col(k).alias(f"_{k}") for k in keys]))
            known = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
            write_batch(fresh.join(written, known, "left_anti"), path, batch_id, "part")
        finally:
            fresh.unpersist()
    return write


def _snapshot(spark: SparkSession, source: Source, out: str) -> DataFrame:
    """Write the current instrument table once and read it back, so every
    micro-batch joins the same materialized snapshot."""
    current_table(spark, source).write.mode("overwrite").parquet(f"{out}/snapshot")
    return spark.read.parquet(f"{out}/snapshot")


def stream_enrich_drop_misses(spark: SparkSession, source: Source, out_dir: str | None = None,
                              checkpoint_dir: str | None = None,
                              max_files_per_trigger: int | None = None,
                              topic: Topic | None = None) -> DataFrame | None:
    """Enrich streamed trades from the current instrument table; misses are
    dropped.  The file sink with a checkpoint gives exactly-once output; with a
    ``topic``, the records go there at least once and are not read back."""
    out = output_dir(spark, "stream_enrich_drop_misses", out_dir)
    table = _snapshot(spark, source, out)
    trades = stream_table(spark, source, "trades", max_files_per_trigger)
    enriched = lookup_inner(trades, table, "isin").select(
        F.col("isin").alias("key"), F.col("txn_id").alias("id"), "amount", "number",
        F.col("instrument.name").alias("name"), F.col("instrument.value").alias("value"),
        F.col("instrument.country").alias("country"))
    return run_into(enriched, topic or f"{out}/output", checkpoint_location(out, checkpoint_dir, "enrich"))


def found_not_found_routing(spark: SparkSession, source: Source, out_dir: str | None = None,
                            checkpoint_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Flag streamed trades found or not found and route them to the output
    and not-found folders (``route=output`` and ``route=not-found``)."""
    out = output_dir(spark, "found_not_found_routing", out_dir)
    table = _snapshot(spark, source, out)
    trades = stream_table(spark, source, "trades", max_files_per_trigger)
    flagged = lookup_flag(trades, table, "isin").select(
        F.col("isin").alias("key"), "txn_id", "found", "instrument",
        found_route("found", "output", "not-found").alias("route"))
    run_until_caught_up(flagged.writeStream.foreachBatch(batch_writer(f"{out}/routes", part="route")),
                        checkpoint_location(out, checkpoint_dir, "route"))
    return spark.read.schema(flagged.schema).parquet(f"{out}/routes").select(
        "key", "txn_id", "found", "instrument", "route")


INSTRUMENT_STORE_ROW = StructType([
    StructField("isin", StringType()), StructField("change_id", LongType()),
    StructField("epoch", StringType()), StructField("changed_at", TimestampType()),
    StructField("instrument", INSTRUMENT),
])


def hydrate_instrument_store(spark: SparkSession, source: Source, out_dir: str | None = None,
                             checkpoint_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the newest change of each ISIN from the changelog stream; return the
    live rows after the run.

    Every batch adds its own newest changes, deletions included, and readers
    take the newest of all, so neither replays nor late changes can revive an
    older one.
    """
    out = output_dir(spark, "hydrate_instrument_store", out_dir)
    changes = stream_table(spark, source, "instrument_changes", max_files_per_trigger)
    newest = partial(latest_per_key, key="isin", order="change_id")
    run_until_caught_up(changes.writeStream.foreachBatch(batch_writer(f"{out}/store", newest)),
                        checkpoint_location(out, checkpoint_dir, "hydrate"))
    live = newest(read_batches(spark, f"{out}/store", INSTRUMENT_STORE_ROW)).where(F.col("instrument").isNotNull())
    return live.select("isin", "change_id", "epoch", "changed_at", "instrument.instrument_id",
                       "instrument.name", "instrument.value", "instrument.country")


KV_STORE_ROW = StructType([
    StructField("key", StringType()), StructField("value", StringType()),
    StructField("offset", LongType()), StructField("partition", IntegerType()),
])
# Records per store write batch.
KV_WRITE_BATCH = 1000


def hydrate_kv_store_batched(spark: SparkSession, source: Source, out_dir: str | None = None,
                             checkpoint_dir: str | None = None,
                             records_per_file: int = KV_WRITE_BATCH,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the plain key-value topic into a table in files of at most
    ``records_per_file`` records, the last one being whatever is left.
    Returns the latest value of each key."""
    out = output_dir(spark, "hydrate_kv_store_batched", out_dir)
    newest = partial(latest_per_key, key="key", order=["offset", "partition"])

    def newest_values(df: DataFrame) -> DataFrame:
        return newest(df.where(F.col("topic") == "kv-pairs").select(
            utf8_text("key").alias("key"), utf8_text("value").alias("value"), "offset", "partition"))

    records = stream_table(spark, source, "topic_messages", max_files_per_trigger)
    write = batch_writer(f"{out}/store", newest_values, maxRecordsPerFile=records_per_file)
    run_until_caught_up(records.writeStream.foreachBatch(write), checkpoint_location(out, checkpoint_dir, "kv"))
    return (newest(read_batches(spark, f"{out}/store", KV_STORE_ROW))
            .where(F.col("value").isNotNull()).select("key", "value"))


TOPIC_TABLE_ROW = StructType(
    [StructField("key", StringType()), StructField("partition", IntegerType()),
     StructField("offset", LongType()), StructField("deleted", BooleanType())]
    + list(INSTRUMENT_UPDATE_VALUE.fields))


def decoded_instrument_updates(records: DataFrame) -> DataFrame:
    """Instrument-updates records with a key, as store rows (tombstones
    flagged ``deleted``) plus their decode ``status``.

    Filter out rejected rows only on a persisted result (see
    :func:`keep_decodable`): a filter on the status placed directly on this
    plan would be pushed below the staged projections and re-parse the JSON
    for every reference to it.
    """
    decoded = decode_topic(records.where((F.col("topic") == "instrument-updates")
                                         & F.col("key").isNotNull()), INSTRUMENT_UPDATE_VALUE)
    return decoded.select(utf8_text("key").alias("key"), "partition", "offset",
                          (F.col("decoded.status") == "tombstone").alias("deleted"),
                          *[F.col(f"decoded.record.{f.name}").alias(f.name)
                            for f in INSTRUMENT_UPDATE_VALUE.fields],
                          F.col("decoded.status").alias("status"))


def keep_decodable(records: DataFrame, path: str, batch_id: int) -> None:
    """Decode a batch of instrument updates once, skip the undecodable ones and
    write the newest of each key to the table at ``path``."""
    decoded = decoded_instrument_updates(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_batch(newest_updates(decoded.where(F.col("status") != "rejected").drop("status")), path, batch_id)
    finally:
        decoded.unpersist()


newest_updates = partial(latest_per_key, key="key", order=["offset", "partition"])


def topic_instruments(spark: SparkSession, path: str) -> DataFrame:
    """The live instruments of a table that :func:`keep_decodable` writes."""
    return newest_updates(read_batches(spark, path, TOPIC_TABLE_ROW)).where(~F.col("deleted")).drop("deleted")


def instrument_table_from_topic(spark: SparkSession, source: Source, out_dir: str | None = None,
                                checkpoint_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Materialize the instrument-updates topic as a table: latest decodable
    record per key in log order, deleted keys dropped."""
    out = output_dir(spark, "instrument_table_from_topic", out_dir)
    records = stream_table(spark, source, "topic_messages", max_files_per_trigger)
    run_until_caught_up(
        records.writeStream.foreachBatch(lambda df, batch_id: keep_decodable(df, f"{out}/store", batch_id)),
        checkpoint_location(out, checkpoint_dir, "topic"))
    return topic_instruments(spark, f"{out}/store")


def stream_drop_redeliveries(spark: SparkSession, source: Source, out_dir: str | None = None,
                             checkpoint_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each distinct trade record once.  Copies carry the same received_at,
    so a batch is compared with the output of its own days only."""
    out = output_dir(spark, "stream_drop_redeliveries", out_dir)
    trades = stream_table(spark, source, "trades", max_files_per_trigger)
    write = _first_delivery_writer(f"{out}/output", TRADE_COLUMNS, utc_date_text("received_at"))
    run_until_caught_up(trades.writeStream.foreachBatch(write),
                        checkpoint_location(out, checkpoint_dir, "dedupe"))
    return spark.read.schema(TRADES).parquet(f"{out}/output").select(TRADE_COLUMNS)


def dedupe_topic_redeliveries(spark: SparkSession, source: Source, out_dir: str | None = None,
                              checkpoint_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the first delivery of each (topic, partition, offset).  A batch is
    compared with the output of its own ranges of offsets only."""
    from refenrich.sources.schemas import TOPIC_MESSAGES
    out = output_dir(spark, "dedupe_topic_redeliveries", out_dir)
    records = stream_table(spark, source, "topic_messages", max_files_per_trigger)
    write = _first_delivery_writer(f"{out}/output", ["topic", "partition", "offset"],
                                   F.floor(F.col("offset") / OFFSETS_PER_PART))
    run_until_caught_up(records.writeStream.foreachBatch(write),
                        checkpoint_location(out, checkpoint_dir, "dedupe"))
    return spark.read.schema(TOPIC_MESSAGES).parquet(f"{out}/output").select(TOPIC_MESSAGES.names)


LIST_ITEM = StructType([
    StructField("o1", TimestampType()), StructField("o2", StringType()),
    StructField("o3", MONEY), StructField("txn_id", StringType()),
    StructField("isin", StringType()), StructField("amount", MONEY),
    StructField("number", LongType()), StructField("received_at", TimestampType()),
])
LIST_VIEW_ROW = StructType([StructField("txnref", StringType()),
                            StructField("items", ArrayType(LIST_ITEM))])


def materialize_trade_list_view(spark: SparkSession, source: Source, out_dir: str | None = None,
                                checkpoint_dir: str | None = None,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep, per txnref, the list of its trades in arrival order as trades arrive.

    A batch adds the part of each list that it brings, and readers put the
    parts together, so a new trade never rewrites the list it belongs to.
    """
    out = output_dir(spark, "materialize_trade_list_view", out_dir)

    def list_parts(df: DataFrame) -> DataFrame:
        item = F.struct(F.col("received_at").alias("o1"), F.col("txn_id").alias("o2"), F.col("amount").alias("o3"),
                        "txn_id", "isin", "amount", "number", "received_at")
        return (df.where(F.col("txnref").isNotNull()).select("txnref", item.alias("item"))
                .groupBy("txnref").agg(F.collect_list("item").alias("items")))

    trades = stream_table(spark, source, "trades", max_files_per_trigger)
    run_until_caught_up(trades.writeStream.foreachBatch(batch_writer(f"{out}/view", list_parts)),
                        checkpoint_location(out, checkpoint_dir, "view"))
    view = (read_batches(spark, f"{out}/view", LIST_VIEW_ROW).groupBy("txnref")
            .agg(F.sort_array(F.flatten(F.collect_list("items"))).alias("items")))
    element = F.transform("items", lambda e: F.struct(
        e["txn_id"].alias("txn_id"), e["isin"].alias("isin"), e["amount"].alias("amount"),
        e["number"].alias("number"), e["received_at"].alias("received_at")))
    return view.select("txnref", element.alias("trades"),
                       F.size("items").cast("bigint").alias("n_trades"))


TOPIC_ENRICHED = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("route", StringType()), StructField("id", StringType()),
    StructField("isin", StringType()), StructField("amount", MONEY),
    StructField("instrument_name", StringType()), StructField("instrument_value", MONEY),
    StructField("country", StringType()),
])


# Trade events as decoded from the topic, with the raw record for quarantine.
STORED_EVENTS = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()),
    StructField("key", BinaryType()), StructField("value", BinaryType()),
    StructField("status", StringType()), StructField("reason", StringType()),
    StructField("id", StringType()), StructField("isin", StringType()), StructField("amount", MONEY),
])


def enrich_trade_events_topic(spark: SparkSession, source: Source, output_dir_: str,
                              checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """End-to-end job over raw topic records.

    The stream keeps the newest instrument-updates of each key, and
    each trade event once, decoded.  Once it has caught up, all events are
    routed against the instruments as they are then: ``rejected`` (null,
    undecodable) to quarantine with raw bytes and a reason, ``found`` enriched
    to the output, the rest ``parked`` unchanged.  So neither the size of the
    batches nor the order of records decides a route, and an event that was
    parked is found in the run that brings its instrument.  Restarting with the
    same checkpoint resumes after the last committed batch.
    """
    out = output_dir_.rstrip("/")
    keep_events = _first_delivery_writer(f"{out}/events", ["partition", "offset"],
                                         F.floor(F.col("offset") / OFFSETS_PER_PART))

    def process(df: DataFrame, batch_id: int) -> None:
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            keep_decodable(df, f"{out}/instruments", batch_id)
            events = decode_topic(df.where(F.col("topic") == "trade-events"), TRADE_EVENT_VALUE)
            keep_events(events.select(
                "partition", "offset", "key", "value", "decoded.status", "decoded.reason",
                *[f"decoded.record.{c}" for c in ("id", "isin", "amount")]), batch_id)
        finally:
            df.unpersist()

    records = stream_table(spark, source, "topic_messages", max_files_per_trigger)
    run_until_caught_up(records.writeStream.foreachBatch(process), checkpoint_dir)

    table = topic_instruments(spark, f"{out}/instruments").select(
        "key", F.struct("name", "value", "country").alias("instrument"))
    events = spark.read.schema(STORED_EVENTS).parquet(f"{out}/events").select(STORED_EVENTS.names)
    flagged = lookup_flag(events, table, "isin", table_key="key")
    route = (F.when(F.col("status") != "ok", "rejected").when(F.col("found"), "found").otherwise("parked"))
    routed = flagged.select(
        "partition", "offset", route.alias("route"), "id", "isin", "amount",
        F.col("instrument.name").alias("instrument_name"),
        F.col("instrument.value").alias("instrument_value"),
        F.col("instrument.country").alias("country"),
        F.when(~F.col("found"), F.col("key")).alias("raw_key"),
        F.when(~F.col("found"), F.col("value")).alias("raw_value"),
        F.coalesce("reason", F.when(F.col("status") == "tombstone", F.lit("null_value"))).alias("reason"))
    write_routes(routed, f"{out}/routes")
    return read_routes(spark, f"{out}/routes", routed.schema).select(TOPIC_ENRICHED.names)


def enrich_trade_events_topic_job(spark: SparkSession, source: Source) -> DataFrame:
    """:func:`enrich_trade_events_topic` with fresh output and checkpoint
    folders under the shared folder."""
    out = output_dir(spark, "enrich_trade_events_topic", None)
    return enrich_trade_events_topic(spark, source, f"{out}/output", f"{out}/checkpoint")


# Expected-result SQL (DuckDB dialect) stating the final result of each job above.
ENRICHED_MATCHES_SQL = f"""
WITH {_CIT}
SELECT t.isin AS key, t.txn_id AS id, t.amount, t.number, c.instrument.name AS name,
       c.instrument.value AS value, c.instrument.country AS country
FROM trades t JOIN cit c ON t.isin = c.isin
"""

FOUND_NOT_FOUND_SQL = f"""
WITH {_CIT}
SELECT t.isin AS key, t.txn_id, c.isin IS NOT NULL AS found, c.instrument,
       CASE WHEN c.isin IS NOT NULL THEN 'output' ELSE 'not-found' END AS route
FROM trades t LEFT JOIN cit c ON t.isin = c.isin
"""

LIVE_INSTRUMENT_STORE_SQL = f"""
WITH {_CIT}
SELECT isin, change_id, epoch, changed_at, instrument.instrument_id AS instrument_id,
       instrument.name AS name, instrument.value AS value, instrument.country AS country
FROM cit
"""

KV_STORE_SQL = """
SELECT decode(key) AS key, decode(value) AS value FROM topic_messages
WHERE topic = 'kv-pairs' AND key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) = 1
    AND value IS NOT NULL
"""

DISTINCT_TRADES_SQL = "SELECT DISTINCT * FROM trades"

FIRST_DELIVERIES_SQL = """
SELECT DISTINCT ON (topic, partition, "offset")
       key, value, topic, partition, "offset", timestamp, "timestampType"
FROM topic_messages
"""

TOPIC_INSTRUMENT_TABLE_SQL = f"""
SELECT key, partition, "offset", isin, instrumentId, name, value, country, epoch
FROM ({_DECODED_UPDATES})
WHERE key IS NOT NULL AND status <> 'rejected'
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC, partition DESC) = 1
    AND status = 'ok'
"""

TOPIC_ENRICHMENT_SQL = f"""
WITH inst AS ({TOPIC_INSTRUMENT_TABLE_SQL}),
ev AS ({_DECODED_EVENTS})
SELECT e.partition, e."offset",
       CASE WHEN e.status <> 'ok' THEN 'rejected' WHEN i.key IS NOT NULL THEN 'found'
            ELSE 'parked' END AS route,
       e.id, e.isin, e.amount, i.name AS instrument_name, i.value AS instrument_value,
       i.country
FROM ev e LEFT JOIN inst i ON e.isin = i.key AND e.status = 'ok'
"""
