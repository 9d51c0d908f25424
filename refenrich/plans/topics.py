"""Batch jobs over raw topic records (the Kafka envelope stored as files)."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.functions.keys import PREFIX_LENGTH, key_prefix
from refenrich.functions.times import utc_date_text
from refenrich.operators.routing import read_routes, write_routes
from refenrich.plans.common import check_accounted, count_by, output_dir
from refenrich.sources.registry import decode_registered
from refenrich.sources.schemas import INSTRUMENT_UPDATE_VALUE, TRADE_EVENT_VALUE
from refenrich.sources.tables import read_table, read_topic_messages
from refenrich.sources.topics import decode_topic, drop_redeliveries, utf8_text

INSTRUMENT_TOPIC = "instrument-updates"
TRADE_TOPIC = "trade-events"
KV_TOPIC = "kv-pairs"
KEYED_TOPICS = (INSTRUMENT_TOPIC, TRADE_TOPIC, KV_TOPIC)
# Largest record (key plus value bytes) a topic accepts.
MAX_RECORD_BYTES = 1_048_576


def topic_records(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """One copy of every record of ``topic``."""
    records = read_topic_messages(spark, data_dir).where(F.col("topic") == topic)
    return drop_redeliveries(records)


def _decode_job(spark, data_dir, topic, schema, out, extra_cols):
    records = topic_records(spark, data_dir, topic)
    decoded = decode_topic(records, schema)
    routed = decoded.select(
        "partition", "offset", *extra_cols, F.col("decoded.status").alias("status"),
        *[F.col(f"decoded.record.{f.name}").alias(f.name) for f in schema.fields],
        F.when(F.col("decoded.status") == "rejected", F.col("value")).alias("raw_value"),
        F.col("decoded.reason").alias("reason"),
        F.when(F.col("decoded.status") == "rejected", F.lit("quarantine"))
        .otherwise(F.lit("decoded")).alias("route"))
    write_routes(routed, out)
    back = read_routes(spark, out, routed.schema)
    check_accounted(records.count(), count_by(back, "route"), f"decode {topic}")
    return back.select("partition", "offset", *extra_cols, "status",
                       *[f.name for f in schema.fields])


def decode_instrument_updates(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Decode instrument-updates values; tombstones kept, undecodable records
    quarantined with their raw bytes and a reason."""
    out = output_dir(spark, "decode_instrument_updates", out_dir)
    return _decode_job(spark, data_dir, INSTRUMENT_TOPIC, INSTRUMENT_UPDATE_VALUE, out,
                       [utf8_text("key").alias("key")])


def decode_trade_events(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Decode trade-events values against the transaction schema; undecodable
    records quarantined with their raw bytes and a reason."""
    out = output_dir(spark, "decode_trade_events", out_dir)
    return _decode_job(spark, data_dir, TRADE_TOPIC, TRADE_EVENT_VALUE, out, [])


def prefix_key_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shorten plain record keys to five characters and rewrite each record as
    (short key + '+' + value, value)."""
    records = topic_records(spark, data_dir, KV_TOPIC).where(F.col("key").isNotNull())
    k, v = utf8_text("key"), utf8_text("value")
    return records.select("partition", "offset",
                          F.concat(key_prefix(k, PREFIX_LENGTH), F.lit("+"), v).alias("key"),
                          v.alias("value"))


def record_lines(records: DataFrame) -> DataFrame:
    """'Key: k, Value: v' line of each record (null parts written as null)."""
    k = F.coalesce(utf8_text("key"), F.lit("null"))
    v = F.coalesce(utf8_text("value"), F.lit("null"))
    return records.select("partition", "offset",
                          F.concat(F.lit("Key: "), k, F.lit(", Value: "), v).alias("line"))


def print_records(spark: SparkSession, data_dir: str, sink_dir: str | None = None) -> DataFrame:
    """Deliver every plain record, copies included, as a 'Key: k, Value: v'
    line to a text sink (the side effect), and return the lines."""
    out = output_dir(spark, "print_records", sink_dir)
    records = read_topic_messages(spark, data_dir).where(F.col("topic") == KV_TOPIC)
    lines = record_lines(records)
    lines.select("line").write.mode("overwrite").text(out)
    return lines


def decode_avro_trade_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Avro trade events, each by the registered schema it was written
    with; one row per log position, with a status for those not decoded."""
    records = drop_redeliveries(read_table(spark, data_dir, "avro_messages"))
    decoded = decode_registered(records, read_table(spark, data_dir, "avro_schemas"), TRADE_EVENT_VALUE)
    return decoded.select("topic", "partition", "offset", utf8_text("key").alias("key"),
                          "schema_id", "subject", "version", "status", "record.*")


def writability(records: DataFrame) -> DataFrame:
    """Flag records a topic would refuse: a null key on a keyed topic, or key
    plus value over the size limit (the null key reason wins)."""
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"),
                                                                   F.lit(0))
    reason = (F.when(F.col("key").isNull() & F.col("topic").isin(*KEYED_TOPICS), F.lit("null_key"))
              .when(size > MAX_RECORD_BYTES, F.lit("too_large")))
    return records.withColumn("reason", reason).withColumn("writable", reason.isNull())


def skip_unwritable(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write producible records to the target and divert the others, with a
    reason, to a rejects output; nothing stops on a bad record."""
    out = output_dir(spark, "skip_unwritable", out_dir)
    records = read_topic_messages(spark, data_dir)
    checked = writability(records).withColumn(
        "route", F.when(F.col("writable"), F.lit("target")).otherwise(F.lit("rejects")))
    write_routes(checked, out)
    back = read_routes(spark, out, checked.schema)
    check_accounted(records.count(), count_by(back, "route"), "skip_unwritable")
    return back.select("topic", "partition", "offset", "writable", "reason")


class HeldBatches(RuntimeError):
    """Raised when batches hold more undecodable records than allowed."""


def gate_topic_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None, limit: float = 0.02,
                       on_bad: str = "park") -> DataFrame:
    """Judge each topic's records of a day before release.

    A batch is held back when more than ``limit`` of its records cannot be
    decoded.  The decodable records of released batches go on to
    ``out_dir``/released/<topic>.  Rejected records are parked in
    ``out_dir``/quarantine with their bytes and a reason, or skipped with
    ``on_bad`` "skip"; with "fail", a held batch ends the job before anything
    is written.  Returns the counts and verdict of every batch.
    """
    if on_bad not in ("park", "skip", "fail"):
        raise ValueError("on_bad is park, skip or fail")
    out = output_dir(spark, "gate_topic_batches", out_dir)
    envelope = ["topic", "partition", "offset", "timestamp", "key", "value"]
    checked = {topic: decode_topic(topic_records(spark, data_dir, topic), schema).select(
        *envelope, utc_date_text("timestamp").cast("date").alias("day"), "decoded.*").persist(StorageLevel.MEMORY_AND_DISK)
        for topic, schema in ((INSTRUMENT_TOPIC, INSTRUMENT_UPDATE_VALUE), (TRADE_TOPIC, TRADE_EVENT_VALUE))}
    try:
        records = reduce(DataFrame.union, [c.select("topic", "day", "status") for c in checked.values()])
        rejected = F.count_if(F.col("status") == "rejected")
        (records.groupBy("topic", "day").agg(
            F.count("*").alias("records"), F.count_if(F.col("status") == "tombstone").alias("tombstones"),
            rejected.alias("rejected"), (rejected <= F.lit(limit) * F.count("*")).alias("released"))
         .write.mode("overwrite").parquet(f"{out}/batches"))
        batches = spark.read.parquet(f"{out}/batches")
        if on_bad == "fail" and (held := batches.where(~F.col("released")).count()):
            raise HeldBatches(f"{held} batches hold more than {limit:.1%} undecodable records")
        released = batches.where("released").select("topic", "day")
        for topic, rows in checked.items():
            (rows.where(F.col("status") != "rejected").join(released, ["topic", "day"], "left_semi")
             .select("partition", "offset", "timestamp", "key", "record.*")
             .write.mode("overwrite").parquet(f"{out}/released/{topic}"))
        if on_bad == "park":
            (reduce(DataFrame.union, [c.where(F.col("status") == "rejected").select(*envelope, "reason")
                                      for c in checked.values()])
             .write.mode("overwrite").parquet(f"{out}/quarantine"))
    finally:
        for rows in checked.values():
            rows.unpersist()
    return batches


# Expected-result SQL (DuckDB dialect) for the jobs above.

PREFIX_KEY_APPEND_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset",
                  decode(key) AS k, decode(value) AS v
           FROM topic_messages WHERE topic = 'kv-pairs' AND key IS NOT NULL)
SELECT partition, "offset",
       CASE WHEN length(k) >= 5 THEN substr(k, 1, 5) END || '+' || v AS key, v AS value
FROM r
"""

RECORD_LINES_SQL = """
SELECT partition, "offset",
       'Key: ' || coalesce(decode(key), 'null') || ', Value: ' || coalesce(decode(value), 'null')
           AS line
FROM topic_messages WHERE topic = 'kv-pairs'
"""

WRITABILITY_SQL = """
SELECT topic, partition, "offset", reason IS NULL AS writable, reason FROM (
    SELECT *, CASE WHEN key IS NULL AND topic IN ('instrument-updates', 'trade-events', 'kv-pairs')
                   THEN 'null_key'
                   WHEN coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) > 1048576
                   THEN 'too_large' END AS reason
    FROM topic_messages)
"""


def _decoded_sql(topic: str, schema, key_col: bool) -> str:
    """DuckDB SQL decoding one topic's values with the same strict rules."""
    checks, fields = [], []
    for f in schema.fields:
        t = f"json_type(obj, '$.{f.name}')"
        s = f"json_extract_string(obj, '$.{f.name}')"
        kind = f.dataType.simpleString()
        if kind == "string":
            checks.append(f"({t} IS NULL OR {t} IN ('NULL', 'VARCHAR'))")
            fields.append(f"CASE WHEN {t} = 'VARCHAR' THEN {s} END AS {f.name}")
        else:
            sql_type = "BIGINT" if kind == "bigint" else "DECIMAL(18,2)"
            allowed = ("'UBIGINT', 'BIGINT'" if kind == "bigint"
                       else "'UBIGINT', 'BIGINT', 'DOUBLE'")
            checks.append(f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ({allowed}) "
                          f"AND TRY_CAST({s} AS {sql_type}) IS NOT NULL))")
            fields.append(f"CASE WHEN {t} IN ({allowed}) THEN TRY_CAST({s} AS {sql_type}) END "
                          f"AS {f.name}")
    key = "try(decode(raw_key)) AS key, " if key_col else ""
    ok = " AND ".join(checks)
    return f"""
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", key AS raw_key,
                  value AS raw_value FROM topic_messages WHERE topic = '{topic}'),
t AS (SELECT *, try(decode(raw_value)) AS txt FROM r),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                     THEN txt END AS obj FROM t),
s AS (SELECT *, CASE WHEN raw_value IS NULL THEN 'tombstone'
                     WHEN obj IS NOT NULL AND {ok} THEN 'ok' ELSE 'rejected' END AS status FROM j)
SELECT partition, "offset", {key}status, {", ".join(
        f"CASE WHEN status = 'ok' THEN {f.name} END AS {f.name}" for f in schema.fields)}
FROM (SELECT *, {", ".join(fields)} FROM s)
"""


DECODED_INSTRUMENT_UPDATES_SQL = _decoded_sql(INSTRUMENT_TOPIC, INSTRUMENT_UPDATE_VALUE, True)
DECODED_TRADE_EVENTS_SQL = _decoded_sql(TRADE_TOPIC, TRADE_EVENT_VALUE, False)

GATED_BATCHES_SQL = f"""
SELECT topic, CAST(timestamp AS DATE) AS day, count(*) AS records,
       count(*) FILTER (status = 'tombstone') AS tombstones, count(*) FILTER (status = 'rejected') AS rejected,
       count(*) FILTER (status = 'rejected') <= 0.02 * count(*) AS released
FROM (
    SELECT 'instrument-updates' AS topic, partition, "offset", status FROM ({DECODED_INSTRUMENT_UPDATES_SQL})
    UNION ALL SELECT 'trade-events', partition, "offset", status FROM ({DECODED_TRADE_EVENTS_SQL})
) JOIN (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_messages) USING (topic, partition, "offset")
GROUP BY ALL
"""
