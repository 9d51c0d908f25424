"""Declared schemas of the inputs and of the records the jobs produce.

Inputs are always read with these schemas rather than inferred ones, so a
changed upstream file fails loudly instead of silently changing types.
"""

from pyspark.sql.types import (
    BinaryType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

MONEY = DecimalType(18, 2)

INSTRUMENT = StructType([
    StructField("instrument_id", LongType()),
    StructField("name", StringType()),
    StructField("value", MONEY),
    StructField("country", StringType()),
])

INSTRUMENT_CHANGES = StructType([
    StructField("change_id", LongType()),
    StructField("isin", StringType()),
    StructField("epoch", StringType()),
    StructField("instrument", INSTRUMENT),
    StructField("changed_at", TimestampType()),
])

TRADES = StructType([
    StructField("txn_id", StringType()),
    StructField("txnref", StringType()),
    StructField("isin", StringType()),
    StructField("trade_date", StringType()),
    StructField("trade_time", StringType()),
    StructField("amount", MONEY),
    StructField("number", LongType()),
    StructField("name", StringType()),
    StructField("value", MONEY),
    StructField("new_key", StringType()),
    StructField("event_ts", TimestampType()),
    StructField("received_at", TimestampType()),
])

# Envelope of a topic record, as Spark's Kafka source presents it.
TOPIC_MESSAGES = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

LOOKUP_PROBES = StructType([
    StructField("probe_id", LongType()),
    StructField("probe_kind", StringType()),
    StructField("probe_key", StringType()),
    StructField("range_end", StringType()),
    StructField("max_rows", IntegerType()),
    StructField("as_of_epoch", LongType()),
    StructField("requested_at", TimestampType()),
])

# Changelog of the issuer store, keyed by ISIN prefix; a null issuer deletes the key.
ISSUER_UPDATES = StructType([
    StructField("update_id", LongType()),
    StructField("prefix", StringType()),
    StructField("issuer", StringType()),
])

# Registered Avro writer schemas.
AVRO_SCHEMAS = StructType([
    StructField("schema_id", LongType()),
    StructField("subject", StringType()),
    StructField("version", IntegerType()),
    StructField("schema", StringType()),
])

TABLES = {
    "instrument_changes": INSTRUMENT_CHANGES,
    "trades": TRADES,
    "topic_messages": TOPIC_MESSAGES,
    "lookup_probes": LOOKUP_PROBES,
    "issuer_updates": ISSUER_UPDATES,
    "avro_messages": TOPIC_MESSAGES,
    "avro_schemas": AVRO_SCHEMAS,
}

# JSON value of an instrument-updates topic record.
INSTRUMENT_UPDATE_VALUE = StructType([
    StructField("isin", StringType()),
    StructField("instrumentId", LongType()),
    StructField("name", StringType()),
    StructField("value", MONEY),
    StructField("country", StringType()),
    StructField("epoch", StringType()),
])

# JSON value of a trade-events topic record (the transaction record).
TRADE_EVENT_VALUE = StructType([
    StructField("id", StringType()),
    StructField("txnref", StringType()),
    StructField("isin", StringType()),
    StructField("tradeDate", StringType()),
    StructField("amount", MONEY),
    StructField("number", LongType()),
    StructField("name", StringType()),
    StructField("value", MONEY),
    StructField("newKey", StringType()),
])

# Enriched transaction: trade id and figures plus the instrument's attributes.
ENRICHED_TRANSACTION = StructType([
    StructField("id", StringType()),
    StructField("amount", MONEY),
    StructField("number", LongType()),
    StructField("name", StringType()),
    StructField("value", MONEY),
    StructField("country", StringType()),
])

# Enriched layout keyed by id and amount with prefixed instrument fields.
ENRICHED_INSTRUMENT_LAYOUT = StructType([
    StructField("id", StringType()),
    StructField("amount", MONEY),
    StructField("instrumentId", LongType()),
    StructField("instrumentName", StringType()),
    StructField("instrumentValue", MONEY),
    StructField("instrumentCountry", StringType()),
])
