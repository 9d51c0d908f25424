import json
from decimal import Decimal

from refenrich.plans import topics
from refenrich.sources.registry import decode_registered
from refenrich.sources.schemas import AVRO_SCHEMAS, TRADE_EVENT_VALUE


def test_records_decode_by_their_own_schema(spark):
    # Made-up schemas and records, some of them damaged on purpose.
    money = {"type": "bytes", "logicalType": "decimal", "precision": 18, "scale": 2}
    first = {"type": "record", "name": "T", "fields": [
        {"name": "id", "type": "string"}, {"name": "number", "type": "int"}]}
    second = {"type": "record", "name": "T", "fields": [
        {"name": "amount", "type": [money, "null"]}, {"name": "id", "type": "string"}]}
    schemas = spark.createDataFrame([(1, "t", 1, json.dumps(first)), (258, "t", 2, json.dumps(second))],
                                    AVRO_SCHEMAS)
    values = [b"\0\0\0\0\1\4T1\x0d", b"\0\0\0\1\2\0\4\xff\x38\4T2", b"\0\0\0\1\2\2\4T3",
              b"\0\0\0\0\1\4T1", b"\0\0\0\0\1\4T1\x0d\0", b"\0\0\0\0\7\4T1\x0d", b"{}", b"", None]
    records = spark.createDataFrame(list(enumerate(values)), "offset int, value binary")
    rows = decode_registered(records, schemas, TRADE_EVENT_VALUE).orderBy("offset").collect()
    assert [r.status for r in rows] == ["ok", "ok", "ok", "undecodable", "undecodable",
                                        "unknown_schema", "unframed", "unframed", "tombstone"]
    assert [(r.record.id, r.record.number, r.record.amount) for r in rows[:3]] == [
        ("T1", -7, None), ("T2", None, Decimal("-2.00")), ("T3", None, None)]


def test_avro_topic_decodes(spark, sf_dir):
    found = topics.decode_avro_trade_events(spark, sf_dir)
    counts = {r.status: r["count"] for r in found.groupBy("status").count().collect()}
    positions = spark.read.parquet(f"{sf_dir}/avro_messages.parquet").select("topic", "partition", "offset")
    assert sum(counts.values()) == positions.distinct().count()
    assert counts["ok"] > 0.95 * sum(counts.values())
    assert found.where("status = 'ok' AND id IS NULL").count() == 0
