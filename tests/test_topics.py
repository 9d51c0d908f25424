from pyspark.sql import functions as F

from refenrich.sources.schemas import TRADE_EVENT_VALUE
from refenrich.sources.topics import decode_topic


def test_strict_json_decoding(spark):
    # Made-up record values, including deliberately broken ones.
    values = [
        b'{"id": "T1", "amount": 12.5, "number": 3, "extra": true}',
        b'{bad', b'{}', None, b'[1, 2]',
        b'{"id": "T2", "amount": "1,23"}',
        b'{"id": "T3", "number": "many"}',
        b'{"id": "T4", "number": 1.5}',
        b'{"id": "T5", "amount": 1e2, "newKey": null}',
        b'{"id": "\xc3(\xff"}',
        b'{"id": 7}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    rows = decode_topic(df, TRADE_EVENT_VALUE, out="d").collect()
    status = [r.d.status for r in rows]
    assert status == ["ok", "rejected", "ok", "tombstone", "rejected", "rejected", "rejected",
                      "rejected", "ok", "rejected", "rejected"]
    first = rows[0].d.record
    assert first.id == "T1" and str(first.amount) == "12.50" and first.number == 3
    assert rows[2].d.record.id is None
    assert str(rows[8].d.record.amount) == "100.00" and rows[8].d.record.newKey is None
    assert rows[5].d.reason == "bad_field:amount"
    assert rows[9].d.reason == "not_utf8"


def test_text_after_the_object_is_rejected(spark):
    # Made up for the test.
    texts = ['{"id":"T1"}', ' {"id":"T1"} ', '{"id":"T1"} garbage', '{"id":"T1"}{"id":"T2"}',
             '{"id":"T1"},{"id":"T2"}', '{"id":"T1"}]', '[{"id":"T1"}]', "", '"#end"']
    records = spark.createDataFrame([(k, t.encode()) for k, t in enumerate(texts)], "n int, value binary")
    got = decode_topic(records, TRADE_EVENT_VALUE).orderBy("n").select("decoded.status").collect()
    assert [r.status for r in got] == ["ok"] * 2 + ["rejected"] * 7
