import random

from pyspark.sql import functions as F

from refenrich.functions.keys import java_string_hash, key_bucket, key_concat, key_prefix
from refenrich.functions.times import trade_time_millis, utc_date_text


def java_hash(s: str) -> int:
    """Brute-force JVM string hash over UTF-16 units."""
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_prefix_hash_known_values(spark):
    df = spark.createDataFrame([("US037",), ("GB000",), ("DE000",), ("US0378331005",)], "k string")
    rows = df.select(java_string_hash("k").alias("h"), key_bucket("k", 8).alias("b")).collect()
    assert [r.h for r in rows] == [81019702, 67583861, 64902671, 81019702]
    assert [r.b for r in rows] == [6, 5, 7, 6]


def test_prefix_hash_matches_brute_force(spark):
    rnd = random.Random(7)
    alphabet = "ABCXYZ0189 éü€中"
    keys = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 9))) for _ in range(300)]
    keys.append(None)
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = df.select("k", java_string_hash("k").alias("h"), key_bucket("k", 12).alias("b")).collect()
    for r in got:
        if r.k is None or len(r.k) < 5:
            assert r.h is None and r.b is None
        else:
            want = java_hash(r.k[:5])
            assert r.h == want
            assert r.b == abs(want) % 12


def test_key_prefix_and_concat(spark):
    df = spark.createDataFrame([("US0378331005", "2026-03-02"), ("US0", None), (None, "x")],
                               "a string, b string")
    rows = df.select(key_prefix("a").alias("p"), key_concat("a", "b").alias("k"),
                     key_concat("a", "b", sep="+").alias("s")).collect()
    assert [r.p for r in rows] == ["US037", None, None]
    assert [r.k for r in rows] == ["US03783310052026-03-02", None, None]
    assert rows[0].s == "US0378331005+2026-03-02"


def test_trade_time_parsing(spark):
    texts = ["30-DEC-2022 18.25.22.124", "30-dec-2022 18.25.22.124", "32-DEC-2022 18.25.22.124",
             "31-FEB-2026 10.11.12.124", "5-MAR-2026 10.11.12.500", "05-MAR-2026 10.11.12.5",
             "05-MAR-2026 10.11.12.124 UTC", "2026-03-05T10:11:12Z", "", "N/A", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ms for r in df.select(trade_time_millis("t").alias("ms")).collect()]
    assert got[0] == 1672424722124
    assert got[1] == 1672424722124
    assert got[2:] == [None] * (len(texts) - 2)


def test_time_functions_ignore_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("30-DEC-2022 23.59.59.999",)], "t string")
        row = df.select(trade_time_millis("t").alias("ms")).first()
        assert row.ms == 1672444799999
        day = spark.range(1).select(
            utc_date_text(F.timestamp_micros(F.lit(1672444799999000))).alias("d")).first()
        assert day.d == "2022-12-30"
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
