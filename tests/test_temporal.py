import datetime as dt
import random

from pyspark.sql import functions as F

from refenrich.operators.temporal import asof_join, interval_join


def _asof(spark, facts, versions, width):
    f = spark.createDataFrame(facts, "fid int, k string, t bigint")
    v = spark.createDataFrame(versions, "k string, s bigint, o bigint, val string")
    out = asof_join(f, v, fact_key=F.col("k"), fact_time=F.col("t"), version_key=F.col("k"),
                    version_start=F.col("s"), version_order=F.col("o"),
                    payload=F.struct("val", "o"), bucket_width=width)
    return {r.fid: (r.version.val if r.version else "<none>") for r in out.collect()}


def test_asof_table_state_at_fact_time(spark):
    # Updates to a: v1@1, v2@4, delete@6; facts a@2, b@3, a@5, a@7.
    versions = [("a", 1, 1, "v1"), ("a", 4, 2, "v2"), ("a", 6, 3, None)]
    facts = [(1, "a", 2), (2, "b", 3), (3, "a", 5), (4, "a", 7)]
    got = _asof(spark, facts, versions, 2)
    assert got == {1: "v1", 2: "<none>", 3: "v2", 4: None}


def test_asof_epoch_probes(spark):
    versions = [("i", 999, 1, "e999"), ("i", 1000, 2, "e1000")]
    facts = [(1, "i", 998), (2, "i", 999), (3, "i", 1001)]
    assert _asof(spark, facts, versions, 10) == {1: "<none>", 2: "e999", 3: "e1000"}


def test_asof_matches_brute_force(spark):
    rnd = random.Random(3)
    keys = ["a", "b", "c", "hot"]
    versions = [(rnd.choice(keys), rnd.randint(0, 200), i, f"v{i}") for i in range(120)]
    versions.append(("a", 50, 1000, "tie-late"))
    versions.append(("a", 50, 999, "tie-early"))
    facts = [(i, rnd.choice(keys + [None]), rnd.choice([None] + list(range(-20, 260))))
             for i in range(400)]
    for width in (1, 7, 50, 1000):
        got = _asof(spark, facts, versions, width)
        for fid, k, t in facts:
            cands = [v for v in versions if v[0] == k and t is not None and v[1] <= t]
            want = max(cands, key=lambda v: (v[1], v[2]))[3] if cands else "<none>"
            assert got[fid] == want, (fid, k, t, width)


def test_interval_join_bounds_and_brute_force(spark):
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    left = spark.createDataFrame([("t1", "X", base)], "txn string, isin string, ts timestamp")
    right = spark.createDataFrame(
        [(1, "X", base - dt.timedelta(seconds=300)), (2, "X", base + dt.timedelta(seconds=300)),
         (3, "X", base + dt.timedelta(seconds=301)), (4, "Y", base)],
        "cid int, c_isin string, cts timestamp")
    pairs = interval_join(left, right, left_key="isin", right_key="c_isin", left_time="ts",
                          right_time="cts", before_s=300, after_s=300)
    assert sorted(r.cid for r in pairs.collect()) == [1, 2]

    rnd = random.Random(5)
    lrows = [(f"t{i}", rnd.choice("AB"), base + dt.timedelta(microseconds=rnd.randint(0, 3_600_000_000)))
             for i in range(150)]
    rrows = [(i, rnd.choice("AB"), base + dt.timedelta(microseconds=rnd.randint(0, 3_600_000_000)))
             for i in range(150)]
    left = spark.createDataFrame(lrows, "txn string, isin string, ts timestamp")
    right = spark.createDataFrame(rrows, "cid int, c_isin string, cts timestamp")
    got = sorted((r.txn, r.cid) for r in interval_join(
        left, right, left_key="isin", right_key="c_isin", left_time="ts", right_time="cts",
        before_s=120, after_s=60).collect())
    want = sorted((t, c) for t, k, ts in lrows for c, k2, cts in rrows
                  if k == k2 and ts - dt.timedelta(seconds=120) <= cts <= ts + dt.timedelta(seconds=60))
    assert got == want
