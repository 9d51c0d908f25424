import datetime as dt
import random

from pyspark.sql import functions as F

from refenrich.operators.scans import group_scan


def test_scan_matches_brute_force_with_hot_group(spark):
    n = 2500
    rnd = random.Random(21)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.35 else f"g{rnd.randint(0, 30)}"
        v = rnd.choice([None, rnd.randint(0, 500)])
        ts = rnd.choice([None, base + dt.timedelta(seconds=rnd.randint(0, 10_000))])
        rows.append((g, i, v, ts))
    df = spark.createDataFrame(rows, "g string, o int, v bigint, ts timestamp")
    for parts in (10, 700, 10_000):  # rows of a part
        got = group_scan(df, "g", F.floor(F.col("o") / parts), [F.col("o")], lead="o", max_before="ts",
                         position="pos")
        by_id = {r.o: (r.o_next, r.ts_max_before, r.pos) for r in got.collect()}
        assert len(by_id) == len(rows)
        for g in {r[0] for r in rows}:
            ordered = sorted((r for r in rows if r[0] == g), key=lambda r: r[1])
            best = None
            for p, r in enumerate(ordered):
                nxt = ordered[p + 1][1] if p + 1 < len(ordered) else None
                assert by_id[r[1]] == (nxt, best, p), (parts, g, p)
                if r[3] is not None:
                    best = r[3] if best is None else max(best, r[3])


def test_positions_skip_rows_without_a_group_and_count_rows_without_a_part(spark):
    df = spark.createDataFrame([("a", 2), ("a", 1), (None, 3), ("b", 1), ("a", None)], "g string, t int")
    got = group_scan(df, "g", F.col("t"), [F.col("t").asc_nulls_first()], position="pos")
    assert sorted((r.g, r.t or 0, r.pos) for r in got.collect()) == [("a", 0, 0), ("a", 1, 1), ("a", 2, 2), ("b", 1, 0)]
