from decimal import Decimal

from refenrich.plans import probes
from tables import change, probe, write_table


def _setup(spark, folder, keys, probe_rows):
    write_table(spark, folder, "instrument_changes",
                [change(i + 1, k, (i, k, Decimal("1.00"), "US")) for i, k in enumerate(keys)])
    write_table(spark, folder, "lookup_probes", probe_rows)


def test_range_lists_cap_inverted_and_open(spark, scratch):
    _setup(spark, scratch, ["a1", "a2", "a3", "b1"],
           [probe(1, "range", "a1", "a3", 2), probe(2, "range", "a3", "a1", 5),
            probe(3, "range", "a", "b", None), probe(4, "range", "a2", None, 3),
            probe(5, "range", None, "z", 3), probe(6, "get", "a1")])
    got = {r.probe_id: (r.matched, list(r.isins), r.n)
           for r in probes.batched_range_lookup_routing(spark, scratch, f"{scratch}/out").collect()}
    assert got == {1: (True, ["a1", "a2"], 2), 2: (False, [], 0),
                   3: (True, ["a1", "a2", "a3"], 3), 4: (True, ["a2"], 1)}


def test_reverse_range_scan(spark, scratch):
    _setup(spark, scratch, ["a", "b", "c"],
           [probe(1, "range", "b", None, 5), probe(2, "range", "b", None, 1),
            probe(3, "range", "d", None, 2), probe(4, "range", "a", None, None)])
    got = sorted((r.probe_id, r.rank, r.isin) for r in
                 probes.reverse_range_scan(spark, scratch).collect())
    assert got == [(1, 1, "c"), (1, 2, "b"), (2, 1, "c")]


def test_prefix_index_lookup(spark, scratch):
    _setup(spark, scratch, ["US037A", "US037B", "GB000A", "US0"],
           [probe(1, "prefix", "US037"), probe(2, "prefix", "FR000"), probe(3, "prefix", "US0")])
    got = sorted((r.probe_id, r.isin) for r in
                 probes.prefix_index_lookup(spark, scratch, f"{scratch}/out").collect())
    assert got == [(1, "US037A"), (1, "US037B")]
    index = {r.prefix: list(r.keys) for r in spark.read.parquet(f"{scratch}/out/prefix_index")
             .collect()}
    assert index == {"US037": ["US037A", "US037B"], "GB000": ["GB000A"]}


def test_table_get_and_asof(spark, scratch):
    write_table(spark, scratch, "instrument_changes", [
        change(1, "X", (1, "old", None, None), epoch="999"),
        change(2, "X", (1, "new", None, None), epoch="1000"),
        change(3, "Y", None, epoch="5")])
    write_table(spark, scratch, "lookup_probes", [
        probe(1, "get", "X"), probe(2, "get", "x"), probe(3, "get", None),
        probe(4, "asof", "X", as_of=998), probe(5, "asof", "X", as_of=999),
        probe(6, "asof", "X", as_of=1001), probe(7, "asof", "Y", as_of=10)])
    gets = {r.probe_id: (r.found, r.name) for r in probes.table_get(spark, scratch).collect()}
    assert gets == {1: (True, "new"), 2: (False, None), 3: (False, None)}
    asof = {r.probe_id: (r.found, r.name, r.epoch_ms) for r in
            probes.asof_instrument_lookup(spark, scratch).collect()}
    assert asof == {4: (False, None, None), 5: (True, "old", 999), 6: (True, "new", 1000),
                    7: (False, None, None)}
