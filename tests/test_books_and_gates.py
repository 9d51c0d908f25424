"""Positions, reversals, exception queues, the warehouse and the batch gate on
small made-up rows and against plain Python."""

import collections
import os
from decimal import Decimal as D

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import oracle
from refenrich.operators.routing import Output, write_first_matches
from refenrich.plans import enrichment, positions, probes, topics, upkeep, warehouse
from refenrich.sources.tables import read_table
from tables import at, change, probe, write_table


def trade(txn, isin, number, amount, minutes, value=None, book="A"):
    amount, value = (None if x is None else D(x) for x in (amount, value))
    return (txn, None, isin, None, None, amount, number, book, value, None, at(minutes), at(minutes))


def plain_matches(trades):
    """First-in-first-out matches of rows in order, one unit at a time."""
    stock = collections.defaultdict(collections.deque)
    taken = collections.Counter()
    for t in trades:
        for _ in range(t.number):
            units = stock[t.isin, t.name]
            if t.amount > 0:
                units.append(t.txn_id)
            else:
                taken[t.txn_id, units.popleft() if units else None] += 1
    return dict(taken)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reversals_take_from_the_oldest_trades(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    matches = positions.match_reversals_fifo(spark, data_dir).collect()
    latest = (upkeep.latest_amendments(read_table(spark, data_dir, "trades"))
              .where("isin is not null and number > 0 and amount <> 0"))
    rows = sorted(latest.collect(), key=lambda t: (t.event_ts, t.txn_id))
    assert {(m.reversal_id, m.txn_id): m.quantity for m in matches} == plain_matches(rows)
    assert any(m.txn_id for m in matches) and any(m.txn_id is None for m in matches)
    by_id = {t.txn_id: t for t in rows}
    for m in matches:
        sold, bought = by_id[m.reversal_id], by_id.get(m.txn_id)
        known = bought and sold.value is not None and bought.value is not None
        assert m.gain == (m.quantity * (sold.value - bought.value) if known else None)
        assert (m.isin, m.name) == (sold.isin, sold.name)


def test_reversal_spans_trades_and_leaves_a_remainder(spark, scratch):
    write_table(spark, scratch, "trades", [
        trade("b1", "X", 5, 1, 0, 10), trade("b2", "X", 5, 1, 1, 20), trade("other", "X", 9, 1, 1, 1, book=None),
        trade("s1", "X", 7, -1, 2, 30), trade("s2", "X", 4, -1, 3, None), trade("b3", "X", 9, 1, 4, 1)])
    got = {(m.reversal_id, m.txn_id): (m.quantity, m.gain) for m in positions.match_reversals_fifo(spark, scratch).collect()}
    assert got == {("s1", "b1"): (5, 100), ("s1", "b2"): (2, 20), ("s2", "b2"): (3, None), ("s2", None): (1, None)}


def test_each_record_goes_to_the_first_output_that_wants_it(spark, scratch):
    rows = spark.createDataFrame([(k if k else None, k * 2) for k in range(20)], "n int, twice int")
    write_first_matches(rows, f"{scratch}/out", [
        Output("big", F.col("n") > 15), Output("even", F.col("n") % 2 == 0, ["n"]), Output("five", F.col("n") % 5 == 0),
        Output("none", F.col("n") < 0)])
    got = {name: sorted(r.n for r in spark.read.parquet(f"{scratch}/out/{name}").collect())
           for name in ("big", "even", "five", "none")}
    assert got == {"big": [16, 17, 18, 19], "even": [2, 4, 6, 8, 10, 12, 14], "five": [5, 15], "none": []}
    assert spark.read.parquet(f"{scratch}/out/even").columns == ["n"]


def test_parked_tables_hold_the_trades_alone(spark, sf_dir, scratch):
    enrichment.stream_table_join_park(spark, sf_dir, f"{scratch}/joined")
    enrichment.enrich_trades_found_parked(spark, sf_dir, f"{scratch}/looked_up")
    for folder in ("joined", "looked_up"):
        parked = spark.read.parquet(f"{scratch}/{folder}/parked")
        assert parked.columns == enrichment.TRADE_COLUMNS and parked.count() > 0


def test_searches_of_every_length_equal_a_direct_filter(spark, scratch):
    isins = ["US0000000001", "US0000000002", "US0100000003", "DE", "é1"]
    write_table(spark, scratch, "instrument_changes", [
        *[change(k, isin, (k, "n", None, None)) for k, isin in enumerate(isins)], change(9, "US0000000002", None)])
    keys = sorted({isin[:n] for isin in isins for n in range(1, 13)} | {"", "us", "US00000000011"})
    write_table(spark, scratch, "lookup_probes", [*[probe(k, "get", key) for k, key in enumerate(keys)],
                                                  probe(99, "range", None)])
    found = probes.search_instruments_by_prefix(spark, scratch)
    assert {(r.probe_key, r.isin) for r in found.collect()} == {
        (key, isin) for key in keys for isin in isins if key and isin.startswith(key) and isin != "US0000000002"}
    assert "NestedLoop" not in oracle.plan_text(found)


def test_warehouse_joins_facts_and_versions_without_a_shuffle(spark, sf_dir, scratch):
    warehouse.load_trade_warehouse(spark, sf_dir, f"{scratch}/warehouse", "books", buckets=8)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = spark.table("books_trades").join(spark.table("books_instruments"), ["isin", "change_id"])
        assert joined.count() > 0 and "Exchange" not in oracle.plan_text(joined)
        facts = spark.table("books_trades")
        with pytest.raises(RuntimeError):
            warehouse.check_links(facts, spark.table("books_instruments").where("change_id % 2 = 0"), "change_id")
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_gate_releases_holds_parks_and_fails(spark, sf_dir, scratch):
    batches = topics.gate_topic_batches(spark, sf_dir, f"{scratch}/gate", limit=0.005).collect()
    held = {(b.topic, b.day) for b in batches if not b.released}
    assert held and len(held) < len(batches)
    for topic in (topics.INSTRUMENT_TOPIC, topics.TRADE_TOPIC):
        released = spark.read.parquet(f"{scratch}/gate/released/{topic}")
        assert released.count() == sum(b.records - b.rejected for b in batches if b.released and b.topic == topic)
    parked = spark.read.parquet(f"{scratch}/gate/quarantine")
    assert parked.count() == sum(b.rejected for b in batches)
    assert parked.where("reason is null or value is null").count() == 0
    topics.gate_topic_batches(spark, sf_dir, f"{scratch}/skip", on_bad="skip")
    assert not os.path.exists(f"{scratch}/skip/quarantine")
    with pytest.raises(topics.HeldBatches):
        topics.gate_topic_batches(spark, sf_dir, f"{scratch}/fail", limit=0.005, on_bad="fail")
    assert not os.path.exists(f"{scratch}/fail/released")


def test_second_refresh_of_the_same_table_gives_the_same_changes(spark, sf_dir, scratch):
    first = oracle.spark_rows(upkeep.refresh_enriched_table(spark, sf_dir, out_dir=f"{scratch}/refreshed"))
    again = upkeep.refresh_enriched_table(spark, sf_dir, out_dir=f"{scratch}/refreshed")
    assert first and not oracle.diff(oracle.spark_rows(again), first)
    table = upkeep.read_refreshed_table(spark, f"{scratch}/refreshed")
    whole = upkeep.enriched_transactions(read_table(spark, sf_dir, "trades"), read_table(spark, sf_dir, "instrument_changes"))
    assert not oracle.diff(oracle.spark_rows(table.select(whole.columns)), oracle.spark_rows(whole))


def test_user_code_on_values_gives_exact_results(spark, scratch):
    from refenrich.plans import trades
    write_table(spark, scratch, "trades", [trade("t1", " us1 ", 4, D("9.50"), 0, D("2.50")), trade("t2", None, None, None, 0),
                                           trade("t3", "B", 2, D(1), 0, D("3.00"))])
    write_table(spark, scratch, "instrument_changes", [change(1, "B", (7, "b", D("2.00"), "US"))])
    values = {r.key: tuple(r.value) for r in trades.map_trade_values(spark, scratch).collect()}
    assert values == {"t1": ("US1", D("9.50"), 4, D("2.50"), D("10.00")), "t2": (None, None, None, None, None),
                      "t3": ("B", D(1), 2, D("3.00"), D("6.00"))}
    checks = {r.value.id: (r.key, r.found, *r.value[1:]) for r in enrichment.trade_price_check(spark, scratch).collect()}
    assert checks["t3"] == ("B", True, "B", D("6.00"), D("1.00"), 5000.0, "US")
    assert checks["t1"] == (" us1 ", False, " us1 ", D("10.00"), None, None, None)


def test_books_in_one_call_do_not_share_trades():
    # Trades made up for the test.
    rows = [("t1", "A", "BOOK", False, 5, None), ("r1", "B", "BOOK", True, 2, None), ("t2", "B", "DESK", False, 3, None),
            ("r2", "B", "DESK", True, 4, None)]
    names = ["txn_id", "isin", "name", "reversal", "number", "value"]
    [found] = positions.MatchReversals().eval(pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows]))
    assert [(m["reversal_id"], m["txn_id"], m["quantity"]) for m in found.to_pylist()] == [
        ("r1", None, 2), ("r2", "t2", 3), ("r2", None, 1)]
