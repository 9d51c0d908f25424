"""Streams over several files and micro-batches, stopped and restarted from
their checkpoints, end with the same result as one batch over all input."""

import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

import oracle
from refenrich.operators.tables import current_instruments
from refenrich.sources.tables import read_table, stream_table
from refenrich.streaming import jobs, keyed, live, orders, runs, windows


def _split(sf_dir, folder, name, parts):
    table = pq.read_table(f"{sf_dir}/{name}.parquet")
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def _land(folder, name, pieces, first, last):
    for i in range(first, last):
        pq.write_table(pieces[i], f"{folder}/{name}{i:03d}.parquet")


@pytest.fixture
def landing(scratch):
    import os
    os.makedirs(f"{scratch}/in")
    return f"{scratch}/in"


def test_hydrate_store_across_batches_and_restart(spark, sf_dir, landing):
    pieces = _split(sf_dir, landing, "instrument_changes", 4)
    out = f"{landing}/../out"
    _land(landing, "instrument_changes", pieces, 0, 2)
    jobs.hydrate_instrument_store(spark, landing, out, max_files_per_trigger=1)
    _land(landing, "instrument_changes", pieces, 2, 4)
    got = jobs.hydrate_instrument_store(spark, landing, out, max_files_per_trigger=1)
    want = current_instruments(read_table(spark, sf_dir, "instrument_changes")).select(
        "isin", "change_id", "epoch", "changed_at", "instrument.*")
    assert not oracle.diff(oracle.spark_rows(got), oracle.spark_rows(want))
    # Each of the four micro-batches wrote a folder of its own.
    files = spark.read.parquet(f"{out}/store").select("writer").distinct().count()
    assert files == 4


def test_replayed_batch_changes_nothing(spark, sf_dir, landing):
    changes = read_table(spark, sf_dir, "instrument_changes")
    for batch_id, rest in ((0, 0), (1, 1), (1, 1)):  # the last one is a replay
        runs.write_batch(changes.where(f"change_id % 2 = {rest}"), f"{landing}/../replay", batch_id)
    got = runs.read_batches(spark, f"{landing}/../replay", changes.schema)
    assert got.count() == changes.count()
    runs.compact_batches(current_instruments(got), f"{landing}/../compact")
    compact = runs.read_batches(spark, f"{landing}/../compact", changes.schema)
    assert not oracle.diff(oracle.spark_rows(compact.select("isin", "change_id")),
                           oracle.spark_rows(current_instruments(changes).select("isin", "change_id")))


def test_kv_store_independent_of_batching(spark, sf_dir, landing):
    pieces = _split(sf_dir, landing, "topic_messages", 3)
    _land(landing, "topic_messages", pieces, 0, 3)
    one = jobs.hydrate_kv_store_batched(spark, landing, f"{landing}/../a")
    many = jobs.hydrate_kv_store_batched(spark, landing, f"{landing}/../b", records_per_file=7,
                                         max_files_per_trigger=1)
    assert not oracle.diff(oracle.spark_rows(one), oracle.spark_rows(many))
    files = spark.read.parquet(f"{landing}/../b/store").inputFiles()
    assert files
    counts = [pq.read_metadata(f.replace("file:", "")).num_rows for f in files]
    assert max(counts) <= 7


def test_dedupe_stream_restart_emits_no_copies(spark, sf_dir, landing):
    pieces = _split(sf_dir, landing, "trades", 3)
    out = f"{landing}/../out"
    _land(landing, "trades", pieces, 0, 1)
    jobs.stream_drop_redeliveries(spark, landing, out)
    _land(landing, "trades", pieces, 1, 3)
    got = jobs.stream_drop_redeliveries(spark, landing, out,
                                        max_files_per_trigger=1)
    con = oracle.duck(sf_dir)
    want = oracle.duck_rows(con, jobs.DISTINCT_TRADES_SQL)
    assert not oracle.diff(oracle.spark_rows(got), want)


def test_routing_restart_loses_nothing(spark, sf_dir, landing):
    pieces = _split(sf_dir, landing, "trades", 2)
    pq.write_table(pq.read_table(f"{sf_dir}/instrument_changes.parquet"),
                   f"{landing}/instrument_changes.parquet")
    out = f"{landing}/../out"
    _land(landing, "trades", pieces, 0, 1)
    jobs.found_not_found_routing(spark, landing, out)
    _land(landing, "trades", pieces, 1, 2)
    got = jobs.found_not_found_routing(spark, landing, out)
    con = oracle.duck(sf_dir)
    assert not oracle.diff(oracle.spark_rows(got), oracle.duck_rows(con, jobs.FOUND_NOT_FOUND_SQL))


def test_live_enrichment_keeps_state_across_batches(spark, landing):
    from tables import change, trade, write_table
    write_table(spark, landing, "instrument_changes", [change(1, "A", (1, "v1", None, "US"), 1)],
                suffix="0")
    write_table(spark, landing, "trades", [trade("t1", "A", 2), trade("t0", "B", 2)], suffix="0")
    out = f"{landing}/../out"
    live.live_instrument_enrichment(spark, landing, out)
    write_table(spark, landing, "instrument_changes", [change(2, "A", None, 3)], suffix="1")
    write_table(spark, landing, "trades", [trade("t2", "A", 4)], suffix="1")
    got = {r.txn_id: (r.found, r.instrument_name) for r in
           live.live_instrument_enrichment(spark, landing, out).collect()}
    assert got == {"t1": (True, "v1"), "t0": (False, None), "t2": (False, None)}


def test_topic_enrichment_does_not_depend_on_batches(spark, sf_dir, landing):
    pieces = _split(sf_dir, landing, "topic_messages", 3)
    want = oracle.duck_rows(oracle.duck(sf_dir), jobs.TOPIC_ENRICHMENT_SQL)
    out, ckpt = f"{landing}/../topic_out", f"{landing}/../topic_ckpt"
    _land(landing, "topic_messages", pieces, 0, 1)
    jobs.enrich_trade_events_topic(spark, landing, out, ckpt)
    jobs.enrich_trade_events_topic(spark, landing, out, ckpt)  # restart, nothing new
    _land(landing, "topic_messages", pieces, 1, 3)
    got = jobs.enrich_trade_events_topic(spark, landing, out, ckpt, max_files_per_trigger=1)
    assert not oracle.diff(oracle.spark_rows(got), want)


def test_enrich_stream_restart_no_lost_or_doubled_output(spark, sf_dir, landing):
    pieces = _split(sf_dir, landing, "trades", 3)
    pq.write_table(pq.read_table(f"{sf_dir}/instrument_changes.parquet"),
                   f"{landing}/instrument_changes.parquet")
    out = f"{landing}/../enrich_out"
    _land(landing, "trades", pieces, 0, 1)
    jobs.stream_enrich_drop_misses(spark, landing, out)
    _land(landing, "trades", pieces, 1, 3)
    got = jobs.stream_enrich_drop_misses(spark, landing, out, max_files_per_trigger=1)
    con = oracle.duck(sf_dir)
    assert not oracle.diff(oracle.spark_rows(got), oracle.duck_rows(con, jobs.ENRICHED_MATCHES_SQL))


def test_streams_read_tables_stored_as_folders(spark, sf_dir, landing):
    trades = read_table(spark, sf_dir, "trades")
    trades.repartition(3).write.parquet(f"{landing}/trades.parquet")
    got = jobs.stream_drop_redeliveries(spark, landing, f"{landing}/../folder")
    assert got.count() == trades.distinct().count()


def test_late_first_deliveries_are_kept(spark, sf_dir, landing):
    records = read_table(spark, sf_dir, "topic_messages").orderBy(F.desc("timestamp"))
    parts = records.randomSplit([1.0, 1.0, 1.0], seed=1)
    for k, part in enumerate(parts):  # one batch each
        part.coalesce(1).write.mode("append").parquet(f"{landing}/topic_messages.parquet")
    want = records.select("topic", "partition", "offset").distinct().count()
    out = f"{landing}/../late"
    assert jobs.dedupe_topic_redeliveries(spark, landing, out, max_files_per_trigger=1).count() == want
    # A new checkpoint reads everything again and adds nothing.
    again = jobs.dedupe_topic_redeliveries(spark, landing, out, checkpoint_dir=f"{landing}/../late-checkpoint")
    assert again.count() == want


def test_new_checkpoint_updates_an_existing_store(spark, sf_dir, landing):
    changes = read_table(spark, sf_dir, "instrument_changes")
    out = f"{landing}/../renewed"
    changes.where("change_id % 2 = 0").coalesce(1).write.parquet(f"{landing}/instrument_changes.parquet")
    jobs.hydrate_instrument_store(spark, landing, out)
    changes.where("change_id % 2 = 1").coalesce(1).write.mode("append").parquet(
        f"{landing}/instrument_changes.parquet")
    got = jobs.hydrate_instrument_store(spark, landing, out, checkpoint_dir=f"{landing}/../renewed-checkpoint")
    want = jobs.hydrate_instrument_store(spark, sf_dir, f"{landing}/../whole")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


STREAMED = {
    "stream_enrich_drop_misses": (jobs.stream_enrich_drop_misses, jobs.ENRICHED_MATCHES_SQL),
    "found_not_found_routing": (jobs.found_not_found_routing, jobs.FOUND_NOT_FOUND_SQL),
    "hydrate_instrument_store": (jobs.hydrate_instrument_store, jobs.LIVE_INSTRUMENT_STORE_SQL),
    "hydrate_kv_store_batched": (jobs.hydrate_kv_store_batched, jobs.KV_STORE_SQL),
    "instrument_table_from_topic": (jobs.instrument_table_from_topic, jobs.TOPIC_INSTRUMENT_TABLE_SQL),
    "stream_drop_redeliveries": (jobs.stream_drop_redeliveries, jobs.DISTINCT_TRADES_SQL),
    "trade_instrument_window_join": (windows.trade_instrument_window_join, windows.WINDOW_PAIRS_SQL),
    "window_join_park": (windows.window_join_park, windows.PAIRED_OR_PARKED_SQL),
    "stalled_orders": (orders.stalled_orders, orders.STALLED_ORDERS_SQL),
    "live_instrument_enrichment": (live.live_instrument_enrichment, live.LIVE_ENRICHMENT_SQL),
}
STREAMS = ("trades", "instrument_changes", "topic_messages")


@pytest.mark.parametrize("name", sorted(STREAMED))
def test_jobs_take_streams_from_the_caller(spark, sf_dir, landing, name):
    job, sql = STREAMED[name]
    looked_up = name in ("stream_enrich_drop_misses", "found_not_found_routing")
    source = {t: read_table(spark, sf_dir, t) if looked_up and t == "instrument_changes"
              else stream_table(spark, sf_dir, t) for t in STREAMS}
    got = job(spark, source, f"{landing}/../given")
    assert not oracle.diff(oracle.spark_rows(got), oracle.duck_rows(oracle.duck(sf_dir), sql))


@pytest.mark.parametrize("name", ["trade_instrument_window_join", "window_join_park", "stalled_orders",
                                  "live_instrument_enrichment"])
def test_newest_rows_first_and_a_restart_lose_nothing(spark, sf_dir, landing, name):
    job, sql = STREAMED[name]
    for turn in ("late", "early"):
        for table, time in (("trades", "event_ts"), ("instrument_changes", "changed_at")):
            rows = read_table(spark, sf_dir, table)
            late = F.coalesce(F.col(time) >= F.lit("2026-03-16"), F.lit(False))
            for k in range(2):
                (rows.where((late if turn == "late" else ~late) & (F.pmod(F.hash(time), F.lit(2)) == k)).coalesce(1)
                 .write.mode("append").parquet(f"{landing}/{table}.parquet"))
        got = job(spark, landing, f"{landing}/../unordered", max_files_per_trigger=1)
    assert not oracle.diff(oracle.spark_rows(got), oracle.duck_rows(oracle.duck(sf_dir), sql))


def test_rows_leave_the_state_once_no_earlier_ones_can_come(spark, sf_dir, landing):
    # Rows come in the order of their times, so little lateness is enough.
    for table, time in (("trades", "event_ts"), ("instrument_changes", "changed_at")):
        rows = read_table(spark, sf_dir, table).orderBy(time).toArrow()
        _land(landing, table, [rows.slice(k * rows.num_rows // 3, -(-rows.num_rows // 3)) for k in range(3)], 0, 3)
    out = f"{landing}/../parking"
    got = windows.window_join_park(spark, landing, out, lateness="2 days", max_files_per_trigger=1)
    parked = spark.read.parquet(*[f"{out}/parked/writer=*"])
    assert parked.columns == read_table(spark, sf_dir, "trades").columns
    assert 0.7 < parked.count() / got.where("parked").count() < 1  # the newest still wait
    assert parked.join(got.where("not parked"), ["txn_id", "event_ts"], "left_semi").count() == 0
    stalls = orders.stalled_orders(spark, landing, f"{landing}/../stalls", lateness="2 days", max_files_per_trigger=1)
    want = oracle.duck_rows(oracle.duck(sf_dir), orders.STALLED_ORDERS_SQL)
    assert not oracle.diff(oracle.spark_rows(stalls), want)
    assert 0 < spark.read.parquet(f"{landing}/../stalls/stalls").count() < len(want)
    enriched = live.live_instrument_enrichment(spark, landing, f"{landing}/../live", lateness="2 days",
                                               max_files_per_trigger=1)
    want = oracle.duck_rows(oracle.duck(sf_dir), live.LIVE_ENRICHMENT_SQL)
    assert not oracle.diff(oracle.spark_rows(enriched), want)
    assert 0.7 * len(want) < spark.read.parquet(f"{landing}/../live/output").count() < len(want)


@pytest.mark.parametrize("job, state", [(orders.stalled_orders, "fills"), (live.live_instrument_enrichment, "waiting")])
def test_many_small_keys_share_state(spark, sf_dir, scratch, job, state):
    job(spark, sf_dir, f"{scratch}/out", f"{scratch}/checkpoint")
    kept = spark.read.format("statestore").option("path", f"{scratch}/checkpoint").option("stateVarName", state).load()
    assert kept.select("key.key").distinct().count() <= keyed.SHARED_KEYS
