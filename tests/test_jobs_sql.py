"""Each job at sf0.01 equals its expected-result SQL run by DuckDB on the same files."""

import pytest

import oracle
from refenrich.plans import (
    changelog, enrichment, positions, probes, reports, topics, trades, upkeep, warehouse,
)
from refenrich.streaming import jobs, orders, windows

CASES = [
    (enrichment.enrich_trades_found_parked, enrichment.TRADES_FOUND_OR_PARKED_SQL),
    (enrichment.rekey_isin_inner_enrich, enrichment.REKEYED_INNER_ENRICHED_SQL),
    (enrichment.lookup_null_on_miss_job, enrichment.NULL_ON_MISS_LAYOUT_SQL),
    (enrichment.avro_roundtrip_enriched, enrichment.FOUND_ENRICHED_RECORDS_SQL),
    (enrichment.enrich_by_isin_trade_date, enrichment.END_OF_DAY_ENRICHED_SQL),
    (enrichment.reprocess_parked_trades, enrichment.REPROCESSED_PARKED_SQL),
    (enrichment.asof_enrich_trades, enrichment.ASOF_EPOCH_ENRICHED_SQL),
    (enrichment.stream_table_join_park, enrichment.TABLE_AS_OF_TRADE_TIME_SQL),
    (probes.table_get, probes.EXACT_KEY_ANSWERS_SQL),
    (probes.prefix_index_lookup, probes.PREFIX_ANSWERS_SQL),
    (probes.batched_range_lookup_routing, probes.RANGE_LISTS_SQL),
    (probes.reverse_range_scan, probes.REVERSE_RANGE_SQL),
    (probes.asof_instrument_lookup, probes.ASOF_PROBE_ANSWERS_SQL),
    (changelog.compact_instrument_changelog, changelog.COMPACTED_CHANGELOG_SQL),
    (changelog.instrument_snapshot_at_time, changelog.SNAPSHOT_AT_MOMENT_SQL),
    (changelog.instrument_version_history, changelog.VALIDITY_INTERVALS_SQL),
    (changelog.instrument_change_audit, changelog.CHANGE_AUDIT_SQL),
    (changelog.out_of_order_changes, changelog.OUT_OF_ORDER_SQL),
    (changelog.versioned_key_staging, changelog.VERSIONED_KEYS_SQL),
    (trades.normalize_trade_times, trades.TRADE_TIMES_SQL),
    (trades.rekey_composite, trades.COMPOSITE_KEYS_SQL),
    (trades.prefix_value_lookup, trades.PREFIX_ISSUERS_SQL),
    (trades.partition_trades_by_prefix, trades.PREFIX_PARTITIONS_SQL),
    (trades.prefix_bucket_skew, trades.BUCKET_SKEW_SQL),
    (trades.park_failed_trades, trades.PARKED_FAILED_SQL),
    (trades.dedupe_trade_redeliveries, trades.LATEST_AMENDMENTS_SQL),
    (trades.list_view_elements, trades.LIST_ELEMENTS_SQL),
    (trades.recent_trades_per_ref, trades.RECENT_PER_REF_SQL),
    (reports.enrichment_daily_reconciliation, reports.DAILY_RECONCILIATION_SQL),
    (reports.parked_reason_breakdown, reports.PARKED_REASONS_SQL),
    (reports.top_unmatched_isins, reports.TOP_UNMATCHED_SQL),
    (topics.decode_instrument_updates, topics.DECODED_INSTRUMENT_UPDATES_SQL),
    (topics.decode_trade_events, topics.DECODED_TRADE_EVENTS_SQL),
    (topics.prefix_key_append, topics.PREFIX_KEY_APPEND_SQL),
    (topics.print_records, topics.RECORD_LINES_SQL),
    (topics.skip_unwritable, topics.WRITABILITY_SQL),
    (jobs.stream_enrich_drop_misses, jobs.ENRICHED_MATCHES_SQL),
    (jobs.found_not_found_routing, jobs.FOUND_NOT_FOUND_SQL),
    (jobs.hydrate_instrument_store, jobs.LIVE_INSTRUMENT_STORE_SQL),
    (jobs.hydrate_kv_store_batched, jobs.KV_STORE_SQL),
    (jobs.stream_drop_redeliveries, jobs.DISTINCT_TRADES_SQL),
    (jobs.dedupe_topic_redeliveries, jobs.FIRST_DELIVERIES_SQL),
    (windows.trade_instrument_window_join, windows.WINDOW_PAIRS_SQL),
    (windows.window_join_park, windows.PAIRED_OR_PARKED_SQL),
    (orders.stalled_orders, orders.STALLED_ORDERS_SQL),
    (jobs.materialize_trade_list_view, trades.LIST_VIEW_SQL),
    (jobs.instrument_table_from_topic, jobs.TOPIC_INSTRUMENT_TABLE_SQL),
    (jobs.enrich_trade_events_topic_job, jobs.TOPIC_ENRICHMENT_SQL),
    (enrichment.lookup_by_new_key, enrichment.NEW_KEY_LOOKUP_SQL),
    (trades.trade_legs, trades.TRADE_LEGS_SQL),
    (enrichment.asof_inner_enrich, enrichment.ASOF_INNER_ENRICHED_SQL),
    (probes.instrument_table_scan, probes.TABLE_SCAN_SQL),
    (reports.enrichment_coverage_by_prefix, reports.PREFIX_COVERAGE_SQL),
    (reports.trade_lateness_profile, reports.LATENESS_PROFILE_SQL),
    (changelog.instrument_attribute_changes, changelog.ATTRIBUTE_CHANGES_SQL),
    (reports.trades_before_listing, reports.TRADES_BEFORE_LISTING_SQL),
    (reports.stale_reference_data, reports.STALE_REFERENCE_SQL),
    (upkeep.order_fill_summary, upkeep.ORDER_FILLS_SQL),
    (upkeep.triage_parked_trades, upkeep.PARKED_VERDICTS_SQL),
    (upkeep.refresh_enriched_table, upkeep.REFRESHED_TRADES_SQL),
    (upkeep.reconcile_instrument_tables, upkeep.RECONCILED_INSTRUMENTS_SQL),
    (positions.route_trade_exceptions, positions.TRADE_EXCEPTIONS_SQL),
    (positions.value_book_positions, positions.BOOK_POSITIONS_SQL),
    (warehouse.load_trade_warehouse, warehouse.TRADE_FACTS_SQL),
    (topics.gate_topic_batches, topics.GATED_BATCHES_SQL),
    (probes.search_instruments_by_prefix, probes.PREFIX_SEARCHES_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return folder, oracle.duck(folder)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data, job, sql):
    folder, con = data
    got = oracle.spark_rows(job(spark, folder))
    problem = oracle.diff(got, oracle.duck_rows(con, sql))
    assert not problem, problem


def test_parked_output_holds_unchanged_trades(spark, sf_dir, scratch):
    out = f"{scratch}/enrich"
    enrichment.enrich_trades_found_parked(spark, sf_dir, out)
    parked = enrichment.read_parked_trades(spark, out)
    con = oracle.duck(sf_dir)
    want = oracle.duck_rows(con, f"""
        WITH {enrichment.CURRENT_INSTRUMENTS_CTE}
        SELECT t.* FROM trades t WHERE t.isin IS NULL OR t.isin NOT IN (SELECT isin FROM cit)""")
    assert parked.columns == enrichment.TRADE_COLUMNS
    assert not oracle.diff(oracle.spark_rows(parked), want)


def test_retry_leaves_only_unmatched_trades_parked(spark, sf_dir, scratch):
    retried = enrichment.reprocess_parked_trades(spark, sf_dir, out_dir=f"{scratch}/retry")
    parked = spark.read.parquet(f"{scratch}/retry/parked")
    assert parked.columns == enrichment.TRADE_COLUMNS
    left = retried.where("NOT released").select("txn_id", "isin")
    assert 0 < left.count() < retried.count()
    assert not oracle.diff(oracle.spark_rows(parked.select("txn_id", "isin")), oracle.spark_rows(left))
