"""Run one job from the command line.

    python -m refenrich JOB DATA_DIR [--out OUT_DIR] [--master local[8]] [--show N]

or, on a cluster, ``spark-submit`` a script that calls :func:`main`.  The
job's result is written to ``--out`` (Parquet) when given, otherwise a few
rows are shown.  Jobs that write their own outputs still write them under
the session's shared folder.
"""

from __future__ import annotations

import argparse
import sys

from refenrich.plans import changelog, enrichment, positions, probes, reports, topics, trades, warehouse
from refenrich.streaming import jobs, live, orders, windows

JOBS = {
    "enrich_trades_found_parked": enrichment.enrich_trades_found_parked,
    "rekey_isin_inner_enrich": enrichment.rekey_isin_inner_enrich,
    "lookup_null_on_miss": enrichment.lookup_null_on_miss_job,
    "avro_roundtrip_enriched": enrichment.avro_roundtrip_enriched,
    "json_export_enriched": enrichment.json_export_enriched,
    "enrich_by_isin_trade_date": enrichment.enrich_by_isin_trade_date,
    "reprocess_parked_trades": enrichment.reprocess_parked_trades,
    "asof_enrich_trades": enrichment.asof_enrich_trades,
    "stream_table_join_park": enrichment.stream_table_join_park,
    "asof_inner_enrich": enrichment.asof_inner_enrich,
    "lookup_by_new_key": enrichment.lookup_by_new_key,
    "trade_price_check": enrichment.trade_price_check,
    "table_get": probes.table_get,
    "prefix_index_lookup": probes.prefix_index_lookup,
    "batched_range_lookup_routing": probes.batched_range_lookup_routing,
    "reverse_range_scan": probes.reverse_range_scan,
    "asof_instrument_lookup": probes.asof_instrument_lookup,
    "instrument_table_scan": probes.instrument_table_scan,
    "compact_instrument_changelog": changelog.compact_instrument_changelog,
    "instrument_snapshot_at_time": changelog.instrument_snapshot_at_time,
    "instrument_version_history": changelog.instrument_version_history,
    "instrument_change_audit": changelog.instrument_change_audit,
    "out_of_order_changes": changelog.out_of_order_changes,
    "versioned_key_staging": changelog.versioned_key_staging,
    "instrument_attribute_changes": changelog.instrument_attribute_changes,
    "normalize_trade_times": trades.normalize_trade_times,
    "rekey_composite": trades.rekey_composite,
    "partition_trades_by_prefix": trades.partition_trades_by_prefix,
    "prefix_bucket_skew": trades.prefix_bucket_skew,
    "approx_isins_per_prefix": trades.approx_isins_per_prefix,
    "park_failed_trades": trades.park_failed_trades,
    "dedupe_trade_redeliveries": trades.dedupe_trade_redeliveries,
    "list_view_elements": trades.list_view_elements,
    "recent_trades_per_ref": trades.recent_trades_per_ref,
    "map_trade_values": trades.map_trade_values,
    "prefix_value_lookup": trades.prefix_value_lookup,
    "trade_legs": trades.trade_legs,
    "enrichment_daily_reconciliation": reports.enrichment_daily_reconciliation,
    "parked_reason_breakdown": reports.parked_reason_breakdown,
    "top_unmatched_isins": reports.top_unmatched_isins,
    "approx_parked_isins_daily": reports.approx_parked_isins_daily,
    "enrichment_coverage_by_prefix": reports.enrichment_coverage_by_prefix,
    "trade_lateness_profile": reports.trade_lateness_profile,
    "trades_before_listing": reports.trades_before_listing,
    "stale_reference_data": reports.stale_reference_data,
    "decode_instrument_updates": topics.decode_instrument_updates,
    "decode_trade_events": topics.decode_trade_events,
    "prefix_key_append": topics.prefix_key_append,
    "print_records": topics.print_records,
    "skip_unwritable": topics.skip_unwritable,
    "decode_avro_trade_events": topics.decode_avro_trade_events,
    "stream_enrich_drop_misses": jobs.stream_enrich_drop_misses,
    "found_not_found_routing": jobs.found_not_found_routing,
    "hydrate_instrument_store": jobs.hydrate_instrument_store,
    "hydrate_kv_store_batched": jobs.hydrate_kv_store_batched,
    "instrument_table_from_topic": jobs.instrument_table_from_topic,
    "stream_drop_redeliveries": jobs.stream_drop_redeliveries,
    "dedupe_topic_redeliveries": jobs.dedupe_topic_redeliveries,
    "trade_instrument_window_join": windows.trade_instrument_window_join,
    "window_join_park": windows.window_join_park,
    "route_trade_exceptions": positions.route_trade_exceptions,
    "value_book_positions": positions.value_book_positions,
    "match_reversals_fifo": positions.match_reversals_fifo,
    "load_trade_warehouse": warehouse.load_trade_warehouse,
    "gate_topic_batches": topics.gate_topic_batches,
    "search_instruments_by_prefix": probes.search_instruments_by_prefix,
    "stalled_orders": orders.stalled_orders,
    "materialize_trade_list_view": jobs.materialize_trade_list_view,
    "enrich_trade_events_topic": jobs.enrich_trade_events_topic_job,
    "live_instrument_enrichment": live.live_instrument_enrichment,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="refenrich", description="Run one enrichment job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--out", help="write the job's result here as Parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    from refenrich.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"refenrich-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
