import os

from refenrich.__main__ import JOBS, main


def test_cli_runs_a_job_and_writes_its_result(spark, scratch):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = f"{scratch}/table_get"
    assert main(["table_get", data, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["probe_id", "probe_key", "found", "name", "value", "country"]
    assert written.count() == spark.read.parquet(f"{data}/lookup_probes.parquet").where(
        "probe_kind = 'get'").count()


def test_cli_knows_every_job_family():
    for name in ("enrich_trades_found_parked", "stream_table_join_park", "table_get",
                 "hydrate_instrument_store", "live_instrument_enrichment", "decode_trade_events"):
        assert name in JOBS
