"""Jobs without an exact SQL statement: estimates within their error bounds,
exports that decode back to exactly what was written."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import oracle
from refenrich.plans import enrichment, reports, trades
from refenrich.sources.schemas import ENRICHED_TRANSACTION


def _within_bounds(estimates: dict, exact: dict):
    assert set(estimates) == set(exact)
    errors = [abs(estimates[k] - e) for k, e in exact.items()]
    loose = [abs(estimates[k] - e) <= 0.15 * e + 1 for k, e in exact.items()]
    tight = [abs(estimates[k] - e) <= 0.05 * e + 1 for k, e in exact.items()]
    assert all(loose), max(errors)
    assert sum(tight) >= 0.95 * len(tight)


def test_approx_isins_per_prefix(spark, sf_dir):
    got = {r.prefix: (r.trades, r.approx_isins) for r in
           trades.approx_isins_per_prefix(spark, sf_dir).collect()}
    con = oracle.duck(sf_dir)
    exact = {p: (n, d) for p, n, d in con.execute(
        "SELECT substr(isin, 1, 5), count(*), count(DISTINCT isin) FROM trades "
        "WHERE length(isin) >= 5 GROUP BY 1").fetchall()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in exact.items()}
    _within_bounds({k: v[1] for k, v in got.items()}, {k: v[1] for k, v in exact.items()})


def test_approx_parked_isins_daily(spark, sf_dir):
    got = {r.trade_date: (r.parked, r.approx_isins) for r in
           reports.approx_parked_isins_daily(spark, sf_dir).collect()}
    con = oracle.duck(sf_dir)
    exact = {d: (n, k) for d, n, k in con.execute("""
        WITH cit AS (SELECT isin FROM instrument_changes WHERE isin IS NOT NULL
                     QUALIFY row_number() OVER (PARTITION BY isin ORDER BY change_id DESC) = 1
                         AND instrument IS NOT NULL)
        SELECT trade_date, count(*), count(DISTINCT isin) FROM trades
        WHERE isin IS NOT NULL AND isin NOT IN (SELECT isin FROM cit) GROUP BY 1""").fetchall()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in exact.items()}
    _within_bounds({k: v[1] for k, v in got.items()}, {k: v[1] for k, v in exact.items()})


def test_json_export_decodes_back(spark, sf_dir):
    exported = enrichment.json_export_enriched(spark, sf_dir)
    decoded = exported.select(
        F.col("key").cast("string").alias("isin"),
        F.from_json(F.col("value").cast("string"), ENRICHED_TRANSACTION).alias("r"))
    got = oracle.spark_rows(decoded.select("isin", "r.*"))
    want = oracle.spark_rows(enrichment.found_enriched_records(spark, sf_dir))
    assert not oracle.diff(got, want)
    # Decimals are written as JSON numbers with their scale, text unchanged.
    one = json.loads(exported.first().value.decode("utf-8"), parse_float=Decimal)
    assert set(one) == {"id", "amount", "number", "name", "value", "country"}


def test_avro_roundtrip_keeps_types(spark, sf_dir):
    back = enrichment.avro_roundtrip_enriched(spark, sf_dir)
    assert back.schema == ENRICHED_TRANSACTION
    want = enrichment.found_enriched_records(spark, sf_dir).drop("isin")
    assert not oracle.diff(oracle.spark_rows(back), oracle.spark_rows(want))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_rewritten_values_are_exact(spark, folder, request):
    data = request.getfixturevalue(folder)
    got = oracle.spark_rows(trades.map_trade_values(spark, data))
    assert not oracle.diff(got, oracle.duck_rows(oracle.duck(data), trades.REWRITTEN_VALUES_SQL))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_checked_prices_are_exact(spark, folder, request):
    data = request.getfixturevalue(folder)
    exact = "key", "found", "value.id", "value.notional", "value.price_diff", "value.country"
    con = oracle.duck(data)
    got = enrichment.trade_price_check(spark, data)
    want = f"({enrichment.TRADE_PRICES_CHECKED_SQL})"
    assert not oracle.diff(oracle.spark_rows(got.select(*exact)),
                           oracle.duck_rows(con, f"SELECT {', '.join(exact)} FROM {want}"))
    # Basis points are floating-point numbers, equal but for the last digits.
    points = "SELECT value.price_diff_bps AS p FROM {} WHERE p IS NOT NULL ORDER BY p"
    expected = [p for p, in con.execute(points.format(want)).fetchall()]
    assert expected and sorted(r.p for r in got.selectExpr("value.price_diff_bps AS p").collect()
                               if r.p is not None) == pytest.approx(expected)


def test_avro_read_with_embedded_schema_copies_attributes(spark, scratch):
    from refenrich.sources import avro
    from refenrich.sources.schemas import ENRICHED_INSTRUMENT_LAYOUT
    # Made-up records written under a different record schema.
    df = spark.createDataFrame([("T1", Decimal("1.50"), 7, "x"), ("T2", None, None, None)],
                               "id string, amount decimal(18,2), instrumentId bigint, extra string")
    df.write.format(avro.AVRO_FORMAT).save(f"{scratch}/a")
    back = avro.read_records_as(spark, f"{scratch}/a", ENRICHED_INSTRUMENT_LAYOUT)
    assert back.schema == ENRICHED_INSTRUMENT_LAYOUT
    rows = sorted(back.collect(), key=lambda r: r.id)
    assert rows[0].amount == Decimal("1.50") and rows[0].instrumentId == 7
    assert rows[0].instrumentName is None and rows[1].amount is None
