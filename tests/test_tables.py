from pyspark.sql import functions as F

from refenrich.operators.tables import compact_changelog, current_instruments, version_history
from refenrich.sources.schemas import INSTRUMENT_CHANGES

T0 = "2026-03-02 00:00:00"


def changes(spark, rows):
    """rows: (change_id, isin, epoch, instrument tuple or None)."""
    import datetime as dt
    base = dt.datetime(2026, 3, 2)
    data = [(cid, isin, epoch, inst, base + dt.timedelta(minutes=cid)) for cid, isin, epoch, inst
            in rows]
    return spark.createDataFrame(data, INSTRUMENT_CHANGES)


def test_tombstone_deletes_and_last_write_wins(spark):
    df = changes(spark, [(1, "a", "1", (1, "v1", None, None)), (2, "a", "2", (1, "v2", None, None)),
                         (3, "b", "3", (2, "v1", None, None)), (4, "b", "4", None),
                         (5, None, "5", (9, "nokey", None, None))])
    cur = {r.isin: r.instrument.name for r in current_instruments(df).collect()}
    assert cur == {"a": "v2"}
    compacted = {r.isin: r.deleted for r in compact_changelog(df).collect()}
    assert compacted == {"a": False, "b": True}


def test_relisted_and_all_null_instruments_are_present(spark):
    df = changes(spark, [(1, "c", "1", (3, "x", None, None)), (2, "c", "2", None),
                         (3, "c", "3", (3, "y", None, None)),
                         (4, "d", "4", (None, None, None, None))])
    cur = {r.isin: r.instrument for r in current_instruments(df).collect()}
    assert cur["c"].name == "y"
    assert "d" in cur and cur["d"].instrument_id is None


def test_compaction_is_idempotent(spark, sf_dir):
    from refenrich.sources.tables import read_instrument_changes
    once = compact_changelog(read_instrument_changes(spark, sf_dir))
    twice = compact_changelog(once.drop("deleted"))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_version_history_intervals(spark):
    df = changes(spark, [(1, "a", "1000", (1, "v1", None, None)),
                         (2, "a", "1000", (1, "v1b", None, None)),
                         (3, "a", "900", (1, "v0", None, None)), (4, "a", "junk", None),
                         (5, "a", "2000", None)])
    rows = sorted((r.valid_from_ms, r.valid_to_ms, r.change_id, r.deleted, r.name)
                  for r in version_history(df).collect())
    assert rows == [(900, 1000, 3, False, "v0"), (1000, 2000, 2, False, "v1b"),
                    (2000, None, 5, True, None)]
