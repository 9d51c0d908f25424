"""Keyed tables derived from changelogs.

A changelog holds one row per change; the table it describes holds, per key,
the change that arrived last.  A null value is a tombstone that deletes the
key.  Every function here is one shuffle on the key with a partial
aggregation before it, so a key that changes very often is first reduced on
the map side and never gathers its whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refenrich.functions.times import whole_number
from refenrich.operators.scans import group_scan
from refenrich.operators.temporal import DAY_MS

INSTRUMENT_FIELDS = ["instrument_id", "name", "value", "country"]


def latest_per_key(df: DataFrame, key: str, order: str | list[str]) -> DataFrame:
    """Per non-null ``key``, the whole row with the greatest ``order``.

    ``order`` must be unique within a key (a log position); with a list, the
    columns are compared in turn.  Tombstones are kept: drop them afterwards
    so that a deletion hides older versions instead of reviving them.
    """
    orders = [order] if isinstance(order, str) else list(order)
    payload = [c for c in df.columns if c != key]
    order_col = F.struct(*orders) if len(orders) > 1 else F.col(orders[0])
    return (df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max_by(F.struct(*payload), order_col).alias("_latest"))
            .select(key, *[F.col(f"_latest.{c}").alias(c) for c in payload]))


def compact_changelog(changes: DataFrame) -> DataFrame:
    """Newest change per ISIN, tombstones included, flagged ``deleted``."""
    latest = latest_per_key(changes, "isin", "change_id")
    return latest.select("change_id", "isin", "epoch", "instrument", "changed_at",
                         F.col("instrument").isNull().alias("deleted"))


ALL_CHANGE_COLUMNS = ("change_id", "epoch", "instrument", "changed_at")


def current_instruments(changes: DataFrame,
                        columns: tuple[str, ...] = ALL_CHANGE_COLUMNS) -> DataFrame:
    """The current instrument table: live value per ISIN after all changes.

    Columns: isin plus ``columns`` (by default change_id, epoch, instrument,
    changed_at).  A key whose newest change is a tombstone is absent; a key
    whose instrument has only null attributes is present.  Asking only for
    the columns a caller uses keeps the others out of the shuffle.
    """
    keep = ["isin", "change_id"] + [c for c in columns if c != "change_id"]
    if "instrument" not in keep:
        keep.append("instrument")
    latest = latest_per_key(changes.select(*keep), "isin", "change_id")
    return latest.where(F.col("instrument").isNotNull()).select("isin", *columns)


def snapshot_at(changes: DataFrame, at: Column) -> DataFrame:
    """The instrument table as it stood at ``at`` (changes at or before it)."""
    return current_instruments(changes.where(F.col("changed_at") <= at))


def flatten_instrument(df: DataFrame, struct_col: str = "instrument",
                       names: dict[str, str] | None = None) -> list[Column]:
    """Columns for the instrument struct's fields, optionally renamed."""
    names = names or {}
    return [F.col(f"{struct_col}.{f}").alias(names.get(f, f)) for f in INSTRUMENT_FIELDS]


def numeric_epoch_versions(changes: DataFrame) -> DataFrame:
    """Changes whose ``epoch`` is whole-number text, with ``epoch_ms`` BIGINT."""
    return (changes.where(F.col("isin").isNotNull())
            .withColumn("epoch_ms", whole_number("epoch"))
            .where(F.col("epoch_ms").isNotNull()))


def version_history(changes: DataFrame) -> DataFrame:
    """Validity intervals per ISIN on the business epoch.

    Versions are ordered by numeric epoch then change_id; of versions sharing
    an epoch only the latest change counts.  Each kept version is valid from
    its epoch up to (not including) the next kept version's epoch.
    """
    versions = numeric_epoch_versions(changes)
    kept = (versions.groupBy("isin", "epoch_ms")
            .agg(F.max_by(F.struct("change_id", "instrument"), "change_id").alias("v"))
            .select("isin", "epoch_ms", "v.change_id", "v.instrument"))
    scanned = group_scan(kept, "isin", F.floor(F.col("epoch_ms") / DAY_MS), [F.col("epoch_ms")], lead="epoch_ms")
    return scanned.select(
        "isin",
        F.col("epoch_ms").alias("valid_from_ms"),
        F.col("epoch_ms_next").alias("valid_to_ms"),
        "change_id",
        F.col("instrument").isNull().alias("deleted"),
        *flatten_instrument(scanned))
