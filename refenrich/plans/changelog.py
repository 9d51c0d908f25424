"""Jobs over the instrument changelog: compaction, snapshots, history,
profiles and versioned re-keying."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.functions.keys import key_bucket, key_concat
from refenrich.functions.times import utc_timestamp
from refenrich.operators.scans import group_scan
from refenrich.operators.tables import (
    compact_changelog, current_instruments, flatten_instrument, version_history,
)
from refenrich.plans.common import output_dir
from refenrich.plans.trades import JAVA_PREFIX_BUCKET_SQL
from refenrich.sources.tables import read_instrument_changes

# Number of partitions of the staging area for versioned keys.
STAGING_BUCKETS = 12
# Log positions of an ISIN that are windowed over together.
POSITIONS_PER_PART = 1_000_000


def compact_instrument_changelog(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Newest record per ISIN, tombstones kept and flagged, written as a table."""
    out = output_dir(spark, "compact_instrument_changelog", out_dir)
    compacted = compact_changelog(read_instrument_changes(spark, data_dir))
    compacted.write.mode("overwrite").parquet(out)
    return spark.read.schema(compacted.schema).parquet(out)


def instrument_snapshot_at_time(spark: SparkSession, data_dir: str,
                                at: str = "2026-03-16T00:00:00Z",
                                out_dir: str | None = None) -> DataFrame:
    """The instrument table as it stood at ``at``, written under a folder
    labelled with that moment."""
    out = output_dir(spark, "instrument_snapshot_at_time", out_dir)
    changes = read_instrument_changes(spark, data_dir)
    snap = current_instruments(changes.where(F.col("changed_at") <= utc_timestamp(at)))
    result = snap.select("isin", "change_id", "changed_at", "epoch", *flatten_instrument(snap))
    label = at.replace("-", "").replace(":", "")
    path = f"{out}/as_of={label}"
    result.write.mode("overwrite").parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def instrument_version_history(spark: SparkSession, data_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Validity intervals per ISIN on the business epoch, written as a table."""
    out = output_dir(spark, "instrument_version_history", out_dir)
    history = version_history(read_instrument_changes(spark, data_dir))
    history.write.mode("overwrite").parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def log_part() -> Column:
    """The stretch of the changelog that a change lies in."""
    return F.floor(F.col("change_id") / POSITIONS_PER_PART)


def _with_prior_max(changes: DataFrame) -> DataFrame:
    """Each change with the latest changed_at among earlier changes of its
    ISIN (by change_id), from a grouped scan rather than a per-ISIN window."""
    scanned = group_scan(changes, "isin", log_part(), [F.col("change_id")], max_before="changed_at")
    return scanned.withColumnRenamed("changed_at_max_before", "prior_max_changed_at")


def instrument_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISIN: changes, deletions, producer retries, late arrivals, first and
    last producer time, and whether the instrument is live."""
    flagged = _with_prior_max(read_instrument_changes(spark, data_dir))
    # A retry repeats an earlier row, so retries = rows - distinct rows; the
    # struct is never null, so rows with null fields count as values.
    same = F.struct("epoch", "instrument", "changed_at")
    return flagged.groupBy("isin").agg(
        F.count("*").alias("changes"),
        F.count_if(F.col("instrument").isNull()).alias("deletes"),
        (F.count("*") - F.count_distinct(same)).alias("retries"),
        F.count_if(F.col("changed_at") < F.col("prior_max_changed_at")).alias("late"),
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
        F.max_by(F.col("instrument").isNotNull(), "change_id").alias("live"))


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes whose producer time is older than one already applied for the
    same ISIN (log order and time order disagree)."""
    flagged = _with_prior_max(read_instrument_changes(spark, data_dir))
    late = flagged.where(F.col("changed_at") < F.col("prior_max_changed_at"))
    behind = (F.unix_micros("prior_max_changed_at") - F.unix_micros("changed_at")) / 1e6
    return late.select("change_id", "isin", "changed_at", "prior_max_changed_at",
                       behind.cast("double").alias("behind_seconds"))


def versioned_key_staging(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Re-key live changes by ISIN + epoch, stage them partitioned by the
    prefix bucket of the key, read the staging area back and write the output."""
    out = output_dir(spark, "versioned_key_staging", out_dir)
    changes = read_instrument_changes(spark, data_dir).where(
        F.col("isin").isNotNull() & F.col("epoch").isNotNull() & F.col("instrument").isNotNull())
    keyed = changes.select(
        key_concat("isin", "epoch").alias("key"), "isin", "epoch",
        F.col("epoch").try_cast("bigint").alias("epoch_ms"), "change_id")
    staged = keyed.withColumn("bucket", key_bucket("key", STAGING_BUCKETS))
    # Each task writes its rows into the bucket folders directly (at most
    # STAGING_BUCKETS files per task); shuffling by bucket first would put a
    # hot prefix's rows in one task.
    staged.write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/staging")
    back = spark.read.schema(staged.schema).parquet(f"{out}/staging")
    back.write.mode("overwrite").parquet(f"{out}/output")
    return spark.read.schema(staged.schema).parquet(f"{out}/output")


# Expected-result SQL (DuckDB dialect) for the jobs above.

COMPACTED_CHANGELOG_SQL = """
SELECT change_id, isin, epoch, instrument, changed_at, instrument IS NULL AS deleted
FROM instrument_changes WHERE isin IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY isin ORDER BY change_id DESC) = 1
"""

SNAPSHOT_AT_MOMENT_SQL = """
SELECT isin, change_id, changed_at, epoch, instrument.instrument_id AS instrument_id,
       instrument.name AS name, instrument.value AS value, instrument.country AS country
FROM instrument_changes
WHERE isin IS NOT NULL AND changed_at <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY isin ORDER BY change_id DESC) = 1
    AND instrument IS NOT NULL
"""

VALIDITY_INTERVALS_SQL = """
WITH v AS (
    SELECT isin, CAST(epoch AS BIGINT) AS e, change_id, instrument FROM instrument_changes
    WHERE isin IS NOT NULL AND regexp_full_match(epoch, '[+-]?[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY isin, CAST(epoch AS BIGINT)
                               ORDER BY change_id DESC) = 1
)
SELECT isin, e AS valid_from_ms, lead(e) OVER (PARTITION BY isin ORDER BY e) AS valid_to_ms,
       change_id, instrument IS NULL AS deleted, instrument.instrument_id AS instrument_id,
       instrument.name AS name, instrument.value AS value, instrument.country AS country
FROM v
"""

CHANGE_AUDIT_SQL = """
WITH c AS (
    SELECT *,
        max(changed_at) OVER (PARTITION BY isin ORDER BY change_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
        row_number() OVER (PARTITION BY isin, epoch, instrument, changed_at
                           ORDER BY change_id) AS copy_no
    FROM instrument_changes WHERE isin IS NOT NULL
)
SELECT isin, count(*) AS changes, count(*) FILTER (WHERE instrument IS NULL) AS deletes,
       count(*) FILTER (WHERE copy_no > 1) AS retries,
       count(*) FILTER (WHERE changed_at < prior_max) AS late,
       min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
       arg_max(instrument IS NOT NULL, change_id) AS live
FROM c GROUP BY isin
"""

OUT_OF_ORDER_SQL = """
WITH c AS (
    SELECT change_id, isin, changed_at,
        max(changed_at) OVER (PARTITION BY isin ORDER BY change_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM instrument_changes WHERE isin IS NOT NULL
)
SELECT change_id, isin, changed_at, prior AS prior_max_changed_at,
       (epoch_us(prior) - epoch_us(changed_at)) / 1e6 AS behind_seconds
FROM c WHERE changed_at < prior
"""

VERSIONED_KEYS_SQL = ("""
SELECT isin || epoch AS key, isin, epoch, TRY_CAST(epoch AS BIGINT) AS epoch_ms, change_id, """
                      + JAVA_PREFIX_BUCKET_SQL.format(x="(isin || epoch)", n=12) + """ AS bucket
FROM instrument_changes
WHERE isin IS NOT NULL AND epoch IS NOT NULL AND instrument IS NOT NULL
""")


def instrument_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ISIN, each live version next to the previous live version (log
    order), with which of name, value and country changed.

    Versions are numbered per ISIN by a grouped scan and joined to their
    predecessor on (isin, position): an equi-join, so a much-changed ISIN is
    spread over tasks instead of windowed in one.
    """
    live = (read_instrument_changes(spark, data_dir)
            .where(F.col("isin").isNotNull() & F.col("instrument").isNotNull())
            .select("isin", "change_id", "instrument"))
    numbered = group_scan(live, "isin", log_part(), [F.col("change_id")], position="pos")
    prev = numbered.select(F.col("isin").alias("_pisin"), (F.col("pos") + 1).alias("_ppos"),
                           F.col("change_id").alias("prev_change_id"),
                           F.col("instrument").alias("_prev"))
    pairs = numbered.join(prev, (F.col("isin") == F.col("_pisin"))
                          & (F.col("pos") == F.col("_ppos")), "inner")

    def changed(field: str) -> F.Column:
        return ~F.col(f"instrument.{field}").eqNullSafe(F.col(f"_prev.{field}"))

    return pairs.select("isin", "change_id", "prev_change_id",
                        changed("name").alias("name_changed"),
                        changed("value").alias("value_changed"),
                        changed("country").alias("country_changed"))


ATTRIBUTE_CHANGES_SQL = """
WITH v AS (
    SELECT isin, change_id, instrument,
           lag(change_id) OVER (PARTITION BY isin ORDER BY change_id) AS prev_change_id,
           lag(instrument) OVER (PARTITION BY isin ORDER BY change_id) AS prev
    FROM instrument_changes WHERE isin IS NOT NULL AND instrument IS NOT NULL
)
SELECT isin, change_id, prev_change_id,
       instrument.name IS DISTINCT FROM prev.name AS name_changed,
       instrument.value IS DISTINCT FROM prev.value AS value_changed,
       instrument.country IS DISTINCT FROM prev.country AS country_changed
FROM v WHERE prev_change_id IS NOT NULL
"""
