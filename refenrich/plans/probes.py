"""Lookup requests against the current instrument table.

Each probe kind is answered in bulk, as one distributed job over all probes
of that kind: exact keys by an equi-join, prefixes by an equi-join on the
prefix, ranges through key ranks (see ``operators.ranges``) and as-of
requests through the bucketed as-of join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.functions.keys import PREFIX_LENGTH, key_prefix
from refenrich.operators.lookup import lookup_flag
from refenrich.operators.ranges import bound_counts, ranked_keys, ranked_with_bounds
from refenrich.operators.routing import read_routes, write_routes
from refenrich.operators.tables import flatten_instrument, numeric_epoch_versions
from refenrich.operators.temporal import DAY_MS, asof_join
from refenrich.plans.common import current_table, output_dir
from refenrich.sources.tables import read_instrument_changes, read_lookup_probes


def probes_of(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_lookup_probes(spark, data_dir).where(F.col("probe_kind") == kind)


def table_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer exact-key probes with the instrument's fields, or not found."""
    probes = probes_of(spark, data_dir, "get")
    hits = lookup_flag(probes, current_table(spark, data_dir), "probe_key")
    return hits.select("probe_id", "probe_key", "found", "instrument.name",
                       "instrument.value", "instrument.country")


def prefix_index(table: DataFrame, n: int = PREFIX_LENGTH) -> DataFrame:
    """Prefix index of a keyed table: prefix -> ascending list of its keys."""
    return (table.withColumn("prefix", key_prefix("isin", n)).where(F.col("prefix").isNotNull())
            .groupBy("prefix").agg(F.sort_array(F.collect_list("isin")).alias("keys")))


def prefix_index_lookup(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Answer prefix probes with every current instrument under the prefix.

    The snapshot is materialized once; the prefix index is written from it
    and the probes are answered from the same snapshot, by an equi-join on
    the prefix (probes of another length match nothing).
    """
    out = output_dir(spark, "prefix_index_lookup", out_dir)
    current_table(spark, data_dir).write.mode("overwrite").parquet(f"{out}/snapshot")
    snapshot = spark.read.parquet(f"{out}/snapshot")
    prefix_index(snapshot).write.mode("overwrite").parquet(f"{out}/prefix_index")
    probes = probes_of(spark, data_dir, "prefix").where(F.col("probe_key").isNotNull())
    keyed = snapshot.withColumn("_prefix", key_prefix("isin"))
    hits = probes.join(keyed, F.col("probe_key") == F.col("_prefix"), "inner")
    return hits.select("probe_id", "probe_key", "isin", *flatten_instrument(hits))


def prefixes_of_any_length(table: DataFrame, key: str = "isin") -> DataFrame:
    """A keyed table with a row for each ``prefix`` of each key, the whole key included.

    A prefix of any length then is an equality key, where a ``startswith``
    condition would compare every search with every key.
    """
    return (table.where(F.length(key) > 0)
            .withColumn("prefix", F.explode(F.sequence(F.lit(1), F.length(key))))
            .withColumn("prefix", F.substring(F.col(key), F.lit(1), F.col("prefix"))))


def search_instruments_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer searches for the first characters of an ISIN, however many, with
    every current instrument that starts with them."""
    searches = read_lookup_probes(spark, data_dir).where(F.length("probe_key") > 0).select("probe_id", "probe_key")
    hits = searches.join(prefixes_of_any_length(current_table(spark, data_dir)), F.col("probe_key") == F.col("prefix"))
    return hits.select("probe_id", "probe_key", "isin", *flatten_instrument(hits))


def _range_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return probes_of(spark, data_dir, "range").where(F.col("probe_key").isNotNull())


def _ranked_snapshot(spark, data_dir, bounds):
    keys = current_table(spark, data_dir).select("isin")
    ranked = ranked_with_bounds(keys, "isin", bounds, bound_id="bound_id", bound="bound",
                                inclusive="inclusive")
    return ranked_keys(ranked), bound_counts(ranked)


def range_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per range probe: the current keys in [probe_key, range_end] ascending,
    the first max_rows of them (all when max_rows is null)."""
    probes = _range_probes(spark, data_dir).withColumn(
        "_end", F.coalesce("range_end", "probe_key"))
    bounds = (probes.select((F.col("probe_id") * 2).alias("bound_id"),
                            F.col("probe_key").alias("bound"), F.lit(False).alias("inclusive"))
              .unionByName(probes.select((F.col("probe_id") * 2 + 1).alias("bound_id"),
                                         F.col("_end").alias("bound"),
                                         F.lit(True).alias("inclusive"))))
    keys, counts = _ranked_snapshot(spark, data_dir, bounds)
    lo = counts.select((F.col("bound_id") / 2).cast("bigint").alias("probe_id"),
                       F.col("before").alias("lo")).where(F.col("bound_id") % 2 == 0)
    hi = counts.select(((F.col("bound_id") - 1) / 2).cast("bigint").alias("probe_id"),
                       F.col("before").alias("hi")).where(F.col("bound_id") % 2 == 1)
    sized = (probes.select("probe_id", "max_rows").join(lo, "probe_id").join(hi, "probe_id")
             .withColumn("n", F.greatest(F.col("hi") - F.col("lo"), F.lit(0)))
             .withColumn("n", F.when(F.col("max_rows").isNotNull(),
                                     F.least("n", F.greatest(F.col("max_rows"), F.lit(0))))
                         .otherwise(F.col("n"))))
    wanted = (sized.where(F.col("n") > 0)
              .select("probe_id", F.explode(F.sequence(F.col("lo"), F.col("lo") + F.col("n") - 1))
                      .alias("rank")))
    lists = (wanted.join(keys, "rank")
             .groupBy("probe_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "key"))).alias("_l"))
             .select("probe_id", F.col("_l.key").alias("isins")))
    return (probes.select("probe_id").join(lists, "probe_id", "left")
            .select("probe_id", F.coalesce("isins", F.array().cast("array<string>")).alias("isins"))
            .select("probe_id", (F.size("isins") > 0).alias("matched"), "isins",
                    F.size("isins").cast("int").alias("n")))


def batched_range_lookup_routing(spark: SparkSession, data_dir: str,
                                 out_dir: str | None = None) -> DataFrame:
    """Gather up to max_rows current ISINs per range probe; matched probes go
    to the matched output with their lists, the others to the unmatched one."""
    out = output_dir(spark, "batched_range_lookup_routing", out_dir)
    routed = range_lists(spark, data_dir).withColumn(
        "route", F.when(F.col("matched"), F.lit("matched")).otherwise(F.lit("unmatched")))
    write_routes(routed, out)
    return read_routes(spark, out, routed.schema).drop("route")


def reverse_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per capped range probe: current ISINs at or above the probe key, in
    descending order, the first max_rows of them (rank 1 = greatest)."""
    probes = _range_probes(spark, data_dir).where(F.col("max_rows").isNotNull())
    bounds = probes.select(F.col("probe_id").alias("bound_id"),
                           F.col("probe_key").alias("bound"), F.lit(False).alias("inclusive"))
    keys, counts = _ranked_snapshot(spark, data_dir, bounds)
    total = keys.count()
    sized = (probes.select("probe_id", "max_rows")
             .join(counts.withColumnRenamed("bound_id", "probe_id"), "probe_id")
             .withColumn("total", F.lit(total).cast("bigint"))
             .withColumn("n", F.least(F.col("total") - F.col("before"),
                                      F.greatest(F.col("max_rows"), F.lit(0)))))
    wanted = (sized.where(F.col("n") > 0)
              .select("probe_id", "total",
                      F.explode(F.sequence(F.lit(1), F.col("n"))).alias("rank"))
              .withColumn("_key_rank", F.col("total") - F.col("rank")))
    hits = wanted.join(keys.withColumnRenamed("rank", "_key_rank"), "_key_rank")
    return hits.select("probe_id", F.col("rank").cast("int").alias("rank"),
                       F.col("key").alias("isin"))


def asof_instrument_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per as-of probe, the ISIN's newest version with numeric epoch at or
    before the probe's epoch (ties: the later change); tombstones count as
    versions that delete."""
    probes = (probes_of(spark, data_dir, "asof")
              .where(F.col("probe_key").isNotNull() & F.col("as_of_epoch").isNotNull()))
    versions = numeric_epoch_versions(read_instrument_changes(spark, data_dir))
    joined = asof_join(probes, versions, fact_key=F.col("probe_key"),
                       fact_time=F.col("as_of_epoch"), version_key=F.col("isin"),
                       version_start=F.col("epoch_ms"), version_order=F.col("change_id"),
                       payload=F.struct("epoch_ms", "change_id", "instrument"),
                       bucket_width=DAY_MS)
    found = F.coalesce(F.col("version.instrument").isNotNull(), F.lit(False))
    return joined.select(
        "probe_id", "probe_key", found.alias("found"),
        F.when(found, F.col("version.epoch_ms")).alias("epoch_ms"),
        F.when(found, F.col("version.change_id")).alias("change_id"),
        *flatten_instrument(joined, "version.instrument"))


# Expected-result SQL (DuckDB dialect) for the jobs above.

_CIT = """
cit AS (
    SELECT isin, instrument FROM instrument_changes WHERE isin IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isin ORDER BY change_id DESC) = 1
        AND instrument IS NOT NULL
)"""

EXACT_KEY_ANSWERS_SQL = f"""
WITH {_CIT}
SELECT p.probe_id, p.probe_key, c.isin IS NOT NULL AS found, c.instrument.name AS name,
       c.instrument.value AS value, c.instrument.country AS country
FROM lookup_probes p LEFT JOIN cit c ON p.probe_key = c.isin
WHERE p.probe_kind = 'get'
"""

PREFIX_ANSWERS_SQL = f"""
WITH {_CIT}
SELECT p.probe_id, p.probe_key, c.isin, c.instrument.instrument_id AS instrument_id,
       c.instrument.name AS name, c.instrument.value AS value,
       c.instrument.country AS country
FROM lookup_probes p JOIN cit c
  ON length(c.isin) >= 5 AND substr(c.isin, 1, 5) = p.probe_key
WHERE p.probe_kind = 'prefix' AND p.probe_key IS NOT NULL
"""

RANGE_LISTS_SQL = f"""
WITH {_CIT},
p AS (SELECT probe_id, probe_key AS lo, coalesce(range_end, probe_key) AS hi, max_rows
      FROM lookup_probes WHERE probe_kind = 'range' AND probe_key IS NOT NULL),
m AS (
    SELECT p.probe_id, c.isin, p.max_rows,
           row_number() OVER (PARTITION BY p.probe_id ORDER BY c.isin) AS rn
    FROM p JOIN cit c ON c.isin >= p.lo AND c.isin <= p.hi
),
l AS (
    SELECT probe_id, list(isin ORDER BY isin) AS isins FROM m
    WHERE max_rows IS NULL OR rn <= max_rows GROUP BY probe_id
)
SELECT p.probe_id, coalesce(len(l.isins), 0) > 0 AS matched,
       coalesce(l.isins, []::VARCHAR[]) AS isins, CAST(coalesce(len(l.isins), 0) AS INTEGER) AS n
FROM p LEFT JOIN l USING (probe_id)
"""

REVERSE_RANGE_SQL = f"""
WITH {_CIT},
p AS (SELECT probe_id, probe_key, max_rows FROM lookup_probes
      WHERE probe_kind = 'range' AND probe_key IS NOT NULL AND max_rows IS NOT NULL),
m AS (
    SELECT p.probe_id, c.isin, p.max_rows,
           row_number() OVER (PARTITION BY p.probe_id ORDER BY c.isin DESC) AS rnk
    FROM p JOIN cit c ON c.isin >= p.probe_key
)
SELECT probe_id, CAST(rnk AS INTEGER) AS rank, isin FROM m WHERE rnk <= max_rows
"""

ASOF_PROBE_ANSWERS_SQL = """
WITH p AS (SELECT * FROM lookup_probes
           WHERE probe_kind = 'asof' AND probe_key IS NOT NULL AND as_of_epoch IS NOT NULL),
v AS (SELECT isin, CAST(epoch AS BIGINT) AS epoch_ms, change_id, instrument
      FROM instrument_changes
      WHERE isin IS NOT NULL AND regexp_full_match(epoch, '[+-]?[0-9]+')),
m AS (
    SELECT p.probe_id, v.epoch_ms, v.change_id, v.instrument
    FROM p JOIN v ON v.isin = p.probe_key AND v.epoch_ms <= p.as_of_epoch
    QUALIFY row_number() OVER (PARTITION BY p.probe_id ORDER BY v.epoch_ms DESC, v.change_id DESC) = 1
)
SELECT p.probe_id, p.probe_key, coalesce(m.instrument IS NOT NULL, false) AS found,
       CASE WHEN m.instrument IS NOT NULL THEN m.epoch_ms END AS epoch_ms,
       CASE WHEN m.instrument IS NOT NULL THEN m.change_id END AS change_id,
       m.instrument.instrument_id AS instrument_id, m.instrument.name AS name,
       m.instrument.value AS value, m.instrument.country AS country
FROM p LEFT JOIN m USING (probe_id)
"""


def instrument_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live entry of the current instrument table in key order (a
    range-partitioned global sort, no single-task ordering)."""
    table = current_table(spark, data_dir, ("change_id", "instrument"))
    return table.select("isin", "change_id", *flatten_instrument(table)).orderBy("isin")


TABLE_SCAN_SQL = f"""
WITH {_CIT.replace("SELECT isin, instrument", "SELECT isin, change_id, instrument")}
SELECT isin, change_id, instrument.instrument_id AS instrument_id, instrument.name AS name,
       instrument.value AS value, instrument.country AS country
FROM cit ORDER BY isin
"""

PREFIX_SEARCHES_SQL = f"""
WITH {_CIT}
SELECT p.probe_id, p.probe_key, c.isin, c.instrument.instrument_id AS instrument_id, c.instrument.name AS name,
       c.instrument.value AS value, c.instrument.country AS country
FROM lookup_probes p JOIN cit c ON starts_with(c.isin, p.probe_key) AND p.probe_key <> ''
"""
