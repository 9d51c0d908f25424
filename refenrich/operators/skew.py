"""Splitting hot keys: salted repartitioning and salted lookups.

When a key carries a large share of the rows (one ISIN may carry a third of
all trades), partitioning by that key puts all of it in one task.  Keys with
more rows than a partition should hold are found from a sample (the sample only
chooses the plan; every row is still processed).  Their rows are spread over as
many sub-keys as they would fill partitions, and the lookup table's rows for
just those keys are copied once per sub-key.  Other keys keep salt 0, so they
stay partitioned by key alone.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def hot_keys(df: DataFrame, key: str, partitions: int | None = None, sample_fraction: float = 0.01,
             seed: int = 17, min_sampled: int = 50) -> dict:
    """Keys estimated to hold more rows than one of ``partitions`` equal
    partitions (the session's shuffle partitions by default), each with the
    number of partitions that its rows would fill.

    A key must also appear ``min_sampled`` times in the sample, so tiny
    inputs flag nothing.  Fewer than ``partitions`` keys can qualify, so the
    result is small by construction.
    """
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Kept for its two uses, so the input is scanned once.
    sample = (df.select(key).where(F.col(key).isNotNull())
              .sample(fraction=sample_fraction, seed=seed)
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        total = sample.count()
        if total == 0:
            return {}
        filled = F.ceil(F.count("*") * partitions / F.lit(total)).cast("int")
        counts = sample.groupBy(key).agg(F.count("*").alias("n"), filled.alias("filled"))
        return dict(counts.where((F.col("n") >= min_sampled) & (F.col("filled") > 1)).select(key, "filled").collect())
    finally:
        sample.unpersist()


def _sub_keys(key: str, hot: dict) -> Column:
    """How many sub-keys a key is split into."""
    if not hot:
        return F.lit(1)
    counts = F.create_map(*[F.lit(x) for pair in hot.items() for x in pair])
    return F.coalesce(F.try_element_at(counts, F.col(key)), F.lit(1))


def salted_repartition(df: DataFrame, key: str, hot: dict, spread: list[str] | None = None,
                       partitions: int | None = None) -> DataFrame:
    """Repartition by (key, salt): co-located by key, the ``hot`` ones split.

    The salt is taken from a hash of the ``spread`` columns, so a retried task
    repeats it.  Without ``partitions`` the session's shuffle partition count
    applies and AQE may merge small partitions.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*(spread or df.columns)), _sub_keys(key, hot)).cast("int"))
    if partitions:
        return salted.repartition(partitions, key, "_salt")
    return salted.repartition(key, "_salt")


def salted_table(table: DataFrame, key: str, hot: dict) -> DataFrame:
    """The lookup table with a ``_salt`` column: one copy for each sub-key of a
    hot key, ready to join a salted fact side on (key, _salt)."""
    return table.withColumn("_salt", F.explode(F.sequence(F.lit(0), _sub_keys(key, hot) - 1)))
