"""Shared pieces of the batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.operators.tables import current_instruments
from refenrich.session import run_dir
from refenrich.sources.tables import Source, read_instrument_changes


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """The given output folder, or a fresh one under the shared folder."""
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)


def current_table(spark: SparkSession, source: Source,
                  columns: tuple[str, ...] = ("instrument",)) -> DataFrame:
    """Current instrument table of the changelog in ``source``: isin plus
    ``columns`` (the instrument struct by default, which is all lookups use)."""
    return current_instruments(read_instrument_changes(spark, source), columns)


def check_accounted(expected: int, parts: dict[str, int], what: str) -> None:
    """Fail when the outputs do not account for every input record."""
    total = sum(parts.values())
    if total != expected:
        raise RuntimeError(f"{what}: {expected} input records but outputs hold "
                           f"{total} ({parts})")


def count_by(df: DataFrame, col: str) -> dict[str, int]:
    """Row count per value of a low-cardinality column (e.g. a route)."""
    return {r[col]: r["n"] for r in df.groupBy(col).agg(F.count("*").alias("n")).collect()}
