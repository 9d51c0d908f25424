"""Compression of vectors into short codes: one codebook entry for each part of a vector.

Everything is computed in whole numbers, so a code never depends on the
machine, the number of tasks or the order of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.llm.scratch import Scratch

# Larger components count as this, so that sums of squares fit in 64 bits.
LARGEST = 1 << 26


class EntrySearch:
    """Finds the nearest of at most 64 codebook entries, by slices of sorted coordinates.

    For each dimension the entries are sorted, and every prefix of that order
    has a mask with one bit for each of its entries.  The entries within a
    radius of a point in one dimension are a slice, whose mask is the
    difference of two prefixes; the masks of all dimensions are intersected.
    What is left holds every entry within the radius, so its nearest entry is
    the nearest of all once it lies within the radius itself.
    """

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self._sorted = np.take_along_axis(entries, order, 0).T.copy()
        bits = np.bitwise_or.accumulate(np.uint64(1) << order.astype(np.uint64), axis=0)
        self._prefixes = np.vstack([np.zeros((1, entries.shape[1]), np.uint64), bits]).T.copy()
        gaps = ((entries[:, None] - entries) ** 2).sum(2)
        apart = gaps[gaps > 0]
        self._radius = int(np.sqrt(np.median(apart)) / 2) + 1 if len(apart) else 1

    def _candidates(self, points: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries within the radius in every dimension."""
        masks = np.full(len(points), ~np.uint64(0))
        for column, values, prefixes in zip(points.T, self._sorted, self._prefixes):
            before = np.searchsorted(values, column - radius, "left")
            upto = np.searchsorted(values, column + radius, "right")
            masks &= prefixes[upto] ^ prefixes[before]
        return masks

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index and squared distance of each point's nearest entry, ties to the lower index."""
        found = np.zeros(len(points), np.int64)
        squares = np.zeros(len(points), np.int64)
        open_rows = np.arange(len(points))
        radius = np.full(len(points), self._radius)
        numbers = np.arange(len(self._entries), dtype=np.uint64)
        while len(open_rows):
            part = points[open_rows]
            masks = self._candidates(part, radius)
            rows, entries = np.nonzero((masks[:, None] >> numbers) & np.uint64(1))
            distances = np.full((len(part), len(numbers)), np.iinfo(np.int64).max)
            distances[rows, entries] = ((part[rows] - self._entries[entries]) ** 2).sum(1)
            found[open_rows] = distances.argmin(1)
            squares[open_rows] = best = distances.min(1)
            wider = best > radius ** 2
            # The best candidate bounds the radius; without one, try twice as far.
            radius = np.where(masks == 0, 2 * radius, np.sqrt(best).astype(np.int64) + 1)[wider]
            open_rows = open_rows[wider]
        return found, squares


def _padded(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A column of lists as a matrix, short lists filled with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False)
    width = width or int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _whole(scale: int):
    """Rows whose vector is whole and finite, with components in units of 1/scale."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            vectors = batch.column(2)
            matrix = _padded(vectors)  # a null component reads as NaN
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            finite = np.isfinite(matrix).all(1)
            units = np.clip(np.floor(matrix[finite] * scale), -LARGEST, LARGEST).astype(np.int32)
            sizes = sizes[finite]
            lists = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                pa.array(units[np.arange(units.shape[1]) < sizes[:, None]]))
            kept = batch.filter(pa.array(finite))
            yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), lists],
                                             names=["vec_id", "label", "units"])
    return run


def _nearest_entries(codebooks: np.ndarray, column: pa.Array) -> Iterator[tuple]:
    """For each part of the vectors: its points, nearest entries and squared distances."""
    parts, _, width = codebooks.shape
    matrix = _padded(column, parts * width).astype(np.int64)
    for k, entries in enumerate(codebooks):
        points = matrix[:, k * width:(k + 1) * width]
        yield points, *EntrySearch(entries).nearest(points)


def _sums(codebooks: np.ndarray):
    """Per task: counts and component sums of the points nearest to each entry."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, width = codebooks.shape
        totals = np.zeros((parts, size, width + 1), np.int64)
        for batch in batches:
            for k, (points, entries, _) in enumerate(_nearest_entries(codebooks, batch.column(0))):
                totals[k, :, width] += np.bincount(entries, minlength=size)
                for j in range(width):  # exact: a batch's sums stay far below 2**53
                    totals[k, :, j] += np.bincount(entries, points[:, j], size).astype(np.int64)
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals.ravel()[place])],
                                         names=["place", "total"])
    return run


def _codes(codebooks: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_nearest_entries(codebooks, batch.column(2)))
            codes = np.stack([entries for _, entries, _ in found], 1).astype(np.uint8)
            error = sum(squares for *_, squares in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                 pa.array(error, pa.int64())], names=["vec_id", "label", "code", "error"])
    return run


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6,
                     scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (columns vec_id, embedding, label) and the codebooks behind them.

    Components are rounded down to multiples of 1/scale, and vectors are cut
    into ``parts`` equal parts, each with a codebook of ``entries`` (64 at
    most) points.  A codebook starts as that part of the vectors with the
    smallest vec_id.  Each round moves every entry to the mean, rounded down,
    of the parts nearest to it; an entry that has none stays.

    Returns vec_id, label, code (two hex digits for each part's entry) and
    error (squared distances to the entries, summed over the parts, in units of
    1/scale squared), and the codebooks by part, entry and component.

    Vectors that are null or hold null or non-finite components are left out.
    Vectors shorter than the longest, or not divisible into parts, are filled
    with zeros; components beyond 2**26 units count as that.  Rows that repeat
    a vec_id get a code each, and rows without one get codes but start no
    codebook unless vectors are too few.  Other columns are ignored.  A task sends only sums for
    the entries to the others, and the driver holds only the codebooks.
    """
    if not 0 < entries <= 64:
        raise ValueError("A codebook holds 1 to 64 entries")
    scratch = Scratch(vectors.sparkSession, "codes")
    units = scratch.keep(
        vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                       F.col("embedding").cast("array<double>"))
        .mapInArrow(_whole(scale), "vec_id long, label long, units array<int>"))
    longest = units.agg(F.max(F.size("units"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    first = units.orderBy(F.col("vec_id").asc_nulls_last(), "units").limit(entries).select("units").toArrow()
    start = _padded(first.column(0).combine_chunks(), parts * width).astype(np.int64)
    codebooks = start.reshape(-1, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if len(start) else 0):
        totals = np.zeros((parts, len(start), width + 1), np.int64)
        for place, total in (units.select("units").mapInArrow(_sums(codebooks), "place long, total long")
                             .groupBy("place").agg(F.sum("total")).collect()):
            totals.flat[place] = total
        counts = totals[:, :, width:]
        codebooks = np.where(counts > 0, totals[:, :, :width] // np.maximum(counts, 1), codebooks)
    coded = scratch.keep(units.mapInArrow(_codes(codebooks), "vec_id long, label long, code string, error long"))
    scratch.drop(units)
    return coded, codebooks


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error of each label's vectors and a
    digest of the codebooks, which tells readers whether codes are comparable."""
    coded, codebooks = compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
