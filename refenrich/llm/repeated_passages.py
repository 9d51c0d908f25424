"""Removal of passages that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.llm.scratch import helper_prefix
from refenrich.llm.words import mixed, text_words, utf8

# Words on either side that a word's hash must undercut to begin a unit.
REACH = 3
_INDEX_BITS = 24
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Units(NamedTuple):
    """Units of a text: digests, first bytes and numbers of words."""

    digests: np.ndarray
    starts: np.ndarray
    words: np.ndarray


def text_units(texts: list) -> Iterator[Units]:
    """Divide each UTF-8 text into units to compare.

    A unit is a line, or a part of a long one: it also begins at any word whose
    hash is the least among its neighbours.  So a passage falls into the same
    units wherever it stands in a line, except at its ends.  Digests ignore
    white space and the case of A-Z.
    """
    for text, words in zip(texts, text_words(texts)):
        hashes, count = words.hashes, len(words.hashes)
        least = np.full(count + 2 * REACH, np.iinfo(np.uint64).max)
        least[REACH:REACH + count] = hashes
        begins = np.ones(count, bool)
        for k in range(1, REACH + 1):
            begins &= hashes < least[REACH - k:REACH - k + count]
            begins &= hashes <= least[REACH + k:REACH + k + count]
        breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n"))
        line = np.searchsorted(breaks, words.starts)
        begins[1:] |= line[1:] != line[:-1]
        begins[:1] = True
        first = np.flatnonzero(begins)
        sizes = np.diff(np.append(first, count))
        # Position-dependent sum of word hashes within a unit.
        turn = (np.arange(count) - np.repeat(first, sizes)).astype(np.uint64)
        sums = np.add.reduceat(mixed(hashes + turn), first) if count else hashes
        yield Units(mixed(sums), words.starts[first], sizes)


class Passages(NamedTuple):
    """Units that stand together: digests, first and last units."""

    digests: np.ndarray
    first: np.ndarray
    last: np.ndarray


def unit_passages(units: Units, least_words: int) -> Passages:
    """From each unit on, and up to each unit, the fewest units that have
    ``least_words`` words.  They cover any longer run of units to its ends."""
    count, ends = len(units.words), np.cumsum(units.words)
    begins, unit = ends - units.words, np.arange(count)
    last = np.searchsorted(ends, begins + least_words)
    first = np.searchsorted(begins, ends - least_words, side="right") - 1
    codes = np.unique(np.concatenate([(unit * count + last)[last < count], (first * count + unit)[first >= 0]]))
    first, last = codes // max(count, 1), codes % max(count, 1)
    digests = units.digests[first]
    for k in range(1, int((last - first).max(initial=0)) + 1):
        more = np.flatnonzero(first + k <= last)
        digests[more] = mixed(digests[more] * _FACTOR + units.digests[first[more] + k])
    return Passages(digests, first, last)


def _passages(least_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                found = [unit_passages(units, least_words).digests
                         for units in text_units(utf8(batch.column(2).slice(at, 512)))]
                counts = [len(digests) for digests in found]
                if not sum(counts):
                    continue
                row = np.repeat(np.arange(at, at + len(found)), counts)
                key = batch.column(1).to_numpy()[row] << _INDEX_BITS
                index = np.concatenate([np.arange(n) for n in counts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)),
                     batch.column(0).take(pa.array(row)), pa.array(key | index)],
                    names=["digest", "doc_id", "place"])

    return run


def _without(text: bytes, repeated: list, least_words: int) -> tuple[str, list]:
    """The text without its ``repeated`` passages, and where these stood as
    (start, end) in characters of the original."""
    units = next(text_units([text]))
    passages = unit_passages(units, least_words)
    depth = np.zeros(len(units.words) + 1, np.int64)
    np.add.at(depth, passages.first[repeated], 1)
    np.add.at(depth, passages.last[repeated] + 1, -1)
    covered = np.flatnonzero(np.cumsum(depth))
    runs = np.split(covered, np.flatnonzero(np.diff(covered) > 1) + 1)
    ends = np.append(units.starts[1:], len(text))
    cuts = [(int(units.starts[run[0]]), int(ends[run[-1]])) for run in runs]
    kept, spans, at, chars = [], [], 0, 0
    for start, end in cuts:
        chars += len(text[at:start].decode("utf-8", "replace"))
        kept.append(text[at:start])
        removed = len(text[start:end].decode("utf-8", "replace"))
        spans.append({"start": chars, "end": chars + removed})
        at, chars = end, chars + removed
    return b"".join([*kept, text[at:]]).decode("utf-8", "replace"), spans


def remove_repeated_passages(docs: DataFrame, least_words: int = 20) -> DataFrame:
    """``docs`` (with columns doc_id and text) without repeated passages.

    Every text is divided into lines and parts of lines (see ``text_units``).
    Digests of neighbouring ones that have at least ``least_words`` words
    together are grouped over all documents.  The occurrence with the smallest
    doc_id, first in its text, stays, and others go.  So common phrases stay,
    also where several meet; any passage of over 50 words loses most of itself.

    The column ``removed`` is added (or replaced): where the removed passages
    stood, as (start, end) in characters of the original text.  Null texts
    stay null; a null doc_id ranks first; rows equal in doc_id and text are
    one document and keep the same passages.
    """
    own = helper_prefix(docs)
    key = F.xxhash64(F.col("text").cast("string"))
    passages = (docs.select(F.col("doc_id").cast("long"), key, F.col("text").cast("string"))
                .mapInArrow(_passages(least_words), "digest long, doc_id long, place long"))
    firsts = (passages.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "first"))
    # Places hold the lower bits of the text's key and the passage's index.
    again = (passages.join(firsts, "digest").where(F.struct("doc_id", "place") != F.col("first"))
             .groupBy(F.col("doc_id").alias(f"{own}in"),
                      F.shiftright("place", _INDEX_BITS).alias(f"{own}key"))
             .agg(F.collect_list(F.col("place").bitwiseAND((1 << _INDEX_BITS) - 1).cast("int")).alias(f"{own}repeated")))
    short_key = F.shiftright(F.shiftleft(key, _INDEX_BITS), _INDEX_BITS)

    @F.arrow_udf("text string, removed array<struct<start: int, end: int>>")
    def cleaned(texts: pa.Array, repeated: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.cast(pa.binary()).to_pylist(), repeated.to_pylist()):
            kept, spans = _without(text, found, least_words) if found else (text, [])
            out.append({"text": kept, "removed": spans})
        return pa.array(out, pa.struct([("text", pa.string()), ("removed", pa.list_(
            pa.struct([("start", pa.int32()), ("end", pa.int32())])))]))

    # Else a filter on the result cleans every text once more, in a second Python worker.
    cleaned = cleaned.asNondeterministic()
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(f"{own}in")) & (short_key == F.col(f"{own}key"))
    return (docs.join(again, same, "left")
            .withColumn(f"{own}clean", cleaned(F.col("text").cast("string"), f"{own}repeated"))
            .withColumns({"text": F.col(f"{own}clean.text"), "removed": F.col(f"{own}clean.removed")})
            .drop(*[f"{own}{c}" for c in ("in", "key", "repeated", "clean")]))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones hold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)
