"""Texts rearranged so that a model learns to fill in a missing middle."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.llm.words import utf8

BLOCK_BYTES = 1 << 12
# Text returned to Spark at a time.
BATCH_BYTES = 1 << 24
MARKERS = ("<P>", "<S>", "<M>")
RESULT = "doc_id long, text string, form string, n_lines long, prefix_chars long, middle_chars long"


class LineTree:
    """Lines and code points of a UTF-8 text, counted over fixed blocks of bytes.

    The counts lie in a Fenwick tree: node i holds the sum of as many blocks up
    to the i-th as the lowest set bit of i says.  The block where a line ends
    is found by binary descent, the exact place within that block alone.
    """

    def __init__(self, text: bytes):
        self._data = np.frombuffer(text, np.uint8)
        self._blocks = -(-len(text) // BLOCK_BYTES)
        starts = np.arange(0, len(text), BLOCK_BYTES)
        # A code point has one byte that doesn't continue another.
        counts = np.stack([np.add.reduceat(x, starts, dtype=np.int64) for x in
                           (self._data == 0x0A, (self._data & 0xC0) != 0x80)]) if text else np.zeros((2, 0), int)
        upto = np.concatenate([np.zeros((2, 1), np.int64), counts.cumsum(1)], 1)
        nodes = np.arange(self._blocks + 1)
        self._ends, self._chars = (upto - upto[:, nodes - (nodes & -nodes)]).tolist()
        self.chars = int(upto[1, -1])
        self._breaks = int(upto[0, -1])
        self.lines = self._breaks + (text[-1:] not in (b"", b"\n"))

    def end_of(self, line: int) -> tuple[int, int]:
        """Bytes and code points up to the end of the ``line``-th line; 0 is the text's start."""
        if line == 0:
            return 0, 0
        if line > self._breaks:
            return len(self._data), self.chars
        block, chars = 0, 0
        step = 1 << self._blocks.bit_length()
        while step := step >> 1:
            if block + step <= self._blocks and self._ends[block + step] < line:
                block += step
                line -= self._ends[block]
                chars += self._chars[block]
        part = self._data[block * BLOCK_BYTES:(block + 1) * BLOCK_BYTES]
        end = int(np.flatnonzero(part == 0x0A)[line - 1]) + 1
        return block * BLOCK_BYTES + end, chars + int(np.count_nonzero((part[:end] & 0xC0) != 0x80))


def _rearranged(seed: int, share: int, suffix_first: int, markers: tuple[bytes, ...]):
    before, after, middle = markers
    names = [c.split()[0] for c in RESULT.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]

    def rearrange(doc_id: int | None, text: bytes) -> tuple:
        tree = LineTree(text)
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        draws = [int.from_bytes(digest[k:k + 4], "big") for k in range(0, 16, 4)]
        if not text or draws[2] % 100 >= share or any(m in text for m in markers):
            return doc_id, text, "plain", tree.lines, None, None
        (a, a_chars), (b, b_chars) = (tree.end_of(k) for k in sorted(d % (tree.lines + 1) for d in draws[:2]))
        if draws[3] % 100 < suffix_first:
            form, parts = "spm", (after, text[b:], before, text[:a], middle, text[a:b])
        else:
            form, parts = "psm", (before, text[:a], after, text[b:], middle, text[a:b])
        return doc_id, b"".join(parts), form, tree.lines, a_chars, b_chars - a_chars

    def batch_of(rows: list) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*rows)]
        texts = pa.array(columns[1], pa.binary()).cast(pa.string())
        return pa.RecordBatch.from_arrays(
            [texts if k == 1 else pa.array(c, t) for k, (c, t) in enumerate(zip(columns, types))], names=names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for at in range(0, batch.num_rows, 256):
                ids, texts = (column.slice(at, 256) for column in batch.columns)
                for doc_id, text in zip(ids.to_pylist(), utf8(texts)):
                    rows.append(rearrange(doc_id, text))
                    size += len(text)
                    if size >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return run


def fill_in_middle(docs: DataFrame, seed: int, share: int = 100, suffix_first: int = 50,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Rearrange the texts of ``docs`` (columns doc_id, text) around a middle to fill in.

    A text is cut at the ends of two of its lines, which ``seed`` and doc_id
    choose, into prefix, middle and suffix; any of them may be empty.
    ``markers`` announce prefix, suffix and middle.  Of all texts, ``share``
    percent are rearranged, of which ``suffix_first`` percent put the suffix
    before the prefix (form spm), the others the prefix first (psm).  Texts that
    are empty or hold a marker stay as they are (plain).

    Returns doc_id, the new text, its form, the number of lines, and the code
    points in prefix and middle (null for plain texts).  A null text counts as
    empty.  Rows that repeat a doc_id are cut by the same draws, and so are all
    rows without one.  Other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_rearranged(seed, share, suffix_first, tuple(m.encode() for m in markers)), RESULT))


def original_text(text: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` rearranged, from its result and form."""
    parts = F.split(text, "|".join(re.escape(m) for m in markers), 4)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(text))


def documents_to_fill_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents rearranged, with digests of the new texts and of the
    originals that are read back from them."""
    made = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"), seed=7)
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"))
