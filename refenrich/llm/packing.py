"""Packing of tokenised documents into fixed windows, in order, by dynamic programming."""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.llm.words import text_words, utf8

END_OF_DOCUMENT = 1
# Slots of a task's table of words, and the ids it may hold in all.
REMEMBERED_WORDS = 1 << 20
POOLED_IDS = 1 << 23
# Tokens cut into windows at a time; bounds a task's memory.
BLOCK_TOKENS = 1 << 20
_SEPARATOR = "\x01"

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class WordTokenizer:
    """Encodes texts word by word, each distinct word once while it is remembered.

    For byte-level tokenizers that ignore case, drop white space and never
    join letters or digits with what is neither, so that a text's ids are its
    words' ids in a row, punctuation apart.  Words are remembered by hash in a
    table of fixed size, where a new word takes the place of an older one.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._encoder = Tokenizer.from_file(path)
        self._model = self._encoder.model
        self._separator = self._encode(_SEPARATOR)
        self.sentence_ends = [self._encode(mark)[-1] for mark in ".!?"]
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(REMEMBERED_WORDS, np.uint64)
        self._places = np.zeros(REMEMBERED_WORDS, np.int32)
        self._sizes = np.zeros(REMEMBERED_WORDS, np.int32)
        self._pool, self._used = np.zeros(1 << 20, "<u4"), 0

    def _encode(self, text: str) -> np.ndarray:
        ids = self._encoder.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return np.array(ids, "<u4")

    def _encode_words(self, words: list) -> list:
        """Ids of each word.  ASCII letters need no preparation for the model."""
        ids = [[token.id for token in self._model.tokenize(word.lower())]
               if word.isascii() and word.isalpha() else None for word in words]
        others = [k for k, found in enumerate(ids) if found is None]
        for k, found in zip(others, self._encode_others([words[k] for k in others])):
            ids[k] = found
        return ids

    def _encode_others(self, words: list) -> list:
        """Ids of each word, from one call with a separator between the words."""
        ids = self._encode(f" {_SEPARATOR} ".join(words))
        parts = np.split(ids, np.flatnonzero(ids == self._separator[-1]))
        if len(self._separator) == 1 and len(parts) == len(words):
            return [part[k > 0:] for k, part in enumerate(parts)]
        return [self._encode(word) for word in words]  # a word holds the separator

    def _learn(self, hashes: np.ndarray, words: list) -> tuple[np.ndarray, np.ndarray]:
        """Remember new words; where their ids lie in the pool, and how many."""
        ids = self._encode_words(words)
        sizes = np.array([len(x) for x in ids])
        places = self._used + np.cumsum(sizes) - sizes
        end = self._used + int(sizes.sum())
        if end > len(self._pool):
            self._pool = np.concatenate([self._pool, np.zeros(end, "<u4")])
        self._pool[self._used:end] = np.concatenate(ids)
        self._used = end
        slots = (hashes % np.uint64(REMEMBERED_WORDS)).astype(np.int64)
        slots, last = np.unique(slots[::-1], return_index=True)
        last = len(hashes) - 1 - last
        self._keys[slots], self._places[slots], self._sizes[slots] = hashes[last], places[last], sizes[last]
        return places, sizes

    def encode(self, texts: list) -> list:
        """Ids of each UTF-8 text, as little-endian unsigned 32-bit numbers."""
        if self._used > POOLED_IDS:
            self._forget()
        # Special tokens are case-sensitive, and so are texts that may hold one.
        special = any(b"<|" in t for t in texts)
        words = list(text_words(texts, fold=not special, cut=not special))
        hashes = np.concatenate([w.hashes for w in words])
        slots = (hashes % np.uint64(REMEMBERED_WORDS)).astype(np.int64)
        places, sizes = self._places[slots].astype(np.int64), self._sizes[slots].astype(np.int64)
        missing = np.flatnonzero(self._keys[slots] != hashes)
        bounds = np.cumsum([0] + [len(w.hashes) for w in words])
        if len(missing):
            fresh, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = missing[first]
            owners = np.searchsorted(bounds, new, "right") - 1
            new_places, new_sizes = self._learn(fresh, [
                texts[k][words[k].starts[i]:words[k].ends[i]].decode("utf-8", "replace")
                for k, i in zip(owners.tolist(), (new - bounds[owners]).tolist())])
            places[missing], sizes[missing] = new_places[inverse], new_sizes[inverse]
        upto = np.cumsum(np.append(0, sizes))
        ids = self._pool[np.repeat(places - upto[:-1], sizes) + np.arange(upto[-1])]
        return [ids[upto[a]:upto[b]] for a, b in zip(bounds[:-1], bounds[1:])]


def window_cuts(places: list, costs: list, window: int) -> list:
    """Best cuts of a token stream into windows of at most ``window`` tokens.

    ``places`` are the rising positions where a cut is allowed, from the
    stream's start to its end, no two further apart than a window; ``costs``
    are the penalties of cutting there.  Minimises the sum of padding
    (``window`` less the tokens of each window) and penalties.  The least cost
    of a last cut at p is a sliding minimum over the cuts within a window
    before p, which a monotone queue keeps in constant time a step.
    """
    came_from = [0] * len(places)
    queue = deque([(places[0], 0)])  # (least cost so far plus position, cut), rising
    positions = deque([places[0]])
    for k in range(1, len(places)):
        place = places[k]
        while positions[0] < place - window:
            positions.popleft()
            queue.popleft()
        base, came_from[k] = queue[0]
        value = base + window - place + costs[k] + place
        while queue and queue[-1][0] >= value:
            queue.pop()
            positions.pop()
        queue.append((value, k))
        positions.append(place)
    cuts, k = [], len(places) - 1
    while k:
        cuts.append(places[k])
        k = came_from[k]
    return cuts[::-1]


def allowed_cuts(document_ends: np.ndarray, sentence_ends: np.ndarray,
                 penalties: tuple[int, int]) -> tuple[list, list]:
    """Positions and penalties of cuts: none at document ends, the first penalty
    at sentence ends, the second at every 64th token, inside a sentence."""
    places = np.unique(np.concatenate([[0], document_ends, sentence_ends,
                                       np.arange(0, document_ends[-1], 64)]))
    costs = np.where(np.isin(places, sentence_ends), penalties[0], penalties[1])
    costs[np.isin(places, document_ends)] = 0
    return places.tolist(), costs.tolist()


def _packed(path: str, window: int, penalties: tuple[int, int]):
    schema = pa.schema([(c.split()[0], pa.int64()) for c in PIECES.split(", ")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordTokenizer(path)  # freed with the task: Python workers live on
        sequence = TaskContext.get().partitionId() << 33
        held: list = []  # (doc_id, ids, tokens of the document already packed)
        size = 0

        def packed(last: bool) -> pa.RecordBatch:
            """Cut what is held into windows; keep the last unless all is read."""
            nonlocal held, sequence, size
            ids = np.concatenate([part[done:] for _, part, done in held])
            ends = np.cumsum([len(part) - done for _, part, done in held])
            marks = np.flatnonzero(np.isin(ids, encoder.sentence_ends)) + 1
            cuts = window_cuts(*allowed_cuts(ends, marks, penalties), window)
            if not last:
                cuts.pop()
            rows, at, k, rest = [], 0, 0, held
            for cut in cuts:
                offset = 0
                while at < cut:
                    doc_id, part, done = rest[k]
                    length = min(cut - at, len(part) - done)
                    rows.append((doc_id, done, length, zlib.crc32(part[done:done + length].tobytes()),
                                 len(part), sequence, offset))
                    offset, at = offset + length, at + length
                    if done + length == len(part):
                        k += 1
                    else:
                        rest[k] = (doc_id, part, done + length)
                sequence += 1
            held, size = rest[k:], size - at
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(schema))], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                names, texts = (column.slice(at, 512) for column in batch.columns)
                for doc_id, ids in zip(names.to_pylist(), encoder.encode(utf8(texts))):
                    held.append((doc_id, np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4"), 0))
                    size += len(held[-1][1])
                if size >= BLOCK_TOKENS:
                    yield packed(last=False)
        if held:
            yield packed(last=True)

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048,
                   penalties: tuple[int, int] = (4, 24)) -> DataFrame:
    """Pack documents (columns doc_id, text) into sequences of at most ``window`` tokens.

    Each document is its text's ids and an end id.  Documents stay in the order
    of the table within a partition.  Windows end at document ends or, for a
    penalty in tokens, at sentence ends or inside a sentence (``penalties``),
    chosen to minimise padding plus penalties.  ``window`` is 64 at least.

    Returns one row per piece of a document: where it starts in the document,
    its length and the CRC-32 of its ids, and its sequence and offset there.
    Nothing is shuffled; each partition ends with one sequence that may be
    short.  Null and empty texts hold the end id alone; rows that repeat a
    doc_id, or have none, are packed as they come.  Other columns are ignored.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_packed(tokenizer_path, window, penalties), PIECES))


def packed_documents(spark: SparkSession, data_dir: str,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens.  ``tokenizer_dir``
    holds word_bpe_49k.json; by default the folder that TOKENIZER_DIR names."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                          os.path.join(folder, "word_bpe_49k.json"))
