"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.llm.components import connected_components
from refenrich.llm.scratch import Scratch
from refenrich.llm.words import mixed, text_words, utf8, window_hashes

# Shingles handled at once: large enough for numpy, small enough for the cache.
_BLOCK = 65_536
# Numbers that hold the packed signature of a candidate.
PACKED = 48


def shingle_sets(texts: list, shingle_words: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles (A-Z in lower case)."""
    for words in text_words(texts):
        shingles = np.sort(window_hashes(words.hashes, shingle_words))
        yield shingles[np.append(True, shingles[1:] != shingles[:-1])] if len(shingles) else shingles


def circulant_signatures(sets: list, coordinates: int) -> np.ndarray:
    """MinHash signatures of non-empty sets, one column a set.

    Two permutations serve all coordinates.  The first gives every shingle a
    place among 2**32; coordinate k is the least value that the second,
    shifted circularly by k, has at the set's places.
    """
    places = (mixed(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    out = np.empty((coordinates, len(sets)), np.uint32)
    value, moved = np.empty_like(places), np.empty_like(places)
    for k in range(coordinates):
        np.add(places, np.uint32(k), out=value)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(value, np.uint32(shift), out=moved)
            np.bitwise_xor(value, moved, out=value)
            np.multiply(value, np.uint32(factor), out=value)
        np.right_shift(value, np.uint32(16), out=moved)
        np.bitwise_xor(value, moved, out=value)
        out[k] = np.minimum.reduceat(value, starts)
    return out


def band_keys(signatures: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit key for each band of each signature, one row a set."""
    keys = np.empty((signatures.shape[1], bands), np.uint64)
    for band in range(bands):
        key = np.full(signatures.shape[1], band + 1, np.uint64)
        for row in range(rows):
            key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + signatures[band * rows + row])
        keys[:, band] = key
    return keys.view(np.int64)


def packed_signatures(sets: list) -> np.ndarray:
    """The last bit of ``64 * PACKED`` coordinates, 64 to a number, one row a set."""
    bits = (circulant_signatures(sets, 64 * PACKED) & np.uint32(1)).astype(np.uint8)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1)).view(np.int64)


def _may_be_alike(one: Column, other: Column, percent: int) -> Column:
    """Whether so many bits agree that the sets may be similar enough.

    Coordinates agree as often as sets are similar, other bits half the time;
    similar sets fail this once in 100,000 times.
    """
    bits, chance = 64 * PACKED, (1 + percent / 100) / 2
    least = bits * chance - 4.3 * math.sqrt(bits * chance * (1 - chance))
    differing = sum((F.bit_count(one[k].bitwiseXOR(other[k])) for k in range(PACKED)), F.lit(0))
    return differing <= bits - int(least)


def _sketches(shingle_words: int, bands: int, rows: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()),
                        ("digest", pa.binary()), ("bands", pa.list_(pa.int64()))])

    def block(ids: list, sets: list) -> pa.RecordBatch:
        full = [s for s in sets if len(s)]
        keys = iter(band_keys(circulant_signatures(full, bands * rows), bands, rows)
                    if full else ())
        return pa.RecordBatch.from_arrays([
            pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
            pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                      for s in sets], pa.binary()),
            pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ], schema=schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sets, held = [], [], 0
            found = (s for at in range(0, batch.num_rows, 512)
                     for s in shingle_sets(utf8(batch.column(1).slice(at, 512)), shingle_words))
            for doc_id, shingles in zip(batch.column(0).to_pylist(), found):
                ids.append(doc_id)
                sets.append(shingles)
                held += len(sets[-1])
                if held >= _BLOCK:
                    yield block(ids, sets)
                    ids, sets, held = [], [], 0
            if ids:
                yield block(ids, sets)

    return run


def _sets(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                sets = list(shingle_sets(utf8(batch.column(1).slice(at, 128)), shingle_words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, 128),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["node", "shingles"])

    return run


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 32):
            nodes, lists, buckets = (column.slice(at, 32) for column in batch.columns)
            ends = np.cumsum(lists.value_lengths().to_numpy())[:-1]
            sets = np.split(lists.flatten().to_numpy().view(np.uint64), ends)
            yield pa.RecordBatch.from_arrays(
                [nodes, pa.array(list(packed_signatures(sets)), pa.list_(pa.int64())), buckets],
                names=["node", "sketch", "buckets"])


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the sizes of the intersection and union of their full sets."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right")).cast("long")
    return (pairs.join(right, "b").join(left, "a")
            .select("a", "b", common.alias("common"), (F.size("left") + F.size("right")).alias("sizes"))
            .select("a", "b", "common", (F.col("sizes") - F.col("common")).alias("all")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    bands: int = 30, rows: int = 5) -> DataFrame:
    """Group documents (columns doc_id, text) whose shingle sets are alike.

    Documents are linked when the Jaccard similarity of their distinct word
    shingles is at least ``percent``/100, confirmed on the full sets.  Returns,
    for each input row, doc_id, n_shingles and component_id, the smallest
    doc_id that links lead to.  At the default banding a pair of similarity
    0.8 goes unseen with a chance of 2 in 100,000, a closer one still less.

    Texts with equal sets are compared once.  Each text is first compared with
    one leader, the smallest doc_id that shares a band with it; most copies are
    linked there, whatever the size of their group.  Only texts of one band
    that are still in different components are then paired, and compared on
    full sets if neither their distances from a common leader nor their packed
    signatures rule a link out.  So no link between components is lost.

    Null or empty texts have no shingles and are linked with nothing.  Each
    row that repeats a doc_id is grouped by its own text.  A row without doc_id
    gets a null component_id and links nothing.  Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = scratch.keep(texts.mapInArrow(
        _sketches(shingle_words, bands, rows),
        "doc_id long, n_shingles long, digest binary, bands array<long>"))
    classes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("digest")
               .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    buckets = classes.select("node", F.explode("bands").alias("bucket"))
    shared = (buckets.groupBy("bucket").agg(F.min("node").alias("lead"), F.max("node").alias("last"))
              .where("lead < last").select("bucket", "lead"))
    members = scratch.keep(buckets.join(shared, "bucket"))
    sets = scratch.keep(texts.withColumnRenamed("doc_id", "node")
                        .join(members.select("node").distinct(), "node", "left_semi").select("node", "text")
                        .mapInArrow(_sets(shingle_words), "node long, shingles array<long>"))

    linked = 100 * F.col("common") >= percent * F.col("all")
    led = scratch.keep(_compared(members.groupBy("node").agg(F.min("lead").alias("a")).where("a < node")
                                 .withColumnRenamed("node", "b"), sets))
    links = led.where(linked).select("a", "b")
    roots = connected_components(links, scratch)

    placed = members.join(roots, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("part"))
    undecided = (placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high"))
                 .where("low < high").select("bucket"))
    distance = led.select(F.col("b").alias("node"), F.col("a").alias("leader"),
                          (1 - F.col("common") / F.col("all")).alias("far"))
    open_texts = scratch.keep(placed.join(undecided, "bucket"))
    open_nodes = open_texts.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))  # one a band at most
    packed = (sets.join(open_nodes, "node").select("node", "shingles", "buckets")
              .mapInArrow(_packed, "node long, sketch array<long>, buckets array<long>"))
    split = scratch.keep(open_texts.join(distance, "node", "left").join(packed, "node")
                         .select("bucket", "buckets", "node", "part", "sketch", F.coalesce("leader", "node").alias("leader"),
                                 F.coalesce("far", F.lit(0.0)).alias("far")))
    one, other = split.alias("one"), split.alias("other")
    # Jaccard distance is a metric: similar texts are about as far from a third.
    near = ((F.col("one.leader") != F.col("other.leader"))
            | (F.abs(F.col("one.far") - F.col("other.far")) <= 1.000001 - percent / 100))
    # Texts that share several bands meet in the first of them only.
    first = F.array_min(F.array_intersect("one.buckets", "other.buckets")) == F.col("one.bucket")
    pairs = one.join(other, (F.col("one.bucket") == F.col("other.bucket"))
                     & (F.col("one.node") < F.col("other.node")) & (F.col("one.part") != F.col("other.part")) & near
                     & _may_be_alike(F.col("one.sketch"), F.col("other.sketch"), percent) & first)
    more = scratch.keep(_compared(pairs.select(F.col("one.node").alias("a"), F.col("other.node").alias("b")),
                                  sets).where(linked))
    if not more.isEmpty():
        roots = connected_components(links.union(more.select("a", "b")), scratch)

    return (sketches.join(classes.select("digest", "node"), "digest", "left")
            .join(roots, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "node", "doc_id"))
                    .alias("component_id")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by shingles of four words; the
    document that names its group is the one to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=4).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
