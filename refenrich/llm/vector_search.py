"""Approximate nearest neighbours over balanced posting lists."""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refenrich.llm.scratch import Scratch

# Queries that one task scores against a posting list at a time.
BLOCK_QUERIES = 1024
# Rows, copies included, that assignment to lists returns at a time.
_PART_ROWS = 16_384


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Centroids of a sample's clusters, split until no cluster is large.

    Each cluster is parted in two by k-means while it has more than its share,
    so dense regions get more centroids and posting lists stay of a size.
    """
    random = np.random.default_rng(seed)
    heap = [(-len(sample), 0, sample)]
    made = 1
    while len(heap) < lists and -heap[0][0] > 1:
        _, _, rows = heapq.heappop(heap)
        pair = rows[random.choice(len(rows), 2, replace=False)]
        for _ in range(rounds):
            side = (rows @ (pair[1] - pair[0])) > (pair[1] @ pair[1] - pair[0] @ pair[0]) / 2
            if side.all() or not side.any():
                side = np.arange(len(rows)) % 2 == 0
            pair = np.stack([rows[~side].mean(axis=0), rows[side].mean(axis=0)])
        for part in (rows[~side], rows[side]):
            heapq.heappush(heap, (-len(part), made, part))
            made += 1
    return np.stack([rows.mean(axis=0) for _, _, rows in heap]).astype(np.float32)


class CentroidGraph:
    """Centroids in memory, each linked to its nearest, searched greedily."""

    def __init__(self, centroids: np.ndarray, degree: int = 24):
        self.centroids = centroids
        self.norms = (centroids.astype(np.float64) ** 2).sum(axis=1)
        degree = min(degree, len(centroids))
        near = np.empty((len(centroids), degree), np.int64)
        for at in range(0, len(centroids), 1024):
            far = self.norms - 2 * centroids[at:at + 1024] @ centroids.T
            near[at:at + 1024] = np.argpartition(far, degree - 1, axis=1)[:, :degree]
        links = [set(row) for row in near.tolist()]
        for k, row in enumerate(near.tolist()):
            for other in row:
                links[other].add(k)
        # A ring keeps every centroid within reach.
        self.links = [np.array(sorted(s | {(k + 1) % len(near)})) for k, s in enumerate(links)]
        self.entries = np.linspace(0, len(centroids) - 1, min(len(centroids), 16)).astype(int)

    def nearest(self, vector: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``count`` nearest centroids and their squared distances."""
        own = float(vector @ vector)
        seen = np.zeros(len(self.centroids), bool)
        ahead: list = []
        best: list = []

        def look(places: np.ndarray) -> None:
            places = places[~seen[places]]
            seen[places] = True
            far = own + self.norms[places] - 2 * self.centroids[places] @ vector
            for distance, place in zip(far.tolist(), places.tolist()):
                if len(best) < count or distance < -best[0][0]:
                    heapq.heappush(ahead, (distance, place))
                    heapq.heappush(best, (-distance, place))
                    if len(best) > count:
                        heapq.heappop(best)

        look(self.entries)
        while ahead:
            distance, place = heapq.heappop(ahead)
            if len(best) == count and distance > -best[0][0]:
                break
            look(self.links[place])
        found = sorted((max(0.0, -distance), place) for distance, place in best)
        return np.array([p for _, p in found]), np.array([d for d, _ in found])

    def close(self, vector: np.ndarray, count: int, ratio: float = math.inf, least: int = 1) -> np.ndarray:
        """Of the ``count`` nearest, those up to ``ratio`` times as far as the nearest, ``least`` at least."""
        places, far = self.nearest(vector, count)
        return places[(far <= ratio ** 2 * far[0] + 1e-12) | (np.arange(len(far)) < least)]


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of vectors of one length, at least one, as a matrix."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    return np.concatenate([c.flatten().to_numpy() for c in chunks]).reshape(len(vectors), -1)


class Lifted:
    """Vectors with one more component, so that distance ranks as inner product.

    It gives all stored vectors the length ``longest``.  Queries have 0 there and
    are stretched to that length, which changes no ranking.
    """

    def __init__(self, longest: float):
        self.longest = longest

    def stored(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.longest ** 2 - (vectors.astype(np.float64) ** 2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0.0))])

    def asking(self, vectors: np.ndarray) -> np.ndarray:
        lengths = np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
        return np.column_stack([vectors * (self.longest / lengths), np.zeros(len(vectors))])


def _assign(graph: CentroidGraph, lift: Callable[[np.ndarray], np.ndarray], count: int, ratio: float,
            least: int = 1):
    """List numbers for each vector, as ``CentroidGraph.close`` chooses them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lists, made = [], [], 0
            for k, vector in enumerate(lift(_matrix(batch.column(1))) if len(batch) else []):
                chosen = graph.close(vector, count, ratio, least)
                rows.append(np.full(len(chosen), k))
                lists.append(chosen)
                made += len(chosen)
                if made >= _PART_ROWS or k + 1 == len(batch):
                    part = batch.take(pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(np.concatenate(lists).astype(np.int32))],
                        names=["key", "vector", "list"])
                    rows, lists, made = [], [], 0

    return run


def _compare_all(keys: np.ndarray, asked: np.ndarray, keep: int):
    """The best other vectors of a task for each of a few queries."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = np.full((len(asked), keep), -np.inf, np.float32)
        best = np.zeros((len(asked), keep, asked.shape[1]), np.float32)
        for batch in batches:
            if not len(batch):
                continue
            stored = _matrix(batch.column(1))
            new = asked @ stored.T
            new[keys[:, None] == batch.column(0).to_numpy()] = -np.inf
            top = np.argpartition(-new, min(keep, len(stored)) - 1, axis=1)[:, :keep]
            scores = np.hstack([scores, np.take_along_axis(new, top, axis=1)])
            best = np.concatenate([best, stored[top]], axis=1)
            top = np.argpartition(-scores, keep - 1, axis=1)[:, :keep]
            scores = np.take_along_axis(scores, top, axis=1)
            best = np.take_along_axis(best, top[:, :, None], axis=1)
        query, place = np.nonzero(scores > -np.inf)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array(scores[query, place]),
             pa.array(list(best[query, place]), pa.list_(pa.float32()))], names=["query", "score", "vector"])

    return run


def _ratio_needed(graph: CentroidGraph, lifted: Lifted, distinct: DataFrame, trial: pa.Table, k: int,
                  copies: int, copy_ratio: float, least_recall: float) -> tuple[int, float]:
    """How many times as far as the nearest list the queries of ``trial`` must
    look to find ``least_recall`` of the ``k`` neighbours that a comparison with
    all vectors finds, and a bound on the lists that this takes."""
    asked = _matrix(trial["vector"])
    by_score = Window.partitionBy("query").orderBy(F.desc("score"))
    true = (distinct.mapInArrow(_compare_all(trial["key"].to_numpy(), asked, k),
                                "query int, score float, vector array<float>")
            .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k)
            .select("query", "vector").orderBy("query").toArrow())
    places, wanted = lifted.asking(asked), lifted.stored(_matrix(true["vector"])) if len(true) else []
    far = [np.maximum(place @ place + graph.norms - 2 * graph.centroids @ place, 1e-12) for place in places]
    needed = [far[query][graph.close(vector, copies, copy_ratio)].min() / far[query].min()
              for query, vector in zip(true["query"].to_pylist(), wanted)]
    if not needed:
        return 1, 1.0
    square = np.sort(needed)[math.ceil(least_recall * len(needed)) - 1]
    return 2 * max(int((f <= square * f.min()).sum()) for f in far), float(np.sqrt(square))


def _score(keep: int):
    """The best of a posting list for each of a block of queries."""
    empty = pa.schema([("query", pa.int64()), ("key", pa.int64()), ("score", pa.float64())]).empty_table()

    def run(queries: pa.Table, postings: pa.Table) -> pa.Table:
        if not len(queries) or not len(postings):
            return empty
        asked = _matrix(queries["vector"]).astype(np.float64)
        postings = postings.sort_by("key")  # so that the first of equal scores have the smallest keys
        keys = postings["key"].to_numpy()
        stored = _matrix(postings["vector"]).astype(np.float64)
        out = []
        for at in range(0, len(asked), 256):
            scores = asked[at:at + 256] @ stored.T
            count = min(keep, scores.shape[1])
            top = np.argpartition(-scores, count - 1, axis=1)[:, :count]
            last = np.take_along_axis(scores, top, axis=1).min(axis=1, keepdims=True)
            tied = np.flatnonzero((scores >= last).sum(axis=1) > count)
            top[tied] = np.argsort(-scores[tied], axis=1, kind="stable")[:, :count]
            out.append((np.repeat(queries["key"].to_numpy()[at:at + 256], count), keys[top].ravel(),
                        np.take_along_axis(scores, top, axis=1).ravel()))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*out)], names=["query", "key", "score"])

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, list_rows: int = 400,
                    most_lists: int = 65_536, sample_rows: int = 50_000, copies: int = 4,
                    copy_ratio: float = 1.1, least_probes: int = 24, least_recall: float = 0.95,
                    trial_queries: int = 256) -> DataFrame:
    """For each row that ``is_query`` picks, the ``k`` other rows with the largest
    inner product, from an approximate search.

    ``vectors`` has vec_id and embedding.  Vectors go to the posting list of their
    nearest centroid and, near a border, to those of up to ``copies`` centroids
    not more than ``copy_ratio`` times as far.  Centroids come from a sample of
    at most ``sample_rows`` rows, one for ``list_rows`` rows and ``most_lists``
    at most; every executor searches them through a graph.  A query reads the
    lists of its ``least_probes`` nearest centroids, and of those not too many
    times as far as the nearest.  That ratio is what ``trial_queries`` of the
    queries need to find ``least_recall`` of the neighbours that comparing them
    with all vectors gives, so easy queries read fewer lists.  Distances are those
    of ``Lifted`` vectors, so long vectors are found however far they lie.

    Equal vectors are indexed and searched once and stand in for their ``k`` + 1
    smallest ids, so a vector that very many rows share fills no list.  Returns
    query_id, rank from 1, vec_id and score, ties by vec_id.  Vectors that are
    null, zero, of another length than most or hold null or non-finite parts take no part,
    nor do rows without vec_id.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "vector-search")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>").alias("vector"),
                           is_query.alias("asks"))
            .where(F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # -0.0 and 0.0 are the same number and must be the same text of bytes.
    rows = rows.where(F.size("vector") == length["n"]).withColumn(
        "vector", F.transform("vector", lambda x: x + F.lit(0.0).cast("float")))
    same = Window.partitionBy("vector").orderBy("vec_id")
    members = scratch.keep(rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
                           .withColumn("key", F.min("vec_id").over(Window.partitionBy("vector")))
                           .select("key", "vec_id", "vector", "place"))
    distinct = members.where("place = 1").select("key", "vector")
    asking = scratch.keep(rows.where("asks").select("vec_id", "vector").join(
        distinct, "vector").select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")))

    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    total, longest = distinct.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    lifted = Lifted(longest)
    sample = distinct.orderBy(F.xxhash64("key")).limit(sample_rows).select("vector").toArrow()
    lists = max(1, min(most_lists, total // list_rows))
    graph = CentroidGraph(balanced_centroids(lifted.stored(_matrix(sample["vector"])), lists))
    probes, ratio = min(least_probes, lists), 1.0
    if probes < lists:
        trial = (distinct.join(asking.select(F.col("query").alias("key")).distinct(), "key", "left_semi")
                 .orderBy(F.xxhash64("key", F.lit(1))).limit(trial_queries).toArrow())
        if len(trial):
            bound, ratio = _ratio_needed(graph, lifted, distinct, trial, k, copies, copy_ratio, least_recall)
            probes = min(lists, max(probes, bound))
    schema = "key long, vector array<float>, list int"
    postings = distinct.mapInArrow(_assign(graph, lifted.stored, copies, copy_ratio), schema)
    queries = scratch.keep(distinct.join(asking.select(F.col("query").alias("key")).distinct(), "key", "left_semi")
                           .mapInArrow(_assign(graph, lifted.asking, probes, ratio, least_probes), schema))
    # A list that many queries read is copied, one copy for each block of them.
    blocks = queries.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("blocks"))
    asked = queries.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    stored = postings.join(blocks, "list").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    scored = (asked.select("list", "block", "key", "vector").groupBy("list", "block")
              .cogroup(stored.select("list", "block", "key", "vector").groupBy("list", "block"))
              .applyInArrow(_score(k + 1), "query long, key long, score double"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "key")
    found = scratch.keep(scored.groupBy("query", "key").agg(F.max("score").alias("score"))
                         .withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= k + 1)
                         .drop("place"))
    answers = (asking.join(found, "query").join(members.select("key", "vec_id"), "key")
               .where("vec_id != query_id"))
    by_rank = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (answers.withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
