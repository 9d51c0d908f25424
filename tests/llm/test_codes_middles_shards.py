"""Vector codes, fill-in-the-middle texts and shards against brute force and
exact round trips, on small made-up rows."""

import hashlib
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from refenrich.llm import fill_in_middle, sharding, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code int, error string"


def plain_codes(rows, parts, entries, rounds):
    """The codes, errors and codebooks of {vec_id: vector}, one vector at a time."""
    width = -(-max(len(v) for v in rows.values()) // parts)
    units = {k: [math.floor(4096 * x) for x in v] + [0] * (parts * width - len(v)) for k, v in sorted(rows.items())}
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, v in units.items()}
    books = [[v[p] for v in list(cut.values())[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, book)]
    found = {k: [nearest(part, book) for part, book in zip(v, books)] for k, v in cut.items()}
    return {k: ("".join(f"{e:02x}" for _, e in v), sum(d for d, _ in v)) for k, v in found.items()}, books


def test_vector_codes_equal_brute_force(spark):
    numbers = np.random.default_rng(3)
    rows = {k: v.tolist() for k, v in enumerate(numbers.normal(size=(200, 16)).astype("float32"))}
    rows |= {300 + k: rows[5] for k in range(60)}  # ties and a vector that many rows share
    rows |= {400: [0.0] * 16, 401: [1000.0] * 16, 402: [0.5] * 3}
    odd = [(500, None), (501, [float("nan")] * 16), (502, [None] + [1.0] * 15), (503, [float("inf")] * 20)]
    table = spark.createDataFrame([(k, v, k % 3 if k % 5 else None, 1, "x") for k, v in [*rows.items(), *odd]], VECTORS)
    for parts, entries, rounds in ((4, 8, 3), (8, 16, 2), (5, 64, 1)):
        coded, books = vector_codes.compress_vectors(table.repartition(5), parts, entries, rounds)
        want, want_books = plain_codes(rows, parts, entries, rounds)
        assert books.tolist() == want_books
        assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == want


def test_vector_codes_of_few_or_no_vectors(spark):
    none, _ = vector_codes.compress_vectors(spark.createDataFrame([], VECTORS))
    assert none.count() == 0
    few = spark.createDataFrame([(None, [1.0, 2.0], None, 1, "x"), (3, [], None, 1, "x"), (3, [1.0], 1, 1, "x")], VECTORS)
    coded, books = vector_codes.compress_vectors(few, parts=2)
    assert coded.count() == 3 and books.shape == (2, 3, 1) and coded.agg(F.sum("error")).first()[0] == 0


def test_texts_to_fill_in_are_cut_at_lines_and_restored(spark):
    words = ["a", "é", "漢字", "😀", "\n", "\n\n", "x" * 90, "<", "<P", ">", "\\E", "$1"]
    numbers = random.Random(5)
    rows = [(k, "".join(numbers.choices(words, k=k * 3))) for k in range(150)]
    rows += [(None, "no id\nx"), (900, None), (901, ""), (902, "\n"), (903, "one"), (903, "one"), (904, "a <S> b\nc"),
             (905, "long ü line\n" * 40000 + "end"), (906, "y" * 50000)]
    docs = spark.createDataFrame([(*r, "f", 0) for r in rows], "doc_id long, text string, form string, n_lines int")
    made = fill_in_middle.fill_in_middle(docs, seed=7).withColumn(
        "restored", fill_in_middle.original_text(F.col("text"), F.col("form"))).collect()
    texts = dict(rows)
    assert len(made) == len(rows) and {r.form for r in made} == {"plain", "psm", "spm"}
    for r in made:
        text = texts[r.doc_id] or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        assert r.restored == text and r.n_lines == len(lines)
        if not text or re.search("<[PSM]>", text):
            assert (r.form, r.text, r.prefix_chars) == ("plain", text, None)
            continue
        draws = hashlib.sha256(f"7:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        a, b = sorted(int(draws[k:k + 8], 16) % (len(lines) + 1) for k in (0, 8))
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert r.text == (f"<S>{suffix}<P>{prefix}<M>{middle}" if int(draws[24:32], 16) % 100 < 50
                          else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert fill_in_middle.fill_in_middle(docs, seed=7, share=0).where("form != 'plain'").count() == 0
    assert fill_in_middle.fill_in_middle(docs.limit(0), seed=7).count() == 0


def test_shards_hold_every_row_once_in_random_order(spark, scratch):
    rows = [(k, f"text {k} é", 9, "x") for k in range(1003)] + [(None, None, 9, "x"), (7, "", 9, "x")]
    rows += [(2000, "the same row", 9, "x")] * 50 + [(2001, "long " * 100000, 9, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int, record string").repartition(6)
    sharding.write_shards(docs, f"{scratch}/shards", shards=7, seed=1, bucket_bytes=4096)
    got = spark.read.parquet(f"{scratch}/shards").collect()
    assert sorted((str(r.doc_id), r.text or "") for r in got) == sorted((str(r[0]), r[1] or "") for r in rows)
    by_shard = [sorted(r.slot for r in got if r.shard == k) for k in range(7)]
    assert all(slots == list(range(len(slots))) for slots in by_shard)
    assert max(map(len, by_shard)) - min(map(len, by_shard)) <= 1
    order = [r.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None and r.doc_id < 1003]
    rising = sum(a < b for a, b in zip(order, order[1:]))
    assert 400 < rising < 600  # half of the steps in a random order

    again = sharding.shuffled_shards(docs, shards=7, seed=1, bucket_bytes=4096)
    assert {(r.doc_id, r.shard, r.slot) for r in again.collect()} == {(r.doc_id, r.shard, r.slot) for r in got}
    assert sharding.shuffled_shards(docs.limit(0), shards=7, seed=1).count() == 0
    few = sharding.shuffled_shards(docs.limit(2), shards=7, seed=1).collect()
    assert len({r.shard for r in few}) == 2 and {r.slot for r in few} == {0}


def test_buckets_put_rows_in_every_order(spark):
    docs = spark.createDataFrame([(k, "") for k in range(3)], "doc_id long, text string")
    orders = {tuple(r.doc_id for r in sorted(sharding.shuffled_shards(docs, 1, seed).collect(), key=lambda r: r.slot))
              for seed in range(12)}
    assert len(orders) > 3
