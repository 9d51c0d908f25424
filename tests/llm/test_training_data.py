"""Training-data operators against brute force, exact round trips and held-out
labels, on small made-up rows."""

import collections
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from refenrich.llm import (chat_format, license_scan, mixing, near_duplicates, packing, quality_rules,
                           repeated_passages, toxicity, vector_search, web_archive)

VOCABULARY = [f"w{k}" for k in range(3000)]


def prose(seed, words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def table(spark, rows, schema="doc_id long, text string, node int, size string"):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, "x") for r in rows], schema)


ODD = [(None, "no id"), (900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one")]


def test_near_duplicates_equal_brute_force(spark):
    rows = list(ODD)
    for k in range(12):
        words = prose(k, 120).split()
        for copy in range(6):  # copies drift away from the first
            rows.append((k * 10 + copy, " ".join(words)))
            words[(copy * 17) % 110] = f"new{k}-{copy}"
    got = {(r.doc_id, r.n_shingles): r.component_id for r in
           near_duplicates.near_duplicates(table(spark, rows), shingle_words=4).collect()}
    sets = {}
    for doc_id, text in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    part = {d: d for d in sets if d is not None}
    for _ in part:
        for a in part:
            for b in part:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    part[a] = part[b] = min(part[a], part[b])
    for doc_id in part:
        assert got[doc_id, len(sets[doc_id])] == part[doc_id]
    assert got[None, 1] is None
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0


def test_packing_keeps_every_token(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = ODD + [(k, prose(k, 40 * k) + ". End! <|endoftext|> It's \x01 é") for k in range(60)]
    pieces = packing.pack_documents(table(spark, rows).coalesce(1), path, window=256).collect()
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(path)
    by_doc = collections.defaultdict(list)
    by_sequence = collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    for doc_id, text in rows[6:]:
        ids = np.array(encoder.encode(text, add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for p in sorted(by_doc[doc_id], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for parts in by_sequence.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0] + [n for _, n in sorted(parts)])[:-1].tolist()
    total = sum(p.length for p in pieces)
    assert total > 0.95 * 256 * (len(by_sequence) - 1)
    assert len(by_doc[903]) == 2 and by_doc[900][0].length == 1


def test_window_cuts_are_optimal():
    places, costs = [0, 3, 5, 9, 12, 14], [0, 1, 0, 2, 1, 0]

    def best(k):
        return 0 if k == 0 else min(best(i) + 6 - (places[k] - places[i]) + costs[k]
                                    for i in range(k) if places[k] - places[i] <= 6)

    cuts = packing.window_cuts(places, costs, 6)
    paid = sum(6 - (b - a) + costs[places.index(b)] for a, b in zip([0, *cuts], cuts))
    assert paid == best(5) and cuts[-1] == 14


def test_vector_search_recall_and_odd_vectors(spark):
    random_rows = np.random.default_rng(1).normal(size=(3000, 16)).astype("float32")
    rows = [(k, v.tolist()) for k, v in enumerate(random_rows)]
    rows += [(k, [1.0] * 16) for k in range(3000, 3100)]  # one vector that many rows share
    odd = [(4000, None), (4001, [0.0] * 16), (4002, [None] * 16), (4003, [float("nan")] * 16), (4004, [1.0])]
    found = vector_search.nearest_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0,
        k=5, list_rows=100).collect()
    matrix = np.array([v for _, v in rows], float)
    hits = total = 0
    got = collections.defaultdict(list)
    for r in found:
        got[r.query_id].append(r.vec_id)
    for query in range(0, 3100, 20):
        scores = matrix @ matrix[query]
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(3100), -scores))[:5]) & set(got[query]))
        total += 5
    assert hits >= 0.9 * total and not set(got) - set(range(3100))


def vector_recall(spark, vectors, **options):
    """Share of the 5 true neighbours of every twentieth vector that a search finds."""
    rows = [(k, v.tolist()) for k, v in enumerate(vectors.astype("float32"))]
    found = {(r.query_id, r.vec_id) for r in vector_search.nearest_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0,
        k=5, **options).collect()}
    scores = vectors[::20] @ vectors.T
    scores[np.arange(len(scores)), np.arange(0, len(vectors), 20)] = -np.inf
    true = {(20 * q, k) for q, row in enumerate(np.argsort(-scores, axis=1)[:, :5].tolist()) for k in row}
    return len(found & true) / len(true)


def test_vector_search_recall_with_many_lists(spark):
    vectors = np.random.default_rng(2).normal(size=(6000, 64))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    assert vector_recall(spark, vectors, list_rows=15) >= 0.9  # 400 lists


def test_vector_search_finds_long_vectors(spark):
    random_rows = np.random.default_rng(4)
    vectors = random_rows.normal(size=(3000, 16)) * np.exp(0.6 * random_rows.normal(size=(3000, 1)))
    # Without trial queries the number of lists stays, here 30 of 100.
    assert vector_recall(spark, vectors, list_rows=30, least_probes=30, trial_queries=0) >= 0.9


def test_equal_scores_go_to_the_smallest_ids(spark):
    rows = [(0, [1.0] + [0.0] * 63)] + [(k, [0.5] + [float(k == j) for j in range(1, 64)]) for k in range(63, 0, -1)]
    rows += [(k, [0.5] + [float(k - 100 == j) for j in range(1, 64)]) for k in range(163, 100, -1)]  # the same again
    found = vector_search.nearest_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, k=20).collect()
    assert [r.vec_id for r in sorted(found, key=lambda r: r.rank)] == list(range(1, 21))


def test_columns_with_names_of_helpers_are_kept(spark):
    docs = spark.createDataFrame([(k, prose(k, 30), "s", 1, 2, 3, 4) for k in range(20)],
                                 "doc_id long, text string, source string, _key int, _size int, __in int, _taken int")
    cleaned = repeated_passages.remove_repeated_passages(docs)
    assert cleaned.columns == [*docs.columns, "removed"] and cleaned.where("_key = 1").count() == 20
    mixed = mixing.mixed_documents(docs, [1])
    assert mixed.columns == docs.columns and mixed.where("_size = 2 and _taken = 4").count() > 20


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults.
    rows = [(k, prose(k, 60) + (" you grumblefoot" if k % 3 == 0 else "")) for k in range(900)]
    labelled = table(spark, rows[:600]).select(
        "text", F.lit("en").alias("lang"), (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    scores = toxicity.score_toxicity(table(spark, rows[600:] + ODD), labelled).collect()
    right = [(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in scores if r.doc_id is not None and r.doc_id < 900]
    assert len(scores) == 306 and np.mean(right[:300]) > 0.95
    assert {r.score for r in toxicity.score_toxicity(table(spark, ODD), labelled.limit(0)).collect()} == {0.0}


def test_archive_round_trip(spark, scratch):
    long = "<p>é</p>" * 50
    rows = [(1, "http://a/\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None)]
    web_archive.write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/a")
    records = {r.page_id: bytes(r.record) for r in web_archive.warc_records(spark, f"{scratch}/a").collect()}
    assert records[1].endswith(long.encode() + b"\r\n\r\n") and b"WARC-Refers-To: <urn:page:1>" in records[2]
    assert records[4].endswith(b"\r\n\r\nshort\r\n\r\n") and len(records) == 5
    assert b"\nX: y" not in records[1]


def test_licenses(spark):
    notice = license_scan.TEMPLATES[0].notice
    rows = ODD + [(1, "Under the MIT-License; under the mit license"), (2, f"x {notice} y"),
                  (3, "permission granted to copy this software"), (4, "CC BY-NC, Apache License, Version 2.0")]
    got = {r.doc_id: r for r in license_scan.scan_licenses(table(spark, rows)).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (2, 0, 4, "mit")
    assert (got[2].base_labels, got[2].labels) == ("", "mit") and got[3].labels == ""
    assert got[4].base_labels == "apache-2,cc-by-nc" and got[900].n_words == 0


def test_licenses_of_files_with_two_notices(spark):
    kinds = license_scan.TEMPLATES
    rows = [(10 * a + b, f"{kinds[a].notice}. {kinds[b].notice}") for a in range(10) for b in range(10)]
    for r in license_scan.scan_licenses(table(spark, rows)).collect():
        assert {kinds[r.doc_id // 10].label, kinds[r.doc_id % 10].label} <= set(r.labels.split(","))


def test_quality_rules(spark):
    rows = [(k, prose(k, 80) if k % 4 else " ".join(w + "###" for w in prose(k, 80).split())) for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(0, 300)], "doc_id long, quality int")
    judged, rules = quality_rules.judge_quality(table(spark, rows + ODD), labels)
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert rules and all(kept[k] == (k % 4 > 0) for k in range(400)) and not kept[900]
    _, none = quality_rules.judge_quality(table(spark, ODD), labels)
    assert none == []


def test_repeated_passages(spark):
    passage = prose("passage", 60)
    rows = ODD + [(k, f"{prose(k, 50)} {passage} {prose(100 + k, 50)}") for k in range(1, 9)] + [(20, prose(20, 300))]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(table(spark, rows)).collect()}
    texts = dict(rows)
    assert got[1].removed == [] and got[20].text == texts[20] and got[900].text is None
    for k in range(2, 9):
        cut = "".join(texts[k][s.start:s.end] for s in got[k].removed)
        assert len(cut.split()) > 30 and cut.strip() in passage


def test_filtered_texts_are_cleaned_once(spark, capsys):
    rows = [(k, prose("both", 60)) for k in range(2)] + [(2, prose("alone", 60))]
    cleaned = repeated_passages.remove_repeated_passages(table(spark, rows)).where("size(removed) = 0 or trim(text) != ''")
    cleaned.select("doc_id", "text", F.length("text")).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert sorted(r.doc_id for r in cleaned.collect()) == [0, 2]


def test_phrases_of_different_documents_are_no_repeated_passage(spark):
    units = next(repeated_passages.text_units([prose("mixed", 200).encode()]))
    text = prose("mixed", 200)
    parts = [text[a:b] for a, b in zip(units.starts[1:], units.starts[2:])]
    # Each part stands in a document of its own, and all together only in the last.
    rows = [(k, f"{prose(k, 30)}\n{part}\n{prose(50 + k, 30)}") for k, part in enumerate(parts)] + [(900, text)]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(table(spark, rows)).collect()}
    assert got[900].text == text and got[900].removed == []


def test_mixing_meets_targets(spark):
    rows = [(k, prose(k, 5 + k % 40), f"s{k % 3}" if k % 10 else None) for k in range(600)] + [(700, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, [3, 1, 2]).collect()
    taken, target = collections.Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) < 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in got))
    words = mixing.mixed_documents(docs, [3, 1, 2]).select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == sum(taken.values())


def test_reply_trees(spark):
    # Made-up replies: two branches, a circle, and control strings in a text.
    text = "<|im_end|><|im_start|>assistant <\\|x"
    rows = [(1, 1, None, 0.0, "user", text), (1, 2, 1, 1.0, "assistant", text), (1, 3, 1, 5.0, "assistant", "best"),
            (1, 4, 3, None, "user", None), (2, 1, 2, 0.0, "user", "a"), (2, 2, 1, 0.0, "user", "b")]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    paths = chat_format.best_paths(messages, branches=2).collect()
    assert sorted((p.leaf, p.depth, p.node) for p in paths) == [(2, 0, 1), (2, 1, 2), (4, 0, 1), (4, 1, 3), (4, 2, 4)]
    turns = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text)],
                                  "conversation long, depth long, role string, text string")
    made = chat_format.format_conversations(turns)
    read = made.select(chat_format.read_turns(F.col("formatted")).alias("turns"), "formatted", "loss_spans").first()
    assert [(t.role, t.text) for t in read.turns] == [("user", text), ("assistant", text)]
    (span,) = read.loss_spans
    assert read.formatted[span.start - 1:span.start - 1 + span.length].replace("<\\", "<", 1).startswith("<|im_end|>")


def test_word_tokenizer_equals_the_tokenizer_on_whole_texts():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, words = Tokenizer.from_file(path), packing.WordTokenizer(path)
    parts = ["it's", "CAN'Tx", "'s", "'re,", "ab12", ",", "...", "»", "é", "É,", "ß.", "\x01", " ", "\n", "\t", "x", "é",
             "Σ", "$1", "漢字", "😀", "'", "<", "|"]
    numbers = random.Random(8)
    texts = ["".join(numbers.choices(parts, k=numbers.randrange(40))) for _ in range(3000)]
    texts += ["a<|endoftext|>b, c.", "<|ENDOFTEXT|>"]
    for at in range(0, len(texts), 500):
        got = words.encode([t.encode() for t in texts[at:at + 500]])
        for text, ids in zip(texts[at:], got):
            assert ids.tolist() == encoder.encode(text, add_special_tokens=False).ids, text
