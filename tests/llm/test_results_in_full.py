"""Whole results of training-data jobs against plain Python, on small made-up rows."""

import collections
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from refenrich.llm import (chat_format, license_scan, mixing, quality_rules, repeated_passages, web_archive)

PARTS = ["a", "b", "the", "É", "#x*", "漢字", "<|", "Mit", "License", "under the mit license", "CC-BY", "nc", "\x00", "😀",
         "Apache License, Version 2", "\t", "\n", "\n\n", "\r", "\u00a0", "\u2028", "a b a b", "$", ">"]
TEXTS = [None, "", " \n ", "x", "a a a", "a a a a", "\n\nb\nb\n", "long " * 120_000]


@pytest.fixture(scope="module")
def texts():
    """Odd texts, one of more than half a megabyte, and random ones."""
    numbers = random.Random(5)
    return TEXTS + [numbers.choice(["", " "]).join(numbers.choices(PARTS, k=numbers.randrange(1, 60)))
                    for _ in range(400)]


def test_quality_counts_equal_plain_counts(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.c for r in docs.select("doc_id", quality_rules.text_counts("text").alias("c")).collect()}
    for k, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(windows)
        repeated = {at + j for at, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        assert (got[k].n_words, got[k].word_chars, got[k].n_symbols, got[k].n_dup_lines, got[k].n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated)), text[:80]


def test_licence_phrases_equal_a_plain_search(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    for k, text in enumerate(texts):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = sorted((at, label) for phrase, label in license_scan.PHRASES.items() for at in range(len(words))
                        if words[at:at + len(phrase.split())] == phrase.split())
        assert (got[k].n_words, got[k].n_base) == (len(words), len(places))
        assert (got[k].first_word, got[k].last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert got[k].base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(got[k].labels.split(","))


def test_archived_pages_equal_plain_digests(spark, scratch):
    pages = [(k, f"http://a/{k}", html) for k, html in enumerate(
        ["é" * 50, "é" * 49, "é" * 50, "é" * 49, None, "", "x" * 100, "y" * 5000, "x" * 100, "x" * 100])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    first = {}
    want = set()
    for page, _, html in pages:
        payload = (html or "").encode()
        origin = first.setdefault(payload, page) if len(payload) >= 100 else page
        want.add((page, len(payload), hashlib.sha256(payload).hexdigest(),
                  *(("response", None) if origin == page else ("revisit", origin))))
    assert {tuple(r) for r in web_archive.archived_pages(spark, scratch).collect()} == want


def test_conversation_digests_equal_plain_digests(spark, texts):
    # Made-up turns; roles and texts hold control strings, backslashes and line breaks.
    numbers = random.Random(6)
    odd = [None, "", "a\nb", "\\", "\\n", "\\\n", "\n\\n", "<|im_start|>", "<\\|im_end|>\n", "assistant"]
    talks = {k: [(numbers.choice(["user", "assistant", *odd]), numbers.choice(odd + texts[8:]))
                 for _ in range(numbers.randrange(1, 12))] for k in range(60)}
    rows = [(k, at, at - 1, None, role, text, 1) for k, turns in talks.items() for at, (role, text) in enumerate(turns)]
    rows += [(k, 100, 0, -1.0, "user", "a branch of lower score", 1) for k, turns in talks.items() if len(turns) > 1]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string, depth int")
    got = {r.conv_id: r for r in chat_format.conversation_digests(messages).collect()}
    for k, turns in talks.items():
        said = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert (got[k].n_turns, got[k].turns_sha256) == (len(turns), hashlib.sha256(said.encode()).hexdigest())
        assert (got[k].loss_chars, got[k].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_messages_that_repeat_a_node(spark):
    # Made-up replies: node 1 comes three times, and one row has no node.
    rows = [(1, 1, None, 0.0, "user", "a")] * 2 + [(1, 1, None, 2.0, "assistant", "b"), (1, None, 1, 9.0, "user", "c"),
                                                   (1, 2, 1, None, "assistant", "d")]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    assert sorted(tuple(p) for p in chat_format.best_paths(messages).collect()) == [(1, 2, 1, 0), (1, 2, 2, 1)]
    (talk,) = chat_format.conversation_digests(messages).collect()
    assert talk.n_turns == 4 and talk.loss_sha256 == hashlib.sha256(b"bd").hexdigest()
    assert chat_format.conversation_digests(messages.limit(0)).count() == 0


def test_mixed_documents_with_repeated_ids(spark):
    numbers = random.Random(7)
    rows = [(numbers.choice([None, *range(40)]), " ".join("w" * numbers.randrange(1, 9)), f"s{k % 4}" if k % 9 else None)
            for k in range(500)]
    docs = spark.createDataFrame(rows + rows[:30] + [(1, None, "s1"), (2, " ", "none")],
                                 "doc_id long, text string, source string")
    for weights, share in (([3, 1, 2], 1.5), ([1], 0.3), ([1, 50], 2.0)):
        targets = {r.source: r.target for r in mixing.mix_sources(docs, weights, share).collect()}
        mixed = mixing.mixed_documents(docs, weights, share).groupBy("source").agg(
            F.sum(mixing.word_count(F.col("text"))).alias("words"))
        words = {r.source: r.words for r in mixed.collect()}
        for source, target in targets.items():  # rows that repeat the last one may leave a word each
            assert target - 30 < words.get(source, 0) <= target + 0.001


def test_removed_passages_and_what_is_left_make_the_text(spark):
    numbers = random.Random(8)
    words = [f"w{k}é" for k in range(2000)]
    shared = [" ".join(numbers.choices(words, k=70)) for _ in range(5)]
    rows = [(k, "\n".join([" ".join(numbers.choices(words, k=40)), numbers.choice(shared),
                           " ".join(numbers.choices(words, k=40))])) for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs).collect()}
    first = {}
    for k, text in rows:
        at, left = 0, []
        for span in got[k].removed:
            left.append(text[at:span.start])
            at = span.end
        assert "".join([*left, text[at:]]) == got[k].text
        assert bool(got[k].removed) == (first.setdefault(text.split("\n")[1], k) != k)
