"""Licence notices found through a positional index of rare words."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.llm.words import PUNCTUATION, text_words, utf8

# Places that are compared with a notice at a time.
_BLOCK = 4096
# Labels of short phrases, found wherever their words stand in a row.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Template(NamedTuple):
    label: str
    notice: str
    key_phrase: str


# Usual notices, and the phrase each must hold.
TEMPLATES = [
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
             "software and associated documentation files (the \"Software\"), to deal in the Software "
             "without restriction", "permission is hereby granted free of charge"),
    Template("mit", "Released under the MIT License", "the mit license"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
             "this file except in compliance with the License", "apache license version 2"),
    Template("gpl-3", "This work is licensed under the GNU General Public License, version 3",
             "gnu general public license version 3"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms "
             "of the GNU General Public License as published by the Free Software Foundation",
             "gnu general public license as published"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
             "permitted provided that the following conditions are met",
             "redistribution and use in source and binary forms"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
             "mozilla public license v 2"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    Template("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
             "International License", "creative commons attribution sharealike"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
             "creative commons attribution 4"),
]


def hashed(text: str) -> np.ndarray:
    return next(text_words([text.encode()], PUNCTUATION)).hashes


def places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand in a row in ``words``."""
    found = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
    for k in range(1, len(phrase)):
        found = found[words[found + k] == phrase[k]]
    return found


class RareWordIndex:
    """Templates by the rarest words of their key phrases, with their places there.

    ``idf`` holds the inverse document frequency of the templates' words.
    """

    def __init__(self, templates: list[Template], idf: dict[int, float], rare_words: int = 3):
        self.templates = []
        for label, *texts in templates:
            notice, phrase = map(hashed, texts)
            rarest = sorted(range(len(phrase)), key=lambda k: -idf.get(int(phrase[k]), 0.0))[:rare_words]
            self.templates.append((label, notice, phrase, np.array([idf.get(w, 0.0) for w in notice.tolist()]),
                                   [(int(phrase[k]), k) for k in rarest]))
        self.words = np.unique(np.array([w for *_, postings in self.templates for w, _ in postings], np.uint64))

    def scan(self, words: np.ndarray) -> dict[str, float]:
        """Labels of the notices in a text, each with the share of the notice's
        weight (summed IDF) that stands in place."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        here = np.flatnonzero(self.words[at] == words)
        order = np.argsort(at[here], kind="stable")
        kinds, first = np.unique(at[here][order], return_index=True)
        standing = dict(zip(self.words[kinds].tolist(), np.split(here[order], first[1:])))
        found: dict[str, float] = {}
        for label, notice, phrase, weights, postings in self.templates:
            if not all(word in standing for word, _ in postings):
                continue
            # Each rare word implies where the key phrase starts; all must agree.
            starts = reduce(np.intersect1d, [standing[word] - offset for word, offset in postings])
            starts = starts[(starts >= 0) & (starts + len(phrase) <= len(words))]
            for j, part in enumerate(phrase):
                starts = starts[words[starts + j] == part]
            # A notice may begin wherever it then reaches over its key phrase.
            begins = np.unique(starts[:, None] - np.arange(len(notice) - len(phrase) + 1))
            for first in range(0, len(begins), _BLOCK):
                place = begins[first:first + _BLOCK, None] + np.arange(len(notice))
                inside = (place >= 0) & (place < len(words))
                same = inside & (words[np.where(inside, place, 0)] == notice)
                found[label] = max(found.get(label, 0.0), float((same @ weights).max() / weights.sum()))
        return found


def licence_word_idf(docs: DataFrame, templates: list[Template]) -> dict[int, float]:
    """Inverse document frequency, over all texts, of each word of the templates."""
    vocabulary = np.unique(np.concatenate([hashed(t.notice) for t in templates]))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(len(vocabulary), np.int64), 0
        for batch in batches:
            for words in text_words(utf8(batch.column(0)), PUNCTUATION):
                at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                seen[np.unique(at[vocabulary[at] == words.hashes])] += 1
                texts += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, len(seen))), pa.array([texts, *seen])],
                                         names=["word", "n"])

    # One row for each word of the templates, whatever the corpus.
    counts = dict(docs.select("text").mapInArrow(count, "word long, n long")
                  .groupBy("word").agg(F.sum("n")).collect())
    return {word: math.log((1 + counts.get(-1, 0)) / (1 + counts.get(k, 0))) + 1
            for k, word in enumerate(vocabulary.tolist())}


RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def scan_licenses(docs: DataFrame, templates: list[Template] | None = None,
                  least_share: float = 0.5) -> DataFrame:
    """Licence labels of whole documents (columns doc_id, text).

    ``PHRASES`` give base labels: n_base counts their places, first_word and
    last_word are the first and last word where one starts.  Further labels
    come from ``templates``: an index of the rarest words of each key phrase,
    by inverse document frequency over all documents, leads to the places where
    they stand as in the phrase.  The whole phrase is checked there, and every place where the notice would hold one is compared
    with it word by word.  A notice counts if ``least_share`` of its weight
    stands there, whatever other notices the document has; score is the best
    share, 1 for a base label.

    Words are letters, digits and all non-ASCII characters, A-Z in lower case.
    Null texts have no words; each row gets its own result, whatever its
    doc_id.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    index = RareWordIndex(templates or TEMPLATES, licence_word_idf(texts, templates or TEMPLATES))
    phrases = [(hashed(phrase), label) for phrase, label in PHRASES.items()]
    columns = [c.split() for c in RESULT.split(", ")]

    def row(words: np.ndarray) -> tuple:
        base = [(label, found) for phrase, label in phrases if len(found := places(words, phrase))]
        starts = np.concatenate([found for _, found in base]) if base else None
        labels = {label for label, _ in base}
        shares = {label: share for label, share in index.scan(words).items() if share >= least_share}
        return (len(words), len(starts) if base else 0,
                int(starts.min()) if base else None, int(starts.max()) if base else None,
                ",".join(sorted(labels)), ",".join(sorted(labels | shares.keys())),
                1.0 if base else min(1.0, max(shares.values(), default=0.0)))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
        for batch in batches:
            rows = [row(words.hashes) for words in text_words(utf8(batch.column(1)), PUNCTUATION)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values, types[kind])
                                    for values, (_, kind) in zip(zip(*rows), columns[1:]))],
                names=[name for name, _ in columns])

    return texts.mapInArrow(scan, RESULT)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
