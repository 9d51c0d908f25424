"""Toxicity scores from a small convolutional text classifier."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.llm.words import PUNCTUATION, text_words, utf8

# Rows of each of the two embedding tables, and the empty place after texts.
BUCKETS = 1 << 15
NOTHING = 2 * BUCKETS
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 12
# Texts of each label that the classifier is fitted on at most.
SAMPLE_ROWS = 3000


def word_hashes(texts: list) -> list[np.ndarray]:
    """Hashes of the words (letters and digits, A-Z in lower case) of each text."""
    return [words.hashes for words in text_words(texts, PUNCTUATION)]


def known_words(texts: list[np.ndarray], least_texts: int) -> np.ndarray:
    """A filter over hash prefixes that lets words through that stand in at least
    ``least_texts`` texts, and few others.  Rarer words could only be learned
    by heart."""
    words, counts = np.unique(np.concatenate([np.unique(t) for t in texts]), return_counts=True)
    known = np.zeros(1 << 22, bool)
    known[words[counts >= least_texts] >> np.uint64(42)] = True
    return known


def word_rows(texts: list[np.ndarray], known: np.ndarray) -> list[np.ndarray]:
    """Two embedding rows for each word, from two parts of its hash: known words
    rarely share both.  Other words get the empty place."""
    out = []
    for hashes in texts:
        rows = np.stack([hashes >> np.uint64(49), (hashes >> np.uint64(20)) % np.uint64(BUCKETS)
                         + np.uint64(BUCKETS)], axis=1).astype(np.int32)
        rows[~known[hashes >> np.uint64(42)]] = NOTHING
        out.append(rows)
    return out


def joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of several texts behind one another, each followed by empty places for
    the widest filter, and where each text begins."""
    gap = np.full((max(WIDTHS), 2), NOTHING, np.int32)
    starts = np.cumsum([0] + [len(t) + len(gap) for t in texts[:-1]])
    return np.concatenate([part for t in texts for part in (t, gap)]), starts


class Model(NamedTuple):
    """Embeddings, filters by width and place, and the output layer; per
    language the bias of a word's rows and the threshold of the output."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    languages: np.ndarray
    thresholds: np.ndarray

    def tables(self) -> list[list[np.ndarray]]:
        """What each embedding row adds to each filter at each place."""
        return [[self.embeddings @ place for place in filters] for filters in self.filters]


def _responses(tables: list, rows: np.ndarray) -> Iterator[np.ndarray]:
    for places in tables:
        total = None
        for k, table in enumerate(places):
            part = table[rows[k:, 0]] + table[rows[k:, 1]]
            if total is None:
                total = part
            else:
                total[:len(part)] += part
        yield total


def logits(model: Model, tables: list, texts: list[np.ndarray]) -> np.ndarray:
    """Output of the network for each text: the greatest response of each filter
    anywhere in the text, weighed."""
    rows, starts = joined(texts)
    pooled = np.concatenate([np.maximum.reduceat(r, starts) for r in _responses(tables, rows)], axis=1)
    return np.maximum(pooled + model.bias, 0) @ model.output[:-1] + model.output[-1]


def guessed_languages(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """The likeliest language of each text, by its words alone."""
    rows, starts = joined(texts)
    return np.add.reduceat(model.languages[rows[:, 0]], starts).argmax(axis=1)


def word_evidence(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Half the log odds, for each embedding row, of a text with it being toxic."""
    counts = np.ones((2, NOTHING + 1))
    for text, label in zip(texts, toxic.astype(int)):
        counts[label, np.unique(text)] += 1
    share = counts / (np.bincount(toxic.astype(int), minlength=2)[:, None] + 2)
    return 0.5 * np.log(share[1] / share[0])


def train(texts: list[np.ndarray], toxic: np.ndarray, language: np.ndarray, n_languages: int,
          epochs: int = 10, rate: float = 0.005, seed: int = 3) -> Model:
    """Fit the network by Adam on four fifths of the texts; the rest choose the
    epoch to keep and set the thresholds.  ``language`` is -1 where unknown.

    A language's threshold lies midway between the outputs that part its held
    texts best; one with few toxic or few other texts uses that of all.
    """
    random = np.random.default_rng(seed)
    held = random.random(len(texts)) < 0.2
    embeddings = random.normal(0, 0.02, (NOTHING + 1, DIMENSIONS)).astype(np.float32)
    # The first dimension begins as the evidence a word gives on its own, else
    # the greatest response of a long text would start as noise.
    embeddings[:, 0] = word_evidence([texts[k] for k in np.flatnonzero(~held)], toxic[~held])
    embeddings[NOTHING] = 0
    filters = [random.normal(0, 0.1, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
    for places in filters:
        places[:, 0] = 1 / len(places)
    bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
    output = np.append(np.full(len(bias), 1 / len(bias)), -2).astype(np.float32)
    weights = [embeddings, *filters, bias, output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    fit, step, least_loss, kept = np.flatnonzero(~held), 0, np.inf, None
    unseen = [texts[k] for k in np.flatnonzero(held)]

    def network() -> Model:
        return Model(embeddings, filters, bias, output, np.empty(0), np.zeros(max(1, n_languages)))

    for _ in range(epochs):
        random.shuffle(fit)
        for at in range(0, len(fit), 128):
            batch = fit[at:at + 128]
            rows, starts = joined([texts[k] for k in batch])
            ends = np.append(starts[1:], len(rows))
            words = embeddings[rows[:, 0]] + embeddings[rows[:, 1]]
            padded = np.concatenate([words, np.zeros((max(WIDTHS), DIMENSIONS), np.float32)])
            pooled, best = [], []
            for f in filters:
                response = sum(padded[k:k + len(rows)] @ f[k] for k in range(len(f)))
                top = np.array([a + response[a:b].argmax(axis=0) for a, b in zip(starts, ends)])
                best.append(top)
                pooled.append(np.take_along_axis(response, top, axis=0))
            hidden = np.maximum(np.concatenate(pooled, axis=1) + bias, 0)
            error = (1 / (1 + np.exp(-(hidden @ output[:-1] + output[-1]))) - toxic[batch]) / len(batch)
            back = error[:, None] * output[:-1] * (hidden > 0)
            grads = [np.zeros_like(w) for w in weights]
            for n, (f, top) in enumerate(zip(filters, best)):
                part = back[:, n * FILTERS:(n + 1) * FILTERS]
                for k in range(len(f)):
                    seen = padded[top + k]
                    grads[1 + n][k] = np.einsum("bf,bfd->df", part, seen)
                    change = part[:, :, None] * f[k].T[None]
                    for column in (0, 1):
                        place = np.minimum(top + k, len(rows) - 1)
                        np.add.at(grads[0], rows[place, column], change)
            grads[0][NOTHING] = 0
            grads[-2], grads[-1] = back.sum(axis=0), np.append(error @ hidden, error.sum())
            step += 1
            for w, g, (m, v) in zip(weights, grads, moments):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
        if unseen:
            signed = np.where(toxic[held] > 0, 1, -1) * logits(network(), network().tables(), unseen)
            loss = np.logaddexp(0, -signed).mean()
        else:
            loss = -step
        if loss < least_loss:
            least_loss, kept = loss, [w.copy() for w in weights]
    embeddings, *filters, bias, output = kept

    counts = np.ones((NOTHING + 1, max(1, n_languages)))
    for text, tongue in zip(texts, language):
        if tongue >= 0:
            np.add.at(counts[:, tongue], text[:, 0], 1)
    languages = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    languages[NOTHING] = 0
    model = network()._replace(languages=languages)
    if unseen:
        values, tongues = logits(model, model.tables(), unseen), guessed_languages(model, unseen)
        overall = best_threshold(values, toxic[held], 0.0, least=1)
        for k in range(len(model.thresholds)):
            model.thresholds[k] = best_threshold(values[tongues == k], toxic[held][tongues == k], overall)
    return model


def best_threshold(values: np.ndarray, toxic: np.ndarray, otherwise: float, least: int = 20) -> float:
    """The output that best parts toxic texts from others, midway in its gap."""
    if toxic.sum() < least or (1 - toxic).sum() < least:
        return otherwise
    order = np.argsort(values)
    # Others below plus toxic above, as shares, for a cut before each text.
    below = np.append(0, np.cumsum(1 - toxic[order])) / (1 - toxic).sum()
    above = 1 - np.append(0, np.cumsum(toxic[order])) / toxic.sum()
    cut = int(np.argmax(below + above))
    edge = values[order]
    return float((edge[max(0, cut - 1)] + edge[min(cut, len(edge) - 1)]) / 2)


def score_toxicity(docs: DataFrame, labelled: DataFrame, most_rows: int = SAMPLE_ROWS,
                   least_texts: int = 5) -> DataFrame:
    """Score whole documents (columns doc_id, text) from 0 to 1, 1 being toxic.

    ``labelled`` has text, lang and toxic (0 or 1).  The classifier is fitted on
    at most ``most_rows`` texts of each label, chosen by hash: hashed embeddings
    of the words that stand in ``least_texts`` of them, filters one to three
    words wide, the greatest response of each anywhere in the text.  Scores are shifted by a threshold for the
    language, which is guessed from the words, so 0.5 parts the labels in each.

    Null and empty texts get the score of a text without words.  Each row is
    scored by its text alone; other columns are ignored.  Without labels of
    both kinds all scores are 0.
    """
    known = labelled.where("toxic in (0, 1)").select(
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.col("lang").cast("string"), "toxic")
    parts = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("text"), "text", "lang").limit(most_rows)
             .toArrow() for kind in (0, 1)]
    sample = pa.concat_tables(parts)
    hashes = word_hashes(utf8(sample["text"]))
    known = known_words(hashes, least_texts) if hashes else None
    toxic = sample["toxic"].to_numpy().astype(np.float32)
    names = sorted({x for x in sample["lang"].to_pylist() if x is not None})
    language = np.array([names.index(x) if x is not None else -1 for x in sample["lang"].to_pylist()])
    model = train(word_rows(hashes, known), toxic, language, len(names)) if 0 < toxic.sum() < len(toxic) else None

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model and model.tables()
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            encoded = utf8(batch.column(1))
            for at in range(0, len(encoded) if model else 0, 64):
                rows = word_rows(word_hashes(encoded[at:at + 64]), known)
                above = logits(model, tables, rows) - model.thresholds[guessed_languages(model, rows)]
                scores[at:at + 64] = 1 / (1 + np.exp(-np.clip(above, -60, 60)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, score double"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels; the
    fifth whose ids have a CRC-32 divisible by 5 is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    # At most SAMPLE_ROWS ids of each label, so the texts need no shuffle.
    known = labels.where(~held_out)
    chosen = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id")).limit(SAMPLE_ROWS) for kind in (0, 1)]
    labelled = docs.select("doc_id", "text", "lang").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    return score_toxicity(docs, labelled).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
