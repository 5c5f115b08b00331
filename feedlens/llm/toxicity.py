"""Toxicity by multiple-instance learning: documents carry the labels, sentences the scores.

A sentence's score is a logistic function of its words and word stems; a document is toxic unless all of its
sentences are clean (noisy-or). Training on document labels alone thereby finds out which
sentences are to blame, and scoring points to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text

SAMPLE = 8_000
FEATURE_BITS = 20
MASK = (1 << FEATURE_BITS) - 1
STEMS = (4, 5)
ENDS = np.isin(np.arange(256), [ord(x) for x in ".!?\n"])
SCORED = "doc_id long, score double, sentences array<string>"


def _sentences(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Features of a block (of each word: itself and its first `STEMS` bytes, if it is
    longer), the sentence of each, the row of each sentence, and its first and last byte.
    A sentence ends at a full stop, a mark or a line end."""
    starts, ends, _, _ = text.words(data, bounds, text.IS_SYMBOL)
    row = np.searchsorted(bounds, starts, side="right") - 1
    number = np.concatenate(([0], np.cumsum(ENDS[data])))[starts] + row
    first = np.flatnonzero(np.concatenate(([True], np.diff(number) > 0)))[:len(starts)]
    last = np.concatenate((first[1:], [len(starts)]))[:len(first)] - 1
    sentence = np.zeros(len(starts), dtype=np.int64)
    sentence[first[1:]] = 1
    sentence = np.cumsum(sentence)
    if not len(starts):
        return np.zeros(0, dtype=np.int32), sentence, row, starts, ends
    hashes = text.span_hashes(data, starts, ends, *(np.minimum(ends, starts + n) for n in STEMS))
    use = np.concatenate([np.ones(len(starts), dtype=bool)] + [ends - starts > n for n in STEMS])
    features = (hashes[use] >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    return features, np.tile(sentence, 1 + len(STEMS))[use], row[first], starts[first], ends[last]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, text) to (toxic, features, places, sentences): each feature's sentence in its
    document, and how many sentences that has."""
    for batch in batches:
        for begin, end, data, bounds in text.blocks(batch.column(1)):
            features, sentence, row, _, _ = _sentences(data, bounds)
            first = np.searchsorted(row, np.arange(end - begin + 1))
            pairs = text.distinct(sentence << FEATURE_BITS | features)
            sentence, features = pairs >> FEATURE_BITS, (pairs & MASK).astype(np.int32)
            by_row = np.searchsorted(sentence, first).astype(np.int32)
            places = (sentence - np.repeat(first[:-1], np.diff(by_row))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(begin, end - begin), pa.ListArray.from_arrays(by_row, pa.array(features)),
                 pa.ListArray.from_arrays(by_row, pa.array(places)), pa.array(np.diff(first).astype(np.int32))],
                ["toxic", "features", "places", "sentences"])


def telling_features(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which features occur in toxic documents more often than chance explains.

    The log-likelihood ratio of their documents' labels must exceed what the best of as many
    meaningless features would reach. Only these features get a weight.
    """
    pairs = text.distinct(doc.astype(np.int64) << FEATURE_BITS | features)
    feature, share = pairs & MASK, np.clip(toxic.mean(), 1e-9, 1 - 1e-9)
    texts = np.bincount(feature, minlength=MASK + 1)
    found = np.bincount(feature, weights=toxic[pairs >> FEATURE_BITS], minlength=MASK + 1)
    own = found / np.maximum(texts, 1)
    ratio = found * np.log(np.maximum(own, 1e-9) / share) + (texts - found) * np.log(np.maximum(1 - own, 1e-9) / (1 - share))
    return (own > share) & (ratio > np.log(max(np.count_nonzero(texts), 1)) + 2)


def fit(features: np.ndarray, sentence: np.ndarray, row: np.ndarray, toxic: np.ndarray,
        rounds: int = 200, rate: float = 0.3, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias that make the documents' labels likely: the sentence of each feature,
    the document (`row`) of each sentence, and the label of each document."""
    telling = telling_features(features, row[sentence], toxic)[features]
    (kinds, features), sentence = np.unique(features[telling], return_inverse=True), sentence[telling]
    weights, seen = np.zeros(len(kinds)), np.full(len(kinds), 1e-8)
    bias, bias_seen = -4.0, 1e-8
    for _ in range(rounds):
        score = _chance(np.bincount(sentence, weights=weights[features], minlength=len(row)) + bias)
        clean = np.exp(np.bincount(row, weights=np.log1p(-score), minlength=len(toxic)))
        pull = np.where(toxic > 0, clean / np.maximum(1 - clean, 1e-9), -1.0) / len(toxic)
        slope = pull[row] * score
        step = np.bincount(features, weights=slope[sentence], minlength=len(weights)) - decay * weights
        seen += step**2
        weights += rate * step / np.sqrt(seen)
        bias_seen += slope.sum()**2
        bias += rate * slope.sum() / np.sqrt(bias_seen)
    every = np.zeros(MASK + 1)
    every[kinds] = weights
    return every, float(bias)


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -25, 25)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, float]:
    """A model from `labels` (doc_id, toxic) of documents in `docs`.

    Learns from up to `sample` labelled documents, drawn by a hash of their ids; their words
    are hashed on the executors. Without any, every text scores 0.
    """
    drawn = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select(F.col("toxic").cast("int").alias("toxic"), "text")
            .mapInArrow(_features, "toxic int, features array<int>, places array<int>, sentences int").toArrow())
    if not rows.num_rows:
        return np.zeros(MASK + 1), -25.0
    sentences, features = rows["sentences"].to_numpy(), rows["features"].combine_chunks()
    first = np.repeat(np.cumsum(sentences) - sentences, features.value_lengths().to_numpy())
    return fit(features.flatten().to_numpy(), first + rows["places"].combine_chunks().flatten().to_numpy(),
               np.repeat(np.arange(len(sentences)), sentences), rows["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], offending: float = 0.5) -> DataFrame:
    """(doc_id, score, sentences) of every whole text.

    `score` is the chance that any sentence is toxic; `sentences` are those whose own chance is
    at least `offending`, in order. Texts that are null or have no word score 0. One row per
    row of `docs`.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = broadcast.value
        for batch in batches:
            for begin, end, data, bounds in text.blocks(batch.column(1)):
                features, sentence, row, start, stop = _sentences(data, bounds)
                score = _chance(np.bincount(sentence, weights=weights[features], minlength=len(row)) + bias)
                clean = np.bincount(row, weights=np.log1p(-score), minlength=end - begin)
                found: list[list[str]] = [[] for _ in range(end - begin)]
                for k in np.flatnonzero(score >= offending):
                    found[row[k]].append(data[start[k]:stop[k]].tobytes().decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(-np.expm1(clean)),
                     pa.array(found, pa.list_(pa.string()))], ["doc_id", "score", "sentences"])
    return docs.select("doc_id", "text").mapInArrow(run, SCORED)
