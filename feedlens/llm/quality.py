"""Document quality by co-training of two views.

One classifier sees only the text, the other only the page's metadata (source, language and
length). In each round either one labels the unlabelled pages it is sure about, and the other
learns from them too. All unlabelled pages take part: they are scored where they lie, and only
sums of their features, by label and group of sources, come back to be learned from. On labelled pages kept aside, both scores are then calibrated into one
chance of good quality, which weighs each view by what it has proved to know.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text

SAMPLE = 6_000
ROUNDS = 3
SURE = 0.98
SHAPE_BITS = 14
SHARES = 4
META_BITS = 12
GROUPS = 8

#: Letters count as lower or upper case, digits as one; other characters stay themselves.
SHAPE = np.array([97 if b >= 128 or chr(b).islower() else 65 if chr(b).isupper() else 48 if chr(b).isdigit() else b
                  for b in range(256)], dtype=np.uint8)


def _text_view(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: shape trigram features, each text's range of them, and four shares:
    of distinct words, distinct word pairs, letters, and (constant) one."""
    for _, _, data, bounds in text.blocks(texts):
        shape = SHAPE[data].astype(np.uint64)
        codes = shape[:-2] << np.uint64(16) | shape[1:-1] << np.uint64(8) | shape[2:] if len(data) > 2 else shape[:0]
        grams = (text.mix(codes) >> np.uint64(64 - SHAPE_BITS)).astype(np.int32)
        _, _, words, rows = text.words(data, bounds)
        pairs, pair_rows = text.shingles(words, rows, 2)
        letters = np.concatenate(([0], np.cumsum((shape == 97) | (shape == 65))))[bounds]
        shares = np.ones((len(bounds) - 1, SHARES))
        for column, values, at in ((0, words, rows), (1, pairs, pair_rows)):
            shares[:, column] = [len(text.distinct(values[a:b])) / max(b - a, 1) for a, b in zip(at[:-1], at[1:])]
        shares[:, 2] = np.diff(letters) / np.maximum(np.diff(bounds), 1)
        yield grams, np.minimum(bounds, len(grams)), shares


def _metadata(docs: DataFrame) -> list:
    """Hashed metadata features: source, language, length class, and language with length."""
    length = F.log2(F.coalesce("n_chars", F.lit(0)) + 1).cast("int")
    parts = (F.struct(F.lit(0), "source"), F.struct(F.lit(1), "lang"), F.struct(F.lit(2), length), F.struct(F.lit(3), "lang", length))
    return [F.pmod(F.xxhash64(x), F.lit(1 << META_BITS)).cast("int") for x in parts]


class Logistic:
    """Logistic regression on sparse rows, given as (row, feature, value) entries."""

    def __init__(self, features: int):
        self.weights = np.zeros(features)
        self.bias = 0.0

    def fit(self, entries: tuple, labels: np.ndarray, weights: np.ndarray, rounds: int = 200, rate: float = 0.5,
            decay: float = 1e-4) -> None:
        row, feature, value = entries
        seen, bias_seen = np.full(len(self.weights), 1e-8), 1e-8
        importance = weights * np.where(labels > 0, 0.5 / max(weights @ labels, 1), 0.5 / max(weights @ (1 - labels), 1))
        for _ in range(rounds):
            off = (labels - 1 / (1 + np.exp(-np.clip(self.margin(entries, len(labels)), -30, 30)))) * importance
            step = np.bincount(feature, weights=value * off[row], minlength=len(self.weights)) - decay * self.weights
            seen += step**2
            self.weights += rate * step / np.sqrt(seen)
            bias_seen += off.sum()**2
            self.bias += rate * off.sum() / np.sqrt(bias_seen)

    def margin(self, entries: tuple, rows: int) -> np.ndarray:
        row, feature, value = entries
        return np.bincount(row, weights=value * self.weights[feature], minlength=rows) + self.bias


class QualityModel:
    """Two views and the calibration that combines their margins."""

    def __init__(self):
        self.content, self.metadata = Logistic((1 << SHAPE_BITS) + SHARES), Logistic(1 << META_BITS)
        self.mixture = np.array([0.0, 0.0, 30.0])

    def score(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        a, b, c = self.mixture
        return 1 / (1 + np.exp(-np.clip(a * content + b * metadata + c, -30, 30)))

    def text_margin(self, grams: np.ndarray, rows: np.ndarray, shares: np.ndarray) -> np.ndarray:
        total = np.concatenate(([0], np.cumsum(self.content.weights[grams])))[rows]
        count = np.maximum(np.diff(rows), 1)
        return np.diff(total) / count + shares @ self.content.weights[-SHARES:] + self.content.bias


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(quality, metadata, text) to the sparse text view of each row beside the others."""
    for batch in batches:
        features, values = [], []
        for grams, rows, shares in _text_view(batch.column(2)):
            for k, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
                found, count = np.unique(grams[a:b], return_counts=True)
                features.append(np.concatenate((found, np.arange(SHARES) + (1 << SHAPE_BITS))).astype(np.int32))
                values.append(np.concatenate((count / max(b - a, 1), shares[k])).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(features, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32()))],
            ["quality", "metadata", "features", "shares"])


def _entries(features: pa.ListArray, values: np.ndarray | None = None) -> tuple:
    ids = features.flatten().to_numpy()
    row = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
    return row, ids, np.ones(len(ids)) if values is None else values


def _some(entries: tuple, rows: np.ndarray) -> tuple:
    """The entries of chosen rows, renumbered."""
    place = np.full(int(max(entries[0].max(initial=-1), rows.max(initial=-1))) + 1, -1)
    place[rows] = np.arange(len(rows))
    keep = place[entries[0]] >= 0
    return place[entries[0][keep]], entries[1][keep], entries[2][keep]


def _sure(margin: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """1 or 0 where a view's calibrated margin is sure of that label, else -1."""
    chance = 1 / (1 + np.exp(-np.clip(scale[0] * margin + scale[1], -30, 30)))
    return np.where(chance >= SURE, 1, np.where(chance <= 1 - SURE, 0, -1))


def _lessons(docs: DataFrame, model: QualityModel, scales: list[np.ndarray]) -> list[tuple[tuple, np.ndarray, np.ndarray]]:
    """What the documents that one view is sure about teach the other, for the text view and the
    metadata view: entries of the mean document of each label and group of sources, labels,
    and numbers of documents."""
    shared = docs.sparkSession.sparkContext.broadcast((model, scales))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, scales = shared.value
        # The last row takes the documents that no view is sure about.
        sums = [np.zeros((2 * GROUPS + 1, len(view.weights))) for view in (model.content, model.metadata)]
        for batch in batches:
            metadata, first = batch.column(0).flatten().to_numpy().reshape(len(batch), -1), 0
            by_metadata = _sure(model.metadata.margin(_entries(batch.column(0)), len(batch)), scales[1])
            for grams, rows, shares in _text_view(batch.column(1)):
                here = slice(first, first + len(shares))
                first += len(shares)
                by_text = _sure(model.text_margin(grams, rows, shares), scales[0])
                to_text, to_metadata = (np.where(x >= 0, x * GROUPS + metadata[here, 0] % GROUPS, 2 * GROUPS)
                                        for x in (by_metadata[here], by_text))
                count = np.diff(rows)
                sums[0][:, :-SHARES] += np.bincount(
                    np.repeat(to_text << SHAPE_BITS, count) + grams, weights=np.repeat(1 / np.maximum(count, 1), count),
                    minlength=len(sums[0]) << SHAPE_BITS).reshape(len(sums[0]), -1)
                np.add.at(sums[0][:, -SHARES:], to_text, shares)
                np.add.at(sums[1], (to_metadata[:, None], metadata[here]), 1)
        for view, x in enumerate(sums):
            kind, feature = np.nonzero(x[:-1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(kind), view, dtype=np.int32)), pa.array(kind.astype(np.int32)),
                 pa.array(feature.astype(np.int32)), pa.array(x[kind, feature])], ["view", "kind", "feature", "value"])

    found = (docs.select(F.array(*_metadata(docs)), "text")
             .mapInArrow(run, "view int, kind int, feature int, value double")
             .groupBy("view", "kind", "feature").agg(F.sum("value").alias("value"))
             .orderBy("view", "kind", "feature").toPandas())
    shared.unpersist()
    lessons = []
    for view in range(2):
        kind, feature, value = (found.loc[found["view"] == view, x].to_numpy() for x in ("kind", "feature", "value"))
        # Every document has the constant share once, or each of its metadata features.
        once = feature == (1 << SHAPE_BITS) + SHARES - 1 if view == 0 else np.full(len(kind), 1 / len(_metadata(docs)))
        count = np.bincount(kind, weights=value * once, minlength=2 * GROUPS)
        lessons.append(((kind, feature, value / count[kind]), np.arange(2 * GROUPS) // GROUPS, count))
    return lessons


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Co-train on up to `sample` labelled documents, drawn by a hash of their ids, and on all
    others as unlabelled ones; a fifth of the drawn ones calibrates. Unlabelled documents
    weigh at most as much as the labelled ones together. `labels` has doc_id and quality
    (1 good, 0 bad). Unless both labels occur, every document counts as good.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
    drawn = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    rows = (docs.select("doc_id", F.array(*_metadata(docs)).alias("metadata"), "text")
            .join(drawn, "doc_id").select("quality", "metadata", "text")
            .mapInArrow(_sample_features, "quality int, metadata array<int>, features array<int>, shares array<float>").toArrow())
    model = QualityModel()
    quality = rows["quality"].to_numpy()
    fit_rows, held = (np.flatnonzero((np.arange(len(quality)) % 5 == 0) == x) for x in (False, True))
    if min(len(set(quality[fit_rows])), len(set(quality[held]))) < 2:
        return model
    shares = rows["shares"].combine_chunks().flatten().to_numpy().astype(np.float64)
    views = ((model.content, _entries(rows["features"].combine_chunks(), shares)),
             (model.metadata, _entries(rows["metadata"].combine_chunks())))
    others = docs.join(drawn, "doc_id", "left_anti")
    nothing = np.zeros(0, dtype=np.int64)
    lessons = [((nothing, nothing, nothing), nothing, nothing)] * 2
    for step in range(ROUNDS):
        margins = []
        for (view, entries), (taught, taught_labels, count) in zip(views, lessons):
            row, feature, value = _some(entries, fit_rows)
            weights = count * min(1, len(fit_rows) / max(count.sum(), 1))
            view.fit((np.append(row, taught[0] + len(fit_rows)), np.append(feature, taught[1]), np.append(value, taught[2])),
                     np.append(quality[fit_rows], taught_labels), np.append(np.ones(len(fit_rows)), weights))
            margins.append(view.margin(entries, len(quality)))
        if step < ROUNDS - 1:
            lessons = _lessons(others, model, [_calibrate(x[fit_rows, None], quality[fit_rows]) for x in margins])
    model.mixture = _calibrate(np.stack([x[held] for x in margins], axis=1), quality[held])
    return model


def _calibrate(margins: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of the margins and a constant that make `labels` likely (Newton's method)."""
    x = np.column_stack((margins, np.ones(len(labels))))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - chance) - penalty * weights
        weights += np.linalg.solve((x.T * (chance * (1 - chance))) @ x + penalty * np.eye(len(weights)), slope)
    return weights


def _scorer(docs: DataFrame, model: QualityModel):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array, metadata: pa.ListArray) -> np.ndarray:
        model = shared.value
        content = [model.text_margin(*x) for x in _text_view(texts)]
        if not content:
            return np.zeros(0)
        return model.score(np.concatenate(content), model.metadata.margin(_entries(metadata), len(metadata)))
    return scores


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score): the chance that a document is of good quality, from its whole text and
    its source, lang and n_chars. Null counts as empty or as a value of its own. One row per
    row of `docs`.
    """
    scores = _scorer(docs, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores(batch.column(2), batch.column(1)))],
                                             ["doc_id", "score"])
    return docs.select("doc_id", F.array(*_metadata(docs)), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs` that score at least `least`, with all their columns, in one pass."""
    scores, names = _scorer(docs, model), docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, metadata = batch.columns
            rows = pa.RecordBatch.from_arrays(columns, names)
            yield rows.filter(pa.array(scores(columns[names.index("text")], metadata) >= least))
    return docs.select("*", F.array(*_metadata(docs))).mapInArrow(run, docs.schema)
