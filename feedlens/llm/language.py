"""Language identification by Bloom filters whose slots are bit masks of languages.

A filter slot has one bit for each language, so a single look-up of an n-gram returns all
languages that contain it. A text's n-grams are counted for each language; the count is
corrected for the share of n-grams that hit the language's bits by chance, and the largest
one decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm import text

GRAM = 4
HASHES = 2
SAMPLE = 1_000
COMMON = 0.02
SLOTS_PER_GRAM = 16
UNKNOWN = "und"


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """64-bit hashes of all `GRAM`-byte runs of lower-cased letters, with a space for
    everything between words, and each text's range of them, block by block."""
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    plain = pc.replace_substring_regex(lowered, r"\P{L}+", " ")
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    for _, _, data, bounds in text.blocks(pc.binary_join_element_wise(empty, plain, empty, space)):
        codes = np.zeros(max(0, len(data) - GRAM + 1), dtype=np.uint64)
        for k in range(GRAM):
            codes = codes << np.uint64(8) | data[k:k + len(codes)]
        inside = np.ones(len(codes) + GRAM, dtype=bool)
        for k in range(1, GRAM):
            inside[np.maximum(bounds[1:] - k, 0)] = False
        inside = inside[:len(codes)]
        yield text.mix(codes[inside]), np.concatenate(([0], np.cumsum(inside)))[np.minimum(bounds, len(codes))]


def _distinct_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, text) to (lang, grams): the distinct n-gram hashes of each text."""
    for batch in batches:
        if len(batch):
            sets = [text.distinct(grams[a:b]).view(np.int64) for grams, rows in _grams(batch.column(1))
                    for a, b in zip(rows[:-1], rows[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["lang", "grams"])


class LanguageFilters:
    """Bit-sliced Bloom filters: `masks` has a word for every 64 languages and slot."""

    def __init__(self, grams: dict[str, np.ndarray]):
        self.languages = list(grams)
        size = max(64, SLOTS_PER_GRAM * sum(map(len, grams.values())))
        self.masks = np.zeros((len(grams) // 64 + 1, size), dtype=np.uint64)
        for k, found in enumerate(grams.values()):
            for slot in self._slots(found):
                self.masks[k // 64, slot] |= np.uint64(1 << k % 64)
        self.chance = np.array([self._bit(self.masks, k).mean() ** HASHES for k in range(len(grams))])

    def _slots(self, grams: np.ndarray) -> list[np.ndarray]:
        size = np.uint64(self.masks.shape[1])
        return [((grams >> np.uint64(32 * k)) & np.uint64(0xFFFFFFFF)) % size for k in range(HASHES)]

    @staticmethod
    def _bit(masks: np.ndarray, k: int) -> np.ndarray:
        return (masks[k // 64] >> np.uint64(k % 64)) & np.uint64(1)

    def shares(self, grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Corrected share of each text's n-grams that each language contains."""
        masks = np.bitwise_and.reduce([self.masks[:, slot] for slot in self._slots(grams)])
        count = np.maximum(np.diff(rows), 1)
        hits = [np.diff(np.concatenate(([0], np.cumsum(self._bit(masks, k), dtype=np.int64)))[rows]) / count
                for k in range(len(self.languages))]
        return np.maximum((np.array(hits).T - self.chance) / np.maximum(1 - self.chance, 1e-9), 0)


def learn_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageFilters:
    """Filters of the n-grams that at least `COMMON` of a language's texts contain, and two
    of them unless it has only one.

    Learns from up to `sample` texts of each non-null `lang` value, drawn by a hash of
    their ids. The filters' size follows the number of those n-grams.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang")
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    rate = {x["lang"]: x["count"] for x in known.groupBy("lang").count().collect()}
    if not rate:
        return LanguageFilters({})
    within = F.create_map(*(F.lit(x) for lang, n in rate.items() for x in (lang, min(1 << 20, (sample << 20) // n + 1))))
    texts = docs.where(F.col("text").isNotNull() & (bucket < within[F.col("lang")])).select("lang", "text")
    grams = (texts.mapInArrow(_distinct_grams, "lang string, grams array<long>")
             .select("lang", F.explode("grams").alias("gram")).groupBy("lang", "gram").agg(F.count("*").alias("texts")))
    least = F.create_map(*(F.lit(x) for lang, n in rate.items() for x in (lang, max(min(2.0, n), COMMON * min(n, sample)))))
    common = grams.where(F.col("texts") >= least[F.col("lang")]).select("lang", "gram").toPandas()
    by_size = sorted(rate, key=lambda lang: (-rate[lang], lang))
    return LanguageFilters({lang: common.gram[common.lang == lang].to_numpy().view(np.uint64) for lang in by_size})


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """(doc_id, lang_pred, score) of every whole text.

    `score` is the decided language's part of all languages' corrected shares. A text that is
    null or has no letter is `und` with score 0, and so is every text if no language was
    learned. A text that no language fits gets the most frequent one with score 0. Ties go
    to the more frequent language. One row per row of `docs`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*filters.languages, UNKNOWN], dtype=object)
        for batch in batches:
            if not len(batch):
                continue
            texts = batch.column(1)
            best, score = np.full(len(batch), len(names) - 1), np.zeros(len(batch))
            if filters.languages:
                shares = np.concatenate([filters.shares(*x) for x in _grams(texts)])
                spoken = pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                best[spoken] = shares.argmax(axis=1)[spoken]
                score[spoken] = (shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12))[spoken]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["doc_id", "lang_pred", "score"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold for held-out tests, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds
