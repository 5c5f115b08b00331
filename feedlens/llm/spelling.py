"""Spelling variants: words that differ by one letter, found by products of letter counts.

A word is a vector of letter counts. Inserting or deleting a letter changes its squared
distance to another word by one, replacing a letter by two. So the words are sorted into blocks,
NumPy products of two blocks give all squared distances between their words, and only
pairs at most two apart are compared letter by letter.

Blocks hold words of one length. Letters also fall into five classes, and a block's words have the
same number of letters of each class. One edit changes at most two of these numbers by one, so
a block meets only blocks of the same or the next length that are that close. A crowded pair of
lengths and classes is split over tasks by the number of its blocks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.blocks import in_blocks
from feedlens.llm.text import LOWER_BYTES
from feedlens.session import Scratch

WORD = re.compile("[a-zÀ-ÿ]+")
CLASSES = 5
#: Letters share columns of the count vectors, which only makes distances smaller.
COLUMNS = 32
BLOCK_WORDS = 2048
#: Blocks of one key that a task compares with another block.
TASK_BLOCKS = 16
#: Letters compared at once.
COMPARED = 1 << 22
NEAR = "word string, n_near long, best struct<less: long, form: string>"


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to the words of each batch and their counts."""
    for batch in batches:
        found = Counter()
        for text in batch.column(0):
            found.update(WORD.findall((text.as_py() or "").encode().translate(LOWER_BYTES).decode()))
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): the words of all texts, which are runs of Latin letters with A-Z lower-cased."""
    found = docs.select("text").mapInArrow(_counted, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, one after another, and the word that each belongs to."""
    words = words.to_pylist()
    points = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)
    return points, np.repeat(np.arange(len(words)), [len(x) for x in words])


def _classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each word how many letters of each class it has."""
    for batch in batches:
        points, owner = _letters(batch.column(0))
        counts = np.bincount(owner * CLASSES + points % CLASSES, minlength=len(batch) * CLASSES)
        cells = [",".join(map(str, x)) for x in counts.reshape(-1, CLASSES).tolist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.string())], ["word", "n", "cell"])


class _Block:
    """Words of one length: their letters and the counts of their letters."""

    def __init__(self, words: pa.ListScalar, n: pa.ListScalar):
        self.words, self.n = words.values, n.values.to_numpy()
        points, owner = _letters(self.words)
        self.letters = points.reshape(len(self.words), -1)
        counts = np.bincount(owner * COLUMNS + points % COLUMNS, minlength=len(self.words) * COLUMNS)
        # Squared distances must be whole numbers that the type holds exactly.
        kind = np.float32 if self.letters.shape[1] <= 2048 else np.float64
        self.counts = counts.reshape(-1, COLUMNS).astype(kind)


def close_pairs(a: _Block, b: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `a` and of `b` whose words differ by one edit. Words of `b` are as long as those
    of `a`, or one letter longer."""
    squares = [np.einsum("ij,ij->i", x, x) for x in (a.counts, b.counts)]
    products = a.counts @ b.counts.T
    products *= -2
    products += squares[0][:, None]
    products += squares[1]
    i, j = np.nonzero(products <= 2)
    step = max(1, COMPARED // b.letters.shape[1])
    near = [_one_edit(a.letters[i[k:k + step]], b.letters[j[k:k + step]]) for k in range(0, len(i), step)]
    near = np.concatenate([np.zeros(0, dtype=bool), *near])
    return i[near], j[near]


def _one_edit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    length = x.shape[1]
    if length == y.shape[1]:
        return (x != y).sum(axis=1) == 1
    # A letter was inserted into x if all that follows the common start is shifted by one.
    ahead, shifted = x != y[:, :-1], x != y[:, 1:]
    first = np.where(ahead.any(axis=1), ahead.argmax(axis=1), length)
    last = np.where(shifted.any(axis=1), length - 1 - shifted[:, ::-1].argmax(axis=1), -1)
    return last < first


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of blocks (words_a, n_a, words_b, n_b) to the rows of `NEAR`: for each word with near ones
    in the other block, their number and the most frequent of them."""
    for batch in batches:
        for row in range(len(batch)):
            a, b = (_Block(batch.column(k)[row], batch.column(k + 1)[row]) for k in (0, 2))
            i, j = close_pairs(a, b)
            same = a.words.equals(b.words)
            yield from (_best(*x) for x in ([(a, b, i, j)] if same else [(a, b, i, j), (b, a, j, i)]) if len(i))


def _best(a: _Block, b: _Block, i: np.ndarray, j: np.ndarray) -> pa.RecordBatch:
    # Words of a block are sorted, so the smallest row is the first word.
    order = np.lexsort((j, -b.n[j], i))
    i, j = i[order], j[order]
    first = np.flatnonzero(np.append(True, i[1:] != i[:-1]))
    best = pa.StructArray.from_arrays([pa.array(-b.n[j[first]]), b.words.take(pa.array(j[first]))], ["less", "form"])
    return pa.RecordBatch.from_arrays([a.words.take(pa.array(i[first])), pa.array(np.diff(np.append(first, len(i)))), best],
                                      ["word", "n_near", "best"])


def _block_pairs(blocks: DataFrame) -> DataFrame:
    """Each pair of blocks whose words can differ by one edit, once: (words_a, n_a, words_b, n_b)."""
    unit = np.eye(CLASSES, dtype=int)
    swaps = [unit[i] - unit[j] for i, j in permutations(range(CLASSES), 2) if i < j]
    steps = [0 * unit[0], *unit, *swaps]
    counts = F.split("cell", ",").cast("array<int>")
    cells = F.array(*(F.array_join(F.transform(F.zip_with(counts, F.array(*map(F.lit, x.tolist())), lambda p, q: p + q),
                                               lambda p: p.cast("string")), ",") for x in steps))
    parts = blocks.groupBy("cell").agg(F.ceil(F.count("*") / TASK_BLOCKS).cast("int").alias("parts"))
    asked = (blocks.select(F.col("cell").alias("own"), F.col("word").alias("words_a"), F.col("n").alias("n_a"), F.explode(cells).alias("cell"))
             .join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts"))
    dealt = (blocks.join(parts, "cell").withColumn("part", F.pmod(F.xxhash64(F.col("word")[0]), "parts").cast("int"))
             .select("cell", "part", F.col("word").alias("words_b"), F.col("n").alias("n_b")))
    once = (F.col("own") != F.col("cell")) | (F.col("words_a")[0] <= F.col("words_b")[0])
    return asked.join(dealt, ["cell", "part"]).where(once).select("words_a", "n_a", "words_b", "n_b")


def spelling_variants(docs: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Words and the more frequent words that they are variants of.

    Words are runs of Latin letters in the column `text` of `docs`, with A-Z lower-cased, that have
    at least `least_letters` letters and occur `least_count` times in all texts. Two words are near
    if one inserted, deleted or replaced letter makes them equal. The form of a word is its most frequent near
    word (the first in code-point order if several are), if that occurs at least `times` as often.

    Returns one row per word: word, form (or null), root (where following the forms ends), n, n_near
    (number of near words) and form_n. A null or empty text has no words, a text may be of any length, a
    repeated row counts again, and other columns are not read.
    """
    with Scratch(docs.sparkSession, "spelling") as scratch:
        words = scratch.table(word_counts(docs).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)))
        classed = words.mapInArrow(_classed, "word string, n long, cell string")
        blocks = scratch.table(in_blocks(scratch.table(classed), "cell", ["word"], BLOCK_WORDS))
        near = (_block_pairs(blocks).mapInArrow(_compared, NEAR)
                .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best")))
        more = -F.col("best.less") >= times * F.col("n")
        found = scratch.table(words.join(near, "word", "left").select(
            "word", F.when(more, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(more, -F.col("best.less")).alias("form_n")))
        roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")), scratch)
        return scratch.result(found.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """Follow (word, root) to the last root. Each round doubles the steps taken; forms are ever
    more frequent, so there are few."""
    while True:
        later = forms.select(F.col("word").alias("root"), F.col("root").alias("later"))
        forms = scratch.table(forms.join(later, "root", "left"))
        if forms.where("later IS NOT NULL").isEmpty():
            return forms.select("word", "root")
        forms = forms.select("word", F.coalesce("later", "root").alias("root"))
