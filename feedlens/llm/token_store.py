"""Token files compressed by a grammar (Re-Pair), with random access.

A shard holds the token ids of about a million tokens of consecutive documents. Its most
frequent pairs of neighbouring ids are replaced by new symbols, again and again, until no
pair repeats often enough to pay for its rule, which holds the two symbols that a new one
stands for. The stored expansion lengths tell which symbols cover a range of token
positions, so any part of a shard is decoded without the rest.

Stored as Parquet, one row per shard: `part` and `number` order the shards; `doc_ids` and
`doc_tokens` list the documents and their token counts; `first_new` is the first symbol
that isn't a token id; `left` and `right` are the rules of the new symbols in order;
`lengths` their expansion lengths; `symbols` the remaining sequence.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from feedlens.llm import text

SHARD_TOKENS = 1_000_000
#: Replacements that pay for a rule: each saves one number, a rule takes three.
PAYING = 4
KEPT_PIECES = 500_000
#: Letters of the words that a tokenizer's model can encode alone: a-z, and those of Latin-1 with accents.
LETTERS = "".join(chr(x) for x in [*range(0x61, 0x7B), *range(0xDF, 0xF7), *range(0xF8, 0x100)])
IS_WORD = re.compile(rb"(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+").fullmatch
#: Bytes that are letters or digits, and those of punctuation beside which a word can be cut.
IS_PLAIN = np.array([b < 128 and chr(b).isalnum() for b in range(256)])
IS_SIGN = np.array([32 < b < 127 and not chr(b).isalnum() and chr(b) != "|" for b in range(256)])
SHARD = ("part int, number long, tokens long, doc_ids array<long>, doc_tokens array<long>, first_new int, "
         "left array<int>, right array<int>, lengths array<int>, symbols array<int>")


class WordIds:
    """Token ids of pieces of text. Made for tokenizers that drop white space and never join
    letters or digits with punctuation.

    Most pieces are words of letters. Where the tokenizer only lower-cases these and marks
    their ends, its model encodes them without the steps that prepare other text.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.bar, = self._ids([b"|"], b"")
        self.plain, self.accented = Tokenizer(self.tokenizer.model), Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.accented.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix, vocabulary = getattr(self.tokenizer.model, "end_of_word_suffix", None), self.tokenizer.get_vocab()
        self.is_end = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.is_end[[k for token, k in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        has_own = any(x.content.isalpha() for x in self.tokenizer.get_added_tokens_decoder().values())
        self.has_words = not has_own and self._fits(self.plain, LETTERS[:26]) and self._fits(self.accented, LETTERS)
        self._forget()

    def _fits(self, words: Tokenizer, letters: str) -> bool:
        """Whether `words` gives the tokenizer's ids for words of these letters in either case."""
        samples = [x.encode() for x in (*letters, letters, letters[::-1], letters[:26].upper())]
        ids, ends = self._words(samples, words)
        return len(ends) == len(samples) and np.array_equal(ids, self._ids(samples, b" "))

    def _forget(self) -> None:
        """Known pieces are numbered; `starts` and `sizes` give the range of each one in `ids`."""
        self.numbers = defaultdict(count().__next__)
        self.ids = np.zeros(0, dtype=np.int32)
        self.starts = self.sizes = np.zeros(0, dtype=np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, and each text's range of them."""
        if len(self.numbers) > KEPT_PIECES:
            self._forget()
        found, rows = _pieces(data, bounds)
        distinct, known = found.dictionary.to_numpy(zero_copy_only=False), len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct.tolist()), np.int64, len(distinct))
        self._learn(distinct[numbers >= known])
        place = numbers[found.indices.to_numpy()]
        sizes = self.sizes[place]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        return self.ids[np.repeat(self.starts[place] - ends[:-1], sizes) + np.arange(ends[-1])], ends[rows]

    def _learn(self, new: np.ndarray) -> None:
        """Encode pieces that have just been numbered."""
        plain = np.fromiter(map(bytes.isalpha, new), bool, len(new)) & self.has_words
        rest = np.flatnonzero(~plain)
        kinds = np.array([0 if self.has_words and IS_WORD(x) else 2 if b"|" in x else 1 for x in new[rest]], dtype=np.int8)
        starts, sizes = np.zeros((2, len(new)), dtype=np.int64)
        all_ids, total = [self.ids], len(self.ids)
        for chosen, (ids, ends) in (
                (places := np.flatnonzero(plain), self._words(new[places], self.plain)),
                (places := rest[kinds == 0], self._words(new[places], self.accented)),
                (places := rest[kinds == 1], self._others(new[places])),
                (places := rest[kinds == 2], self._with_bars(new[places]))):
            sizes[chosen] = np.diff(ends, prepend=0)
            starts[chosen] = total + ends - sizes[chosen]
            all_ids.append(ids)
            total += len(ids)
        self.ids = np.concatenate(all_ids)
        self.starts, self.sizes = np.concatenate((self.starts, starts)), np.concatenate((self.sizes, sizes))

    def _words(self, words: Sequence[bytes], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of letters, and where each word's ids end."""
        ids = self._ids(words, b" ", tokenizer)
        return ids, np.flatnonzero(self.is_end[ids]) + 1

    def _others(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for pieces without a bar, which are encoded with bars between them."""
        ids = self._ids(pieces, b" | ")
        bars = np.flatnonzero(ids == self.bar)
        return np.delete(ids, bars), bars - np.arange(len(bars))

    def _with_bars(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The same for any pieces, each encoded alone."""
        ids = [self._ids([x], b"") for x in pieces]
        return np.concatenate([np.zeros(0, dtype=np.int32), *ids]), np.cumsum([len(x) for x in ids], dtype=np.int64)

    def _ids(self, pieces: Sequence[bytes], end: bytes, words: Tokenizer | None = None) -> np.ndarray:
        """Ids of pieces with `end` behind each, a few hundred in one call; of lower-cased words with `words`."""
        found = [np.zeros(0, dtype=np.int32)]
        for first in range(0, len(pieces), 200):
            text = (end.join(pieces[first:first + 200]) + end).decode()
            tokenizer, text = (words, text.lower()) if words else (self.tokenizer, text)
            found.append(np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.int32))
        return np.concatenate(found)


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of a block of texts in order, and each text's range of them.

    White space separates pieces. A word is also cut where a letter or digit meets
    punctuation, but not behind an apostrophe, which may belong to the letters after it, nor
    beside a bar, which may belong to a special token.
    """
    gap, sign = text.IS_SPACE[data], IS_SIGN[data]
    plain = IS_PLAIN[data]
    accented = np.zeros(len(data), dtype=bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[1:-1] = gap[:-1] | (plain | accented)[:-1] & sign[1:] | (sign & (data != ord("'")))[:-1] & plain[1:]
    starts[bounds] = True
    starts = starts[:-1] & ~gap
    offsets = np.append(np.flatnonzero(starts[~gap]), len(data) - np.count_nonzero(gap))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                   [None, pa.py_buffer(offsets), pa.py_buffer(data[~gap])])
    return pieces.dictionary_encode(), np.searchsorted(np.flatnonzero(starts), bounds)


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """One set of known pieces for each Python worker."""
    return WordIds(definition)


def _by_pair(symbols: np.ndarray, places: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ascending places ordered by their pairs of symbols (below `most`), and where each pair
    begins. In a run of one symbol, every second pair is left out, as it overlaps the one before."""
    a, b = symbols[places], symbols[places + 1]
    same = np.flatnonzero(a == b)
    run = np.diff(places[same], prepend=-2) > 1
    overlaps = same[(places[same] - np.maximum.accumulate(np.where(run, places[same], 0))) % 2 == 1]
    width, depth = int(most).bit_length(), len(symbols).bit_length()
    codes = a.astype(np.int64)
    codes <<= width
    codes |= b
    if 2 * width + depth < 63:
        # Sorting one number that holds both is much faster than sorting places by pair.
        codes <<= depth
        codes |= places
        codes[overlaps] = np.iinfo(np.int64).max
        codes.sort()
        codes = codes[:len(codes) - len(overlaps)]
        places = codes & ((1 << depth) - 1)
        codes >>= depth
    else:
        codes[overlaps] = np.iinfo(np.int64).max
        order = np.argsort(codes, kind="stable")[:len(codes) - len(overlaps)]
        places, codes = places[order], codes[order]
    return places, np.flatnonzero(np.concatenate(([True], codes[1:] != codes[:-1]))[:len(codes)])


def _apart(a: np.ndarray, b: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Which of some distinct pairs to replace together: no symbol ends one and starts another,
    so that their occurrences never overlap. Each symbol keeps the side it has in its most frequent pair."""
    ranked = np.argsort(counts, kind="stable")
    sides = np.where(a == b, 3, [[1], [2]]).astype(np.int8)
    side = np.zeros(most, dtype=np.int8)
    # Of several values for one symbol, the last stays: that of its most frequent pair.
    side[np.stack((a[ranked], b[ranked]), axis=1).ravel()] = sides[:, ranked].T.ravel()
    return (side[a] == sides[0]) & (side[b] == sides[1])


def compress(symbols: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First new symbol, left and right symbols and expansion length of each rule, and the
    sequence left once no pair in it occurs `PAYING` times.

    A pair that is too rare stays so, since only pairs with new symbols can arise. So each
    round looks only at places (`open`) whose pair is new or was frequent before.
    """
    first_new = int(symbols.max(initial=0)) + 1
    left, right, lengths = [], [], np.ones(first_new, dtype=np.int32)
    symbols = symbols.astype(np.int32)
    open = np.ones(len(symbols), dtype=bool)
    while True:
        places, starts = _by_pair(symbols, np.flatnonzero(open[:-1]), len(lengths))
        counts = np.diff(starts, append=len(places))
        pays = counts >= PAYING
        if not pays.any():
            break
        open[places[np.repeat(~pays, counts)]] = False
        examples = places[starts[pays]]
        a, b = symbols[examples], symbols[examples + 1]
        pays[pays] = chosen = _apart(a, b, counts[pays], len(lengths))
        left.append(a[chosen])
        right.append(b[chosen])
        hits = places[np.repeat(pays, counts)]
        symbols[hits] = np.repeat(len(lengths) + np.arange(len(left[-1])), counts[pays])
        lengths = np.concatenate((lengths, lengths[left[-1]] + lengths[right[-1]]))
        open[hits] = open[np.maximum(hits - 1, 0)] = True
        keep = np.ones(len(symbols), dtype=bool)
        keep[hits + 1] = False
        symbols, open = symbols[keep], open[keep]
    none = [np.zeros(0, dtype=np.int32)]
    return first_new, np.concatenate(left or none), np.concatenate(right or none), lengths[first_new:], symbols


def expand(first_new: int, left: np.ndarray, right: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The token ids that a sequence of symbols stands for."""
    sizes = np.ones(first_new + len(left), dtype=np.int64)
    while not np.array_equal(longer := sizes[left] + sizes[right], sizes[first_new:]):
        sizes[first_new:] = longer
    ends = np.cumsum(sizes[symbols])
    places = ends - sizes[symbols]
    out = np.empty(ends[-1] if len(ends) else 0, dtype=np.int32)
    while len(symbols):
        # A rule's first place is written again by its left symbol.
        out[places] = symbols
        rules = symbols >= first_new
        places, rules = places[rules], symbols[rules] - first_new
        places = np.concatenate((places, places + sizes[left[rules]]))
        symbols = np.concatenate((left[rules], right[rules]))
    return out


def read_range(shard: dict, start: int, end: int) -> np.ndarray:
    """Token ids at positions `start` to `end` (exclusive) of a shard, expanding only the
    symbols that cover them."""
    symbols, first_new = np.asarray(shard["symbols"]), shard["first_new"]
    size = np.ones(len(symbols), dtype=np.int64)
    rules = symbols >= first_new
    size[rules] = np.asarray(shard["lengths"])[symbols[rules] - first_new]
    ends = np.cumsum(size)
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, end, side="left") + 1
    ids = expand(first_new, np.asarray(shard["left"]), np.asarray(shard["right"]), symbols[first:last])
    skip = start - (int(ends[first - 1]) if first else 0)
    return ids[skip:skip + end - start]


def _one_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int) -> None:
    """Encode every whole text and write all ids to `path`, in ascending order of doc_id.

    `definition` is the content of a tokenizers file. Each document gets `end_id` after its
    ids. Null texts count as empty; documents without doc_id come first; rows that repeat a
    doc_id are stored one after another.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(definition)
        part, number, doc_ids, ids, sizes = 0, 0, [], [], []

        def shard() -> pa.RecordBatch:
            values = np.concatenate(ids)
            first_new, *columns = compress(values)
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number]), pa.array([len(values)]),
                 _one_list(pa.concat_arrays(doc_ids)), _one_list(pa.array(np.concatenate(sizes))),
                 pa.array([first_new], pa.int32()), *(_one_list(pa.array(x)) for x in columns)],
                ["part", "number", "tokens", "doc_ids", "doc_tokens", "first_new", "left", "right", "lengths", "symbols"])

        for batch in batches:
            for first, end, data, bounds in text.blocks(batch.column(1)):
                part = batch.column(2)[0].as_py()
                found, rows = known.encode(data, bounds)
                doc_ids.append(batch.column(0)[first:end])
                ids.append(np.insert(found, rows[1:], end_id))
                sizes.append(np.diff(rows) + 1)
                if sum(map(len, ids)) >= SHARD_TOKENS:
                    yield shard()
                    number, doc_ids, ids, sizes = number + 1, [], [], []
        if doc_ids:
            yield shard()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
     .mapInArrow(run, SHARD).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a token store: doc_id, start (tokens of all documents before it),
    n_tokens and ids (little-endian unsigned 32-bit integers)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                shard = {name: batch.column(name)[k] for name in batch.schema.names}
                left, right, symbols = (shard[x].values.to_numpy() for x in ("left", "right", "symbols"))
                ids = expand(shard["first_new"].as_py(), left, right, symbols)
                sizes = shard["doc_tokens"].values.to_numpy()
                ends = np.cumsum(sizes)
                texts = [ids[a:b].tobytes() for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [shard["doc_ids"].values, pa.array(ends - sizes + shard["before"].as_py()), pa.array(sizes),
                     pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.schema(SHARD).parquet(path)
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "number", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return (shards.join(F.broadcast(starts), ["part", "number"])
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary"))
