"""The pair tests of the prefix table against plain merging."""

import os
import random

import pytest

from feedlens.llm.pieces import PieceEncoder


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceEncoder(file.read())


def merged(score, text):
    parts = list(text)
    while True:
        found = [(-score[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in score]
        if not found:
            return parts
        _, k = min(found)
        parts[k:k + 2] = [parts[k] + parts[k + 1]]


def test_pairs_fit_when_plain_merging_keeps_them_apart(encoder):
    pieces, choose = sorted(encoder.ids), random.Random(5)
    pairs = [(choose.choice(pieces), choose.choice(pieces)) for _ in range(3000)]
    # Both halves of a piece mostly merge; repeated letters have ties.
    pairs += [(x[:k], x[k:]) for x in choose.sample(pieces, 1000) for k in range(len(x)) if x[k:] in encoder.ids
              and (not k or x[:k] in encoder.ids)]
    pairs += [(a * m, a * n) for a in "aeos" for m in range(1, 5) for n in range(1, 5)
              if a * m in encoder.ids and a * n in encoder.ids]
    results = [encoder.compatible(a, b) for a, b in pairs]
    assert results == [merged(encoder.score, a + b) == [x for x in (a, b) if x] for a, b in pairs]
    assert True in results and False in results


def test_words_keep_their_ids_when_known_ones_are_dropped(encoder, monkeypatch):
    monkeypatch.setattr("feedlens.llm.pieces.KEPT_WORDS", 3)
    monkeypatch.setattr("feedlens.llm.pieces.KEPT_PAIRS", 5)
    text = "one two  three four one five six two aaaa seven one naïve 東京 two"
    expected = encoder.library.encode(text)
    for _ in range(3):
        assert list(memoryview(encoder.encode(text)).cast("i")) == expected
