"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm import spelling

SCHEMA = "doc_id long, text string, word string, n long"


def _one_edit(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def _expected(counts, times=5):
    forms = {}
    for word, n in counts.items():
        near = [x for x in counts if x != word and abs(len(x) - len(word)) < 2 and _one_edit(word, x)]
        form = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[word] = (form if form and counts[form] >= times * n else None, len(near))
    rows = set()
    for word, (form, near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows.add((word, form, root, counts[word], near, counts[form] if form else None))
    return rows


def test_variants_match_all_pairs(spark):
    choose = random.Random(3)
    words = {"".join(choose.choice("aeé") for _ in range(choose.randint(5, 8))) for _ in range(250)}
    # Made-up chain of rarer and rarer forms, in words too long for small number types.
    words = {x: choose.choice([4, 5, 6, 30, 200]) for x in words} | {"b" * 3000: 125, "b" * 3001: 25, "b" * 3002: 5}
    text = [x for word, n in words.items() for x in [word] * n]
    choose.shuffle(text)
    rows = [(k, " ".join(text[k::40]).replace("a", "A"), None, 1) for k in range(40)]
    rows += [(None, None, "x", None), (1, "", None, None), (1, " 12 -\n", None, None)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, SCHEMA))
    counts = {x: n for x, n in words.items() if len(x) >= 6 and n >= 5}
    assert set(map(tuple, found.collect())) == _expected(counts)
    assert {x.root for x in found.where("word LIKE 'bbb%'").collect()} == {"b" * 3000}


def test_crowded_blocks_are_split(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 3)
    monkeypatch.setattr(spelling, "TASK_BLOCKS", 2)
    words = ["".join("fk"[k >> b & 1] for b in range(7)) for k in range(128)]
    docs = spark.createDataFrame([(k, " ".join(words), None, None) for k in range(5)], SCHEMA)
    found = spelling.spelling_variants(docs).collect()
    assert {x.word: x.n_near for x in found} == dict.fromkeys(words, 7)


def test_no_words(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert spelling.spelling_variants(docs).count() == 0


@pytest.mark.parametrize(("x", "y"), [("abcdef", "abcdeef"), ("abcdef", "xabcdef"), ("abcdef", "abcdefx"), ("aaaaaa", "aaaaaaa"),
                                      ("abcdef", "abcxedf"), ("abcdef", "fabcdeg"), ("abcdef", "abcdex"), ("abcdef", "bacdef")])
def test_pairs_of_two_words(x, y):
    a, b = (spelling._Block(pa.scalar([w], pa.list_(pa.string())), pa.scalar([1], pa.list_(pa.int64()))) for w in (x, y))
    assert len(spelling.close_pairs(a, b)[0]) == _one_edit(x, y)
    assert Counter(np.concatenate(spelling.close_pairs(a, b)).tolist()).get(0, 0) in (0, 2)
