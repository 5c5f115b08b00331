"""Secrets in texts: an inverted index of trigrams picks the texts that a rule can match.

Each rule's expression is turned into a condition that every match fulfils: an AND over
clauses, each an OR over literal texts, each an AND over the text's trigrams. The postings of
these trigrams, built for each batch of documents, are combined into the rule's candidates,
and only those are searched with the expression. A rule without mandatory trigrams scans all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedlens.llm import text

MOST_LITERALS = 64
SPANS = "doc_id long, spans array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def _literals(node) -> set[str] | None:
    """All texts that a parsed node can match, if they are few."""
    kind, value = node
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(x[0] is op.LITERAL for x in value):
        return {chr(x[1]).lower() for x in value}
    if kind is op.SUBPATTERN:
        return _joined(value[-1])
    if kind is op.BRANCH:
        parts = [_joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[1] <= 2:
        once = _joined(value[2])
        return once and {"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)}
    return None


def _joined(nodes) -> set[str] | None:
    found = {""}
    for node in nodes:
        more = _literals(node)
        if more is None or len(found) * len(more) > MOST_LITERALS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[set[str]]:
    """Clauses that each match fulfils: one of the clause's lower-case texts is in it."""
    clauses, run = [], {""}
    for node in [*parser.parse(pattern), (op.ANY, None)]:
        more = _literals(node)
        if more is not None and len(run) * len(more) <= MOST_LITERALS:
            run = {a + b for a in run for b in more}
            continue
        if min(map(len, run)) >= 3:
            clauses.append(run)
        run = more or {""}
    return clauses


class TrigramIndex:
    """Finds the rows of a block of texts that can match each rule."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.queries = [trigram_query(x.pattern) for x in rules]
        grams = sorted({g for q in self.queries for clause in q for x in clause for g in _trigrams(x)})
        self.place = {g: k for k, g in enumerate(grams)}
        self.table = np.full(1 << 24, -1, dtype=np.int16)
        self.table[[int.from_bytes(g, "big") for g in grams]] = np.arange(len(grams))

    def candidates(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """For each rule, whether each row is a candidate."""
        low = text.LOWER[data].astype(np.int32)
        found = self.table[low[:-2] << 16 | low[1:-1] << 8 | low[2:]] if len(low) > 2 else np.zeros(0, np.int16)
        at = np.flatnonzero(found >= 0)
        row = np.searchsorted(bounds, at, side="right") - 1
        inside = at + 3 <= bounds[row + 1]
        postings = np.zeros((len(self.place), len(bounds) - 1), dtype=bool)
        postings[found[at[inside]], row[inside]] = True
        return [np.logical_and.reduce(
            [np.logical_or.reduce([postings[[self.place[g] for g in _trigrams(x)]].all(axis=0) for x in clause])
             for clause in query] or [np.ones(len(bounds) - 1, dtype=bool)]) for query in self.queries]


def _trigrams(literal: str) -> set[bytes]:
    raw = literal.encode()
    return {raw[k:k + 3] for k in range(len(raw) - 2)}


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) of every whole text: kind, start and end (exclusive) in characters.

    Matches of a rule are the leftmost ones that don't overlap; those that are too short are
    then dropped. Spans are ordered by start, then by the rules' order. Null texts have none.
    Ignoring case concerns ASCII letters only. One row per row of `docs`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = TrigramIndex(rules)
        patterns = [re.compile(x.pattern, re.ASCII) for x in rules]
        for batch in batches:
            for first, end, data, bounds in text.blocks(batch.column(1)):
                texts = batch.column(1).slice(first, end - first)
                spans: list[list] = [[] for _ in range(end - first)]
                for k, rows in enumerate(index.candidates(data, bounds)):
                    rule, pattern = rules[k], patterns[k]
                    for row in np.flatnonzero(rows).tolist():
                        spans[row] += [(m.start(), k, m.end()) for m in pattern.finditer(texts[row].as_py() or "")
                                       if m.end(rule.group) - m.start(rule.group) >= rule.least]
                found = [[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(x)] for x in spans]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(found, pa.list_(pa.struct(
                        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))], ["doc_id", "spans"])
    return docs.select("doc_id", "text").mapInArrow(run, SPANS)
