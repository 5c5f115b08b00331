"""Each corpus operator against a brute-force version, on small and odd tables."""

import json
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from feedlens.llm import (embeddings, exact_duplicates, language, mixture, near_duplicates, pieces, quality, secrets,
                          token_store, toxicity)
from feedlens.llm.queries import tokenizer_file

WORD = re.compile("[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


@pytest.fixture(scope="module")
def labels(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "labels.parquet"))


def _components(ids, links):
    root = {x: x for x in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in ids}


def _shingles(text, width):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("table", "width", "percent"), [("documents", 3, 85), ("odd_docs", 5, 80)])
def test_near_duplicates_match_all_pairs(request, table, width, percent):
    docs = request.getfixturevalue(table)
    sets = {x.doc_id: _shingles(x.text, width) for x in docs.collect() if x.doc_id is not None}
    links = [(a, b) for a, b in combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = _components(sets, links)
    found = near_duplicates.near_duplicates(docs, width, percent).collect()
    assert len(found) == docs.count()
    for x in found:
        if x.doc_id is None:
            assert x.component_id is None and x.kept
        else:
            assert (x.n_shingles, x.component_id, x.kept) == (len(sets[x.doc_id]), expected[x.doc_id], x.doc_id == expected[x.doc_id])


@pytest.mark.parametrize("table", ["documents", "odd_docs"])
def test_exact_duplicates_match_grouping(request, table):
    docs = request.getfixturevalue(table)
    groups = defaultdict(list)
    for x in docs.collect():
        groups[hashlib.sha256((x.text or "").translate(LOWER).encode()).hexdigest()].append(x.doc_id)
    found = exact_duplicates.exact_duplicates(docs).collect()
    assert Counter((x.doc_id, x.text_sha256) for x in found) == Counter((i, k) for k, ids in groups.items() for i in ids)
    for x in found:
        ids = groups[x.text_sha256]
        keep = max((i for i in ids if i is not None), default=None)
        assert (x.keep_id, x.group_size, x.kept) == (keep, len(ids), x.doc_id == keep)


def test_perfect_hash_gives_each_digest_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    found = exact_duplicates.slots(digests, exact_duplicates.perfect_hash(digests))
    assert sorted(found) == list(range(5000))


@pytest.mark.parametrize("table", ["documents", "odd_docs"])
def test_mixture_reaches_its_targets(request, table):
    docs = request.getfixturevalue(table)
    found = mixture.mix_sources(docs).collect()
    sizes = Counter((x.doc_id, len(WORD.findall(x.text or ""))) for x in docs.collect())
    assert Counter((x.doc_id, x["size"]) for x in found) == sizes
    total = sum(x["size"] for x in found)
    assert sum({x.target: x.target for x in found}.values()) <= total * 1.001
    assert sum(x.taken for x in found) <= total
    assert all(x.taken == x.copies * x["size"] and x.copies <= 3 for x in found)
    assert sorted(map(str, found)) == sorted(map(str, mixture.mix_sources(docs).collect()))


def test_source_targets_share_what_small_sources_leave(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 500), ("c", 390), (None, 100)], "source string, source_size long")
    found = {x.source: x.target for x in mixture.source_targets(sizes, (5, 2, 1), 3).collect()}
    assert found == pytest.approx({"a": 30, "b": 2 * 670 / 3, "c": 670 / 3, None: 300})


@pytest.mark.parametrize("table", ["documents", "odd_docs"])
def test_pieces_equal_the_library(request, table):
    docs, model = request.getfixturevalue(table), tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected = Counter((x.doc_id, tuple(library.encode(x.text or "") + [library.eos_id()])) for x in docs.collect())
    found = pieces.decode_documents(pieces.encode_documents(docs, model), model).collect()
    assert Counter((x.doc_id, tuple(x.ids)) for x in found) == expected
    assert all(x.text == library.decode(x.ids) for x in found)


@pytest.mark.parametrize("table", ["documents", "odd_docs"])
def test_token_files_round_trip(request, spark, tmp_path, table):
    docs, definition = request.getfixturevalue(table), tokenizer_file("word_bpe_49k.json").decode()
    library, start = Tokenizer.from_str(definition), 0
    token_store.write_tokens(docs, f"file://{tmp_path}/tokens", definition, 1)
    found = sorted(token_store.read_tokens(spark, f"file://{tmp_path}/tokens").collect(), key=lambda x: x.start)
    expected = sorted(docs.select("doc_id", "text").collect(), key=lambda x: (x.doc_id is not None, x.doc_id))
    assert len(found) == len(expected)
    for x, doc in zip(found, expected):
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        assert (x.doc_id, x.start, x.n_tokens, zlib.crc32(x.ids)) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("change", [
    None, lambda x: x["normalizer"]["normalizers"].pop(), lambda x: x["model"].update(end_of_word_suffix=None),
    lambda x: x["added_tokens"][0].update(content="the")])
def test_words_encoded_by_the_model_alone_equal_the_library(change):
    definition = json.loads(tokenizer_file("word_bpe_49k.json"))
    if change:
        change(definition)
    definition = json.dumps(definition)
    # Made-up texts.
    texts = ["The théâtre's ÉTÉ, don't we'll 'tis STRASSE Straße", "", "a|b <|endoftext|> <|EndOfText|> x1y22 é e\u0301 H\u0331",
             "Ünder×über÷all naïve-ÿ Þorn ŸES другие слова 漢字 µm ªº", "there other bathe The the"]
    raw = [x.encode() for x in texts]
    known, library = token_store.WordIds(definition), Tokenizer.from_str(definition)
    assert known.has_words == (change is None)
    for _ in range(2):
        ids, rows = known.encode(np.frombuffer(b"".join(raw), dtype=np.uint8), np.cumsum([0, *map(len, raw)]))
        assert [ids[a:b].tolist() for a, b in zip(rows, rows[1:])] == [library.encode(x, add_special_tokens=False).ids for x in texts]


def test_reading_token_files_moves_no_shard(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    token_store.write_tokens(docs, f"file://{tmp_path}/tokens", tokenizer_file("word_bpe_49k.json").decode(), 1)
    # As for tables too large to be sent to every task.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = token_store.read_tokens(spark, f"file://{tmp_path}/tokens")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_pairs_are_found_alike_in_large_vocabularies():
    symbols = np.random.default_rng(5).integers(0, 6, 3_000).astype(np.int32)
    few, many = (token_store._by_pair(symbols, np.arange(len(symbols) - 1), most) for most in (6, 1 << 30))
    assert all(np.array_equal(a, b) for a, b in zip(few, many))


def test_a_range_of_a_shard_decodes_alone():
    rng = np.random.default_rng(3)
    ids = rng.integers(0, 900, (10, 4))[rng.integers(0, 10, 5_000)].ravel().astype(np.int32)
    first_new, left, right, lengths, symbols = token_store.compress(ids)
    shard = {"first_new": first_new, "left": left, "right": right, "lengths": lengths, "symbols": symbols}
    assert len(symbols) < len(ids) / 2
    for a, b in ((0, 1), (17, 4321), (19_999, 20_000), (0, 20_000)):
        assert (token_store.read_range(shard, a, b) == ids[a:b]).all()


def test_a_rarely_copied_passage_becomes_one_symbol():
    rng = np.random.default_rng(4)
    passage, others = rng.permutation(500), 500 + rng.permutation(20_000).reshape(5, -1)
    ids = np.concatenate([np.concatenate((x, passage)) for x in others]).astype(np.int32)
    first_new, left, right, lengths, symbols = token_store.compress(ids)
    assert len(symbols) == others.size + 5 and lengths.max() == 500
    assert (token_store.expand(first_new, left, right, symbols) == ids).all()


@pytest.mark.parametrize("kinds", [1, 2, 5, 300])
def test_no_pair_that_pays_for_a_rule_is_left(kinds):
    ids = np.random.default_rng(kinds).integers(0, kinds, 5_000).astype(np.int32)
    first_new, left, right, _, symbols = token_store.compress(ids)
    pairs = Counter((a, b) for a, b in zip(symbols.tolist(), symbols[1:].tolist()) if a != b)
    assert max(pairs.values(), default=0) < token_store.PAYING
    assert (token_store.expand(first_new, left, right, symbols) == ids).all()


def test_secrets_equal_a_full_search(spark, documents):
    # Made-up credentials.
    extra = [(-1, 'Token = "abcdef1" api_key:xyz SECRET: q1w2e3r4'), (-2, "AKIA" + "Z" * 16 + " AKIAQ " + "ab12" * 6), (-3, None),
             (-4, "ghp_" + "a1" * 20 + " ſecret=abcdefgh")]
    docs = documents.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    texts = dict(docs.collect())
    for x in secrets.find_secrets(docs).collect():
        expected = sorted((m.start(), k, m.end()) for k, rule in enumerate(secrets.RULES)
                          for m in re.finditer(rule.pattern, texts[x.doc_id] or "", re.ASCII)
                          if len(m[rule.group]) >= rule.least)
        assert [(y.start, y.kind, y.end) for y in x.spans] == [(a, secrets.RULES[k].kind, b) for a, k, b in expected]


def test_trigram_queries_hold_what_every_match_has():
    assert secrets.trigram_query("[0-9a-f]{24,}") == []
    assert secrets.trigram_query("AKIA[A-Z]+") == [{"akia"}]
    assert secrets.trigram_query("(?i)(foo|bars?)=x*tail") == [{"foo=", "bar=", "bars="}, {"tail"}]


def test_languages_of_held_out_documents(documents, odd_docs):
    fold = language.fold("doc_id", 4)
    filters = language.learn_languages(documents.where(fold != 2))
    known = dict(documents.where(fold == 2).select("doc_id", "lang").collect())
    found = {x.doc_id: x.lang_pred for x in language.identify_languages(documents, filters).collect()}
    assert np.mean([found[k] == lang for k, lang in known.items()]) > 0.97
    odd = {x.doc_id: x for x in language.identify_languages(odd_docs, filters).collect()}
    assert [odd[k].lang_pred for k in (4, 5, 8)] == ["und"] * 3 and odd[1].lang_pred != "und"


def test_a_language_with_one_text_is_found(spark, documents):
    rare = [(-1, "La rapida bruna vulpo saltas super la maldiligenta hundo kaj kuras al la granda arbaro", "eo")]
    known = documents.select("doc_id", "text", "lang").union(spark.createDataFrame(rare, "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(-2, "La hundo kuras super la bruna arbaro kaj la vulpo saltas")], "doc_id long, text string")
    assert language.identify_languages(asked, language.learn_languages(known)).first().lang_pred == "eo"


def test_toxicity_of_held_out_documents(documents, labels, odd_docs):
    fold = language.fold("doc_id", 3)
    model = toxicity.learn_toxicity(documents, labels.where(fold != 1))
    truth = dict(labels.where(fold == 1).select("doc_id", "toxic").collect())
    found = {x.doc_id: x for x in toxicity.score_toxicity(documents, model).collect()}
    guess = np.array([found[k].score >= 0.7 for k in truth])
    real = np.array(list(truth.values())) == 1
    assert guess[~real].mean() < 0.02 and guess[real].mean() > 0.6
    assert all(found[k].sentences for k, hit in zip(truth, guess) if hit)
    assert all(x.score == 0 for x in toxicity.score_toxicity(odd_docs, model).collect() if x.doc_id in (4, 5, 8))


def test_quality_of_held_out_documents(documents, labels, odd_docs):
    fold = language.fold("doc_id", 3)
    model = quality.learn_quality(documents, labels.where(fold != 1))
    truth = dict(labels.where(fold == 1).select("doc_id", "quality").collect())
    found = dict(quality.score_quality(documents, model).collect())
    assert np.mean([(found[k] >= 0.5) == (good == 1) for k, good in truth.items()]) > 0.95
    assert quality.keep_good(odd_docs, model).columns == odd_docs.columns


def test_quality_learns_from_every_unlabelled_document(spark):
    """A source that no label covers is known as bad from the texts of its documents."""
    def text(good, k):
        return f"The council met on day {k} and agreed to mend the old bridge." if good else f"$$$ WIN {k} WIN $$$ !!! " * 3

    rows = [(k, text(k % 2, k), "seen") for k in range(200)] + [(k, text(0, k), "unseen") for k in range(200, 300)]
    docs = spark.createDataFrame([(*x, "en", 60) for x in rows], "doc_id long, text string, source string, lang string, n_chars int")
    labels = spark.createDataFrame([(k, k % 2) for k in range(200)], "doc_id long, quality int")
    model = quality.learn_quality(docs, labels)
    source, = docs.where("source = 'unseen'").select(quality._metadata(docs)[0]).first()
    assert model.metadata.weights[source] < -0.1


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(40, 32))
    near = np.concatenate([base + rng.normal(size=base.shape) * 0.12 for _ in range(5)] + [base[:5], base[:5]])
    rows = [(k, x.tolist(), int(k % 40 % 3)) for k, x in enumerate(near)]
    bad = [(900, None, 1), (901, [0.0] * 32, 1), (902, [None] + [1.0] * 31, 1), (903, [float("nan")] * 32, 1),
           (904, near[0].tolist(), None), (905, [1.0, 2.0], 0), (None, near[0].tolist(), 0)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>, label int")
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(len(near)), 2) if rows[a][2] == rows[b][2] and unit[a] @ unit[b] >= 0.98]
    count = Counter(x for pair in links for x in pair)
    expected = _components(range(len(near)), links)
    found = {x.vec_id: x for x in embeddings.near_embeddings(table).collect()}
    assert len(found) == len(rows) + len(bad)
    assert sum(found[k].n_links for k in range(len(near))) >= 0.98 * sum(count.values())
    assert all(found[k].n_links <= count[k] for k in range(len(near)))
    assert np.mean([found[k].component_id == expected[k] for k in range(len(near))]) > 0.98
    assert all(found[k].n_links == 0 and found[k].kept for k in (900, 901, 902, 903, 904, 905, None))


@pytest.mark.parametrize("kind", ["one group", "one group only", "shared mean"])
def test_embedding_links_on_uneven_data(spark, kind):
    """One group of near copies that holds 90% or all of the vectors, and unrelated vectors that point the same way."""
    rng = np.random.default_rng(8)
    base = rng.normal(size=(150, 64)) + (24 / 8 if kind == "shared mean" else 0)
    first = rng.normal(size=64)
    copies = np.repeat(base, 3, axis=0) if kind == "shared mean" else np.tile(first, (1500 if kind == "one group only" else 1350, 1))
    near = copies + rng.normal(size=copies.shape) * (0.11 * np.linalg.norm(copies, axis=1, keepdims=True) / 8)
    near = near if kind == "one group only" else np.concatenate([near, base])
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & ~np.eye(len(unit), dtype=bool)
    table = spark.createDataFrame([(k, x.tolist(), 1) for k, x in enumerate(near)], "vec_id long, embedding array<double>, label int")
    found = {x.vec_id: x for x in embeddings.near_embeddings(table).collect()}
    count = np.array([found[k].n_links for k in range(len(near))])
    assert (count <= links.sum(axis=1)).all() and count.sum() >= 0.98 * links.sum() > 0


def test_only_vectors_with_near_copies_are_compared(spark, monkeypatch):
    """Vectors without a near copy don't follow their codes to the tables."""
    def linked(least):
        def bytes_added(batch):
            seen.add(batch.nbytes)
            return batch

        return lambda batches: run(least)(map(bytes_added, batches))

    run, seen = embeddings._linked, spark.sparkContext.accumulator(0)
    monkeypatch.setattr(embeddings, "_linked", linked)
    vectors = np.random.default_rng(3).normal(size=(6000, 32))
    vectors[:20] = vectors[20:40] + 0.01
    table = spark.createDataFrame([(k, x.tolist(), 1) for k, x in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    assert embeddings.near_embeddings(table).where("n_links = 1").count() == 40
    assert 0 < seen.value < vectors.nbytes / 2


@pytest.mark.parametrize("crowd", [3, 40, 1000])
def test_close_codes_across_batches(monkeypatch, crowd):
    """Buckets that go on over several batches, and crowded ones, lose no pair of close codes."""
    monkeypatch.setattr(embeddings, "CROWD", crowd)
    rng = np.random.default_rng(1)
    buckets, codes = np.sort(rng.integers(0, 12, 300) ** 2), rng.integers(0, 4096, (300, 5)).astype(np.int16)
    codes[::7] = codes[3]
    rows = pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(np.arange(300)), pa.array(list(codes), pa.list_(pa.int16()))], ["bucket", "id", "chunks"])
    found = {x for batch in embeddings._close(12)(rows.slice(k, 11) for k in range(0, 300, 11)) for x in batch["id"].to_pylist()}
    differ = np.bitwise_count(codes[:, None] ^ codes[None]).sum(axis=2) + 99 * (buckets[:, None] != buckets) + 99 * np.eye(300, dtype=int)
    close = set(np.flatnonzero((differ <= 12).any(axis=1)))
    assert close <= found and (crowd < 1000 or close == found)
