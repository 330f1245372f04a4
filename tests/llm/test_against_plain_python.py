"""Jobs over whole tables against slow, plain versions of what they promise."""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from math import floor, isfinite, log10

import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from wirescreen.llm import class_lm, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r for r in queries.documents(spark, folder).collect()}


def rows(df, key="doc_id"):
    found = df.collect()
    assert len({r[key] for r in found}) == len(found)
    return {r[key]: r for r in found}


def plain_ids(name, text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [[*e.ids, end] for e in tokenizer.encode_batch([t or "" for t in text], add_special_tokens=False)]


def crc(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def test_stored_tokens(spark, folder, docs):
    got, start = rows(queries.token_file_digests(spark, folder)), 0
    for key, ids in zip(sorted(docs), plain_ids("word_bpe_49k.json", [docs[k].text for k in sorted(docs)], 1)):
        assert (got[key].start, got[key].n_tokens, got[key].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    assert len(got) == len(docs)


def test_packed_sequences(spark, folder, docs):
    pieces = queries.packed_sequences(spark, folder).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for key, ids in zip(docs, plain_ids("byte_bpe_50k.json", [d.text for d in docs.values()], 0)):
        own = sorted(by_doc[key], key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(-(-len(ids) // 2048)))
        assert all(p.length == 2048 for p in own[1:]) and sum(p.length for p in own) == len(ids)
        for p in own:
            assert p.ids_crc32 == crc(ids[p.start : p.start + p.length])
    for held in by_sequence.values():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048
    assert len(by_sequence) <= 1.03 * sum(p.length for p in pieces) / 2048 + 1


def test_quality_measures(spark, folder, docs):
    got = rows(queries.quality_verdicts(spark, folder))
    assert set(got) == set(docs)
    for key, d in docs.items():
        text = d.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert tuple(got[key])[1:7] == want
        assert not (failed and got[key].kept)


def test_source_mix(spark, folder, docs):
    got = rows(queries.source_mix(spark, folder))
    size = {k: len(WORD.findall(d.text or "")) for k, d in docs.items()}
    total = Counter()
    for k, d in docs.items():
        total[d.source] += size[k]
    names = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, budget, open_ = {}, 1.5 * sum(total.values()), set(names)
    while open_:
        level = budget / sum(weight[s] for s in open_)
        above = {s for s in open_ if weight[s] * level > 2 * total[s]}
        if not above:
            target |= {s: weight[s] * level for s in open_}
            break
        target |= {s: 2.0 * total[s] for s in above}
        budget -= sum(2 * total[s] for s in above)
        open_ -= above
    taken = Counter()
    for k, d in docs.items():
        r = got[k]
        assert (r["size"], r.source_size) == (size[k], total[d.source]) and r.target == pytest.approx(target[d.source])
        assert r.taken in (0, size[k], 2 * size[k])
        taken[d.source] += r.taken
    for s in names:
        lengths = [size[k] for k, d in docs.items() if d.source == s]
        assert abs(taken[s] - target[s]) <= max(1, min(lengths)) + 0.02 * target[s]
    assert rows(queries.source_mix(spark, folder)) == got


def test_near_duplicate_groups(spark, folder, docs):
    got = rows(queries.near_duplicate_groups(spark, folder))
    prints = {}
    for key, d in docs.items():
        words = WORD.findall(lower(d.text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {k: r.fingerprint for k, r in got.items()} == {k: f"{p:016x}" for k, p in prints.items()}
    group = {k: k for k in docs}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    keys = sorted(docs)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    assert {k: r.component_id for k, r in got.items()} == {k: root(k) for k in docs}


def test_nearest_vectors(spark, folder):
    vectors = {}
    for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect():
        if r.embedding is not None and all(x is not None and isfinite(x) for x in r.embedding):
            vectors[r.vec_id] = [floor(256 * x) for x in r.embedding]
    want = set()
    for q in vectors:
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), k) for k, v in vectors.items() if k != q)
            want |= {(q, i + 1, k, -s) for i, (s, k) in enumerate(scores[:5])}
    assert {tuple(r) for r in queries.nearest_vectors(spark, folder).collect()} == want


def test_language_model_scores(spark, folder, docs):
    got = rows(queries.language_model_scores(spark, folder))
    tokens = {k: [*WORD.findall(lower(d.text or "")), None] for k, d in docs.items()}
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in docs}
    seen = Counter(w for k in docs if not held[k] for w in tokens[k])
    n, v = sum(seen.values()), len(seen)
    for k, words in tokens.items():
        r = got[k]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[k], len(words), sum(w in seen for w in words), n)
        assert r.base_score == pytest.approx(sum(log10((seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
    new = [k for k in docs if held[k]]
    assert sum(got[k].score for k in new) > sum(got[k].base_score for k in new)


def test_predicted_languages(spark, folder, docs):
    got = rows(queries.predicted_languages(spark, folder))
    right = []
    for k, d in docs.items():
        r = got[k]
        assert r.held_out == (zlib.crc32(str(k).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in d.text or ""))
        if r.held_out and d.lang is not None and r.lang_pred != "und":
            right.append(r.lang_pred == d.lang)
    assert sum(right) >= 0.95 * len(right)


def test_scores_do_not_depend_on_which_words_are_common(spark, folder):
    docs = queries.documents(spark, folder)
    model = class_lm.train_class_model(docs.where("doc_id % 3 > 0"))
    known = rows(class_lm.score_documents(docs.dropDuplicates(["doc_id"]), model))
    few = dict(list(model.words.common.items())[:20])
    joined = rows(class_lm.score_documents(docs.dropDuplicates(["doc_id"]), replace(model, words=replace(model.words, common=few))))
    assert known.keys() == joined.keys()
    for key, r in known.items():
        assert joined[key].n_known == r.n_known
        assert joined[key].score == pytest.approx(r.score) and joined[key].base_score == pytest.approx(r.base_score)


def test_common_words_are_the_most_frequent_whole_steps(spark):
    counts = {b"the": 1000, b"of": 400, b"a": 400, b"cat": 3, b"dog": 3, b"emu": 1}
    vocabulary = spark.createDataFrame([(bytearray(w), n) for w, n in counts.items()], "word binary, n long")
    assert list(class_lm.common_words(vocabulary)) == [b"the", b"a", b"of", b"cat", b"dog", b"emu"]
    assert class_lm.common_words(vocabulary, 4) == {b"the": 1000, b"a": 400, b"of": 400}
    assert class_lm.common_words(vocabulary.limit(0)) == {}
