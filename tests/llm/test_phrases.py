"""Phrases that stand together, against counting every sequence of words."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from plainstats.llm import phrases
from plainstats.llm.transducers import CountTransducer

SCHEMA = "doc_id bigint, lang string, text string, n bigint, path string"


def expected(docs, max_words, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, max_words + 1):
                for i in range(len(words) - k + 1):
                    counts[lang or "und"][tuple(words[i : i + k])] += 1
    rows = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inner = {}
        for p, a in found.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if (i, j) != (0, len(p)):
                        inner[p[i:j]] = max(a, inner.get(p[i:j], 0))
        scored = []
        for p, a in found.items():
            if inner.get(p, 0) < a:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    """Texts from few words, with set phrases, repeats, odd characters and an unpunctuated long one."""
    rng = random.Random(3)
    words = ["the", "The", "of", "a", "é", "École", "x\x00y", "　", "ox", "cart", "漢字", "New", "York", "city"]
    texts = []
    for k in range(120):
        found = rng.choices(words, k=rng.randrange(60))
        found += ["New", "York", "city"] * (k % 3) + ["a"] * (k % 7)
        texts.append((["en", "fr", None][k % 3], rng.choice([" ", "  ", "\t", ", ", "\n"]).join(found)))
    texts += [("en", None), ("en", ""), (None, " .,\n"), ("de", "one"), texts[0], texts[0], ("en", "ox cart " * 3000)]
    return texts


@pytest.mark.parametrize("block, top", [(1_000_000, 2000), (100, 7)])
def test_phrases_match_counting_every_sequence(spark, docs, monkeypatch, block, top):
    monkeypatch.setattr(phrases, "_BLOCK", block)
    monkeypatch.setattr(phrases, "SEQUENCES", 10 * block)
    frame = spark.createDataFrame([(k, lang, text, k, "x") for k, (lang, text) in enumerate(docs)], SCHEMA)
    found = phrases.collocations(frame.repartition(5), min_count=4, top=top)
    assert sorted(map(tuple, found.collect())) == expected(docs, 5, 4, top)


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [("en", [1], 3 * 10**12), ("en", [2], 10**12 + 1), ("en", [1, 2], 10**12)]
    counts = spark.createDataFrame(rows, "lang string, path array<bigint>, n bigint")
    totals = spark.createDataFrame([("en", 10**13)], "lang string, n bigint")
    cut = phrases._weakest_cut(counts, totals).first()["cut"]
    assert cut["score"] == 1000 * 10**12 * 10**13 // (3 * 10**12 * (10**12 + 1))


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_united_automata_count_prefixes():
    rng = np.random.default_rng(1)
    rows = rng.integers(1, 4, (500, 4)).astype(np.uint64)
    rows[np.arange(4) >= rng.integers(1, 5, (500, 1))] = 0
    parts = [CountTransducer.of_sequences(part) for part in np.split(rows, [0, 7, 200])]
    whole = CountTransducer.union([CountTransducer.unpacked(part.packed()) for part in parts])
    for length in range(1, 5):
        paths, counts = whole.frequent(length, 3)
        wanted = Counter(tuple(row[:length]) for row in rows.tolist() if row[length - 1])
        assert dict(zip(map(tuple, paths.tolist()), counts.tolist())) == {p: n for p, n in wanted.items() if n >= 3}
