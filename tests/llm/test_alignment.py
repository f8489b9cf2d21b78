"""Aligned tokens against both tokenizers applied to whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plainstats.llm import alignment
from plainstats.llm.bpe import byte_of_symbol

SCHEMA = "doc_id bigint, text string, links string, n_a string"


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: odd blanks, apostrophes, characters of several tokens, special tokens, long runs."""
    rng = random.Random(5)
    parts = ["the", "don't", "'s", "'", "é", "é", "漢", "🧿", " ", "　", "\u0085", "\x1c", "\t", "\n", " ", "  "]
    parts += ["<|endoftext|>", "</s>", "<0x41>", "12", "--", "ﬁ", "Ⅷ", "​", "\x00", "straße", "مرحبا", "x" * 50]
    made = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    return [*made, made[0], None, "", " ", "\n", "a ▁ b", "▁", "one", "ab" * 20_000, "word " * 20_000]


def expected(texts, paths):
    byte_level = Tokenizer.from_file(paths[0])
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=paths[1])
    symbols = byte_of_symbol()

    def piece_bytes(k):
        piece = pieces.id_to_piece(k)
        return bytes.fromhex(piece[3:5]) if pieces.is_byte(k) else piece.replace("▁", " ").encode()

    rows, links = [], []
    for text in texts:
        a = byte_level.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(symbols[c] for c in byte_level.id_to_token(k)) for k in a]
        b_bytes = [piece_bytes(k) for k in b]
        data = (" " + (text or "")).encode()
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        groups, own, i, j, p, q = [], [], 0, 0, 0, 0
        left = right = 0
        while i < len(a) or j < len(b):
            if left <= right:
                left, i = left + len(a_bytes[i]), i + 1
            else:
                right, j = right + len(b_bytes[j]), j + 1
            if left == right:
                groups.append(",".join(map(str, a[p:i])) + "|" + ",".join(map(str, b[q:j])))
                own.append((a[i - 1], b[j - 1]))
                p, q = i, j
        rows.append((len(a), len(b), len(groups), sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    counts = Counter(link for own in links for link in own)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (k, n_a, n_b, n, n, sum(counts[x] == highest[x[1]] for x in own), sum(counts[x] for x in own), digest)
        for k, ((n_a, n_b, n, digest), own) in enumerate(zip(rows, links))
    ]


def test_links_match_the_tokens_of_whole_texts(spark, texts, vocabularies):
    docs = spark.createDataFrame([(k, text, "x", "y") for k, text in enumerate(texts)], SCHEMA).repartition(3)
    found = alignment.token_links(docs, *vocabularies)
    assert sorted(map(tuple, found.collect())) == expected(texts, vocabularies)


def test_a_full_store_of_words_changes_nothing(texts, vocabularies, monkeypatch):
    with open(vocabularies[0], encoding="utf-8") as first, open(vocabularies[1], "rb") as second:
        aligner = alignment.Aligner(first.read(), second.read())
    some = [text or "" for text in texts[:50]]
    before = [found for text in some for found in aligner.align([text])]
    monkeypatch.setattr(alignment, "_KEPT_WORDS", 3)
    assert [found for text in some for found in aligner.align([text])] == before == list(aligner.align(some))


def test_no_documents(spark, vocabularies):
    assert alignment.token_links(spark.createDataFrame([], SCHEMA), *vocabularies).count() == 0
