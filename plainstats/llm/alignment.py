"""Align the tokens of two tokenizers that read the same text.

The first is a byte-level BPE of the tokenizers library, which tells for each
token the characters it covers; the second a sentencepiece model, which tells
the bytes. These spans are coarse where several tokens share one character:
there the bytes that each token stands for give its end. Places where tokens of
both end cut the text into groups; the last tokens of a group are linked.

Neither vocabulary holds a token that continues over a single blank between two
words, so texts are aligned word by word, and frequent words only once a task.

The first tokenizer reads a blank before the text, which the second adds
itself. Strings of special tokens are plain text. Null and empty texts, and
those that the tokens of either do not spell exactly, have no tokens. Repeated
rows are aligned alike and count each time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plainstats.llm.bpe import byte_of_symbol
from plainstats.llm.hashing import char_places
from plainstats.llm.landing import landed

#: Between two words that a single blank separates.
_WORDS = re.compile(r"(?<=\S)(?= \S)")

#: Aligned words kept by a task, some hundred bytes each, beside those of the texts at hand.
_KEPT_WORDS = 200_000
#: New words that the tokenizers read at once.
_TOGETHER = 2_000

ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, groups_sha256 string, links array<int>"
RESULT = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, "
    "groups_sha256 string"
)


class Aligned(NamedTuple):
    """Token counts of a word, its groups as text, and one link a group."""

    n_a: int
    n_b: int
    groups: str
    links: bytes


def token_ends(spans: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends in bytes: at the end of its span or, if others share that, after its own bytes."""
    starts, ends = spans.T
    is_shared = starts == ends
    is_shared[:-1] |= starts[1:] < ends[:-1]
    return np.where(is_shared, np.cumsum(lengths), ends)


class Aligner:
    """Both tokenizers, from the text of a tokenizers file and the bytes of a sentencepiece model."""

    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_level = Tokenizer.from_str(tokenizer_json)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        symbols = byte_of_symbol()
        vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
        self.token_bytes = np.full(max(vocabulary.values()) + 1, b"", object)
        for token, k in vocabulary.items():
            self.token_bytes[k] = bytes(symbols[c] for c in token)
        self.piece_bytes = np.empty(len(self.pieces), object)
        for k in range(len(self.pieces)):
            piece = self.pieces.id_to_piece(k)
            self.piece_bytes[k] = bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(k) else piece.replace("▁", " ").encode()
        n_ids = max(len(self.token_bytes), len(self.piece_bytes))
        if n_ids * len(self.piece_bytes) >= 2**31:
            raise ValueError("links of vocabularies of this size do not fit 32 bits")
        written = np.array([b"%d," % k for k in range(n_ids)])
        self.written = written.view(np.uint8).reshape(n_ids, -1)  # padded with zeros
        self.n_digits = np.char.str_len(written) - 1
        #: The fields of ``Aligned`` by word; plain tuples are no work for the garbage collector.
        self.known: dict[str, tuple | None] = {}

    def _align_words(self, words: list[str]) -> list[tuple] | None:
        """Align ``words``, each of which begins with a blank, in one go; None if the tokens do not spell them."""
        text = "".join(words)
        data = text.encode()
        first = self.byte_level.encode(text, add_special_tokens=False)
        # The second one takes more time a word the longer its texts are.
        parts = ["".join(words[k : k + 20]) for k in range(0, len(words), 20)]
        read = [list(own.pieces) for own in self.pieces.encode([part[1:] for part in parts], return_type="proto", num_threads=1)]
        second = list(chain.from_iterable(read))
        a, b = np.array(first.ids), np.array([piece.id for piece in second], int)
        a_bytes, b_bytes = self.token_bytes[a].tolist(), self.piece_bytes[b].tolist()
        if b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            return None
        a_spans = np.fromiter(chain.from_iterable(first.offsets), int, 2 * len(a)).reshape(-1, 2)
        shifts = 1 + np.cumsum([0, *(len(part.encode()) for part in parts[:-1])])
        b_spans = np.array([[piece.begin for piece in second], [piece.end for piece in second]])
        b_spans = (b_spans + np.repeat(shifts, [len(own) for own in read])).T
        places = char_places(text)
        a_ends = token_ends(places[a_spans], np.fromiter(map(len, a_bytes), int, len(a)))
        b_ends = token_ends(b_spans, np.fromiter(map(len, b_bytes), int, len(b)))
        b_last = np.searchsorted(b_ends, a_ends)  # both end with the text
        a_last = np.flatnonzero(b_ends[b_last] == a_ends)
        b_last, cuts = b_last[a_last], a_ends[a_last]
        links = (a[a_last] * len(self.piece_bytes) + b[b_last]).astype(np.int32)

        # All ids in the order in which the groups list them; each is followed by a mark.
        sides = np.concatenate([2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1])
        order = np.argsort(sides, kind="stable")
        ids, sides = np.concatenate([a, b])[order], np.append(sides[order], -1)
        marks = np.where(sides[1:] == sides[:-1], ord(","), np.where(sides[:-1] % 2, ord(";"), ord("|")))
        written = self.written[ids]
        written[np.arange(len(ids)), self.n_digits[ids]] = marks
        groups = written[written != 0].tobytes().decode()
        group_ends = np.cumsum(self.n_digits[ids] + 1)[marks == ord(";")]

        last = np.searchsorted(cuts, places[np.cumsum([len(word) for word in words])])
        found, n_a, n_b, n_groups, n_chars = [], 0, 0, 0, 0
        for k, i, j, end in zip(last.tolist(), a_last[last].tolist(), b_last[last].tolist(), group_ends[last].tolist()):
            found.append((i + 1 - n_a, j + 1 - n_b, groups[n_chars : end - 1], links[n_groups : k + 1].tobytes()))
            n_a, n_b, n_groups, n_chars = i + 1, j + 1, k + 1, end
        return found

    def learn(self, words: set[str]) -> None:
        """Align the words that are not known yet, many at a time unless they end in white space."""
        new = words - self.known.keys()
        if len(self.known) + len(new) > _KEPT_WORDS:  # those that come again stay
            self.known = {word: self.known[word] for word in words & self.known.keys()}
        plain = [word for word in new if not word[-1].isspace()]
        for start in range(0, len(plain), _TOGETHER):
            part = plain[start : start + _TOGETHER]
            if (found := self._align_words(part)) is not None:
                self.known.update(zip(part, found))
        for word in new - self.known.keys():
            self.known[word] = (self._align_words([word]) or [None])[0]

    def align(self, texts: list[str]) -> Iterator[Aligned | None]:
        """Align each text with a blank before it."""
        split = [_WORDS.split(" " + text) if text else [] for text in texts]
        self.learn(set().union(*split))
        for words in split:
            found = [self.known[word] for word in words]
            if not found or not all(found):
                yield None
            else:
                n_a, n_b, groups, links = zip(*found)
                yield Aligned(sum(n_a), sum(n_b), ";".join(groups), b"".join(links))


def aligned(docs: DataFrame, tokenizer_path: str, piece_model_path: str) -> DataFrame:
    """Per document its token counts, a digest of its groups, and a link a group.

    A link is the first tokenizer's id times the size of the second's
    vocabulary, plus the second's id. The digest is over all ids in order, as
    in ``a1,a2|b1;a3|b2,b3`` for two groups.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    with open(piece_model_path, "rb") as file:
        piece_model = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(tokenizer_json, piece_model)
        for batch in batches:
            for start in range(0, len(batch), 1000):  # a thousand texts' links at a time
                part = batch[start : start + 1000]
                rows = []
                for doc_id, found in zip(part["doc_id"], aligner.align([text or "" for text in part["text"]])):
                    if found is None:
                        rows.append((doc_id, 0, 0, "", np.zeros(0, np.int32)))
                    else:
                        digest = sha256(found.groups.encode()).hexdigest()
                        rows.append((doc_id, found.n_a, found.n_b, digest, np.frombuffer(found.links, np.int32)))
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in ALIGNED.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(run, ALIGNED)


def token_links(docs: DataFrame, tokenizer_path: str, piece_model_path: str) -> DataFrame:
    """How well the tokens of each document match those they are linked with in all documents.

    Returns ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256)``. The count of a link is the number of links in all
    documents with the same two ids; ``n_best`` counts the links whose count is
    the highest of their second id.

    Of two linked tokens one ends with the other, so the vocabularies bound the
    number of different links (some hundred thousand), whatever the documents.
    Their counts go to every task.
    """
    found = landed(aligned(docs, tokenizer_path, piece_model_path), "aligned")
    with open(piece_model_path, "rb") as file:
        n_pieces = _n_pieces(file.read())
    counts = found.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n")).toPandas()
    counts = counts.sort_values("link")
    links, sizes = counts["link"].to_numpy(np.int32), counts["n"].to_numpy(np.int64)
    is_best = (counts["n"] == counts.groupby(counts["link"] % n_pieces)["n"].transform("max")).to_numpy(bool)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = [np.searchsorted(links, own) for own in batch["links"]]
            n_links = [len(own) for own in places]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"], "n_a": batch["n_a"], "n_b": batch["n_b"],
                    "n_groups": n_links, "n_links": n_links,
                    "n_best": [int(is_best[own].sum()) for own in places],
                    "count_sum": [int(sizes[own].sum()) for own in places],
                    "groups_sha256": batch["groups_sha256"],
                }
            )

    return found.mapInPandas(look_up, RESULT)


def _n_pieces(piece_model: bytes) -> int:
    from sentencepiece import SentencePieceProcessor

    return len(SentencePieceProcessor(model_proto=piece_model))
