"""Encode texts as subword ids and decode them again.

Texts are cut where a cut cannot change the result; the fragments are encoded
on their own and their ids concatenated. Two bytes that stand next to each
other in no token of the vocabulary are never merged, so a boundary between
them is certain. Two more conditions keep the word splitting of the tokenizer
as it is: it looks past whitespace, and it treats an apostrophe with the
letters after it as a word, so no cut follows whitespace or precedes an
apostrophe. Fragments bound the work on a long text, whose cost would otherwise
grow with the length of its longest run.

Null texts are encoded as empty ones. Repeated rows are encoded alike.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

#: Texts are cut at the first certain boundary after this many characters.
FRAGMENT_CHARS = 1000

#: How byte-level vocabularies with contractions split text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RESULT = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def byte_of_symbol() -> dict[str, int]:
    """The byte that each printable symbol of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes have, in
    order, the characters from U+0100.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class FragmentCodec:
    """Encodes and decodes with the vocabulary of a byte-level BPE tokenizer.

    ``tokenizer_json`` is the text of a tokenizers JSON file whose token ids
    follow the order of the merges.
    """

    def __init__(self, tokenizer_json: str, fragment_chars: int = FRAGMENT_CHARS) -> None:
        import tiktoken

        settings = json.loads(tokenizer_json)
        symbols = byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): k for token, k in settings["model"]["vocab"].items()}
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in settings["model"]["merges"]]
        merged = [settings["model"]["vocab"]["".join(pair)] for pair in merges]
        if merged != sorted(merged):
            raise ValueError("token ids must follow the order of the merges")
        self.added = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.fragment_chars = fragment_chars
        self.encoding = tiktoken.Encoding(
            "vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=self.added
        )
        tokens = ranks | {content.encode(): k for content, k in self.added.items()}
        self.tokens = [b""] * (max(tokens.values()) + 1)
        self.joined = np.zeros((256, 256), bool)
        for token, k in tokens.items():
            self.tokens[k] = token
            self.joined[list(token[:-1]), list(token[1:])] = True

    def is_certain(self, left: str, right: str) -> bool:
        """No token and no rule of word splitting reaches over this boundary."""
        if left.isspace() or right == "'":
            return False
        return not self.joined[left.encode()[-1], right.encode()[0]]

    def fragments(self, text: str) -> Iterator[str]:
        """``text`` in fragments that can be encoded one by one."""
        start, at = 0, self.fragment_chars
        while at < len(text):
            if self.is_certain(text[at - 1], text[at]):
                yield text[start:at]
                start, at = at, at + self.fragment_chars
            else:
                at += 1
        yield text[start:]

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``. Added tokens that stand in it are taken as such."""
        allowed = {token for token in self.added if token in text}
        ids: list[int] = []
        for fragment in self.fragments(text):
            if allowed:
                ids += self.encoding.encode(fragment, allowed_special=allowed, disallowed_special=())
            else:
                ids += self.encoding.encode_ordinary(fragment)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


def _round_trip(tokenizer_json: str, fragment_chars: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = FragmentCodec(tokenizer_json, fragment_chars)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = codec.encode(text or "")
                packed = struct.pack(f"<{len(ids)}I", *ids)
                decoded = codec.decode(ids).encode()
                rows.append((doc_id, len(ids), sha256(packed).hexdigest(), sha256(decoded).hexdigest()))
            yield pd.DataFrame(rows, columns=[column.split()[0] for column in RESULT.split(", ")])

    return run


def token_digests(docs: DataFrame, tokenizer_path: str, fragment_chars: int = FRAGMENT_CHARS) -> DataFrame:
    """Per document: number of ids, their digest, and the digest of the text decoded from them.

    ``tokenizer_path`` names the JSON file of a byte-level BPE tokenizer; it is
    read once by the caller and sent to the tasks. ``ids_sha256`` is over the
    ids as little-endian unsigned 32-bit integers, ``decoded_sha256`` over the
    decoded text in UTF-8.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    return docs.select("doc_id", "text").mapInPandas(_round_trip(tokenizer_json, fragment_chars), RESULT)


def encoded(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``(doc_id, token_ids, is_exact)``: the ids of each text, and whether they decode to it."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = FragmentCodec(tokenizer_json)
        for batch in batches:
            for start in range(0, len(batch), 500):  # some hundred texts' ids at a time
                part = batch.iloc[start : start + 500]
                ids = [codec.encode(text or "") for text in part["text"]]
                exact = [codec.decode(own) == (text or "") for own, text in zip(ids, part["text"])]
                yield pd.DataFrame({"doc_id": part["doc_id"], "token_ids": ids, "is_exact": exact})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, token_ids array<int>, is_exact boolean")
