"""Find credentials in documents.

Three kinds have a known form: assignments such as ``password = ...``, access
keys, and runs of hexadecimal digits. A fourth, ``random``, has none: a string
that a subword vocabulary can only spell in pieces of one or two characters is
unlikely to be language. Names and paths around such a string are left out of
it. Digests of standard length, UUIDs, plain numbers and strings inside a span
of another kind are not reported as ``random``.

Offsets are code points, end exclusive. Null and empty texts have no spans.
Repeated rows are scanned alike.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame

from plainstats.llm.bpe import WORD_PATTERN

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "random")

_KEYWORDS = ("passw", "secret", "token", "api")
_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_MIN_RANDOM = 16
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{_MIN_RANDOM},}}")

#: Hexadecimal lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512.
_DIGEST_LENGTHS = (32, 40, 56, 64, 96, 128)
_UUID = r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
_IDENTIFIER = re.compile(rf"[0-9_+/=-]+|{_UUID}|[0-9a-fA-F]+")

#: A value is what stands between equals signs, with its padding; names and paths consist of pieces.
_VALUE = re.compile(r"[^=]+(?:=+$)?")
_PIECE = re.compile(rf"(?<![A-Za-z0-9+]){_UUID}(?![A-Za-z0-9+])|[A-Za-z0-9+]+")

#: Of random letters and digits, 95% have 1.6 characters a token or fewer; words have over 2.
MAX_CHARS_PER_TOKEN = 1.6

RESULT = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_random bigint"


def _is_known(text: str) -> bool:
    """A number, a UUID or a digest of standard length."""
    if not _IDENTIFIER.fullmatch(text):
        return False
    return len(text) in _DIGEST_LENGTHS or "-" in text or text.isdigit() or not text.isalnum()


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the credentials with a known form."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _random_parts(value: str, n_tokens, max_ratio: float) -> list[tuple[int, int]]:
    """(start, end) of the runs of neighbouring pieces that take the most tokens beyond those of language.

    A readable piece stays inside a run only if the pieces on both sides outweigh it.
    """
    pieces = []
    for m in _PIECE.finditer(value):
        known = len(m[0]) >= _MIN_RANDOM and _is_known(m[0])
        pieces.append((*m.span(), -len(value) * max_ratio if known else max_ratio * n_tokens(m[0]) - len(m[0])))
    parts, first = [], 0
    while first < len(pieces):
        total, best, last = 0.0, -1e-9, None
        for k in range(first, len(pieces)):
            total += pieces[k][2]
            if total < -1e-9:
                break
            if total >= best:
                best, last = total, k
        if last is None:
            first += 1
            continue
        # Separators at the ends of the value belong to it, as in Base64.
        start = pieces[first][0] if first else 0
        end = pieces[last][1] if last + 1 < len(pieces) else len(value)
        parts.append((start, end))
        first = last + 1
    return parts


def random_spans(text: str, base: list[tuple[int, int, int]], n_tokens, max_ratio: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of strings that take a token for every few characters."""

    def is_new(start: int, end: int) -> bool:
        return not _is_known(text[start:end]) and not any(s < end and start < e for s, _, e in base)

    found = []
    for m in _CANDIDATE.finditer(text):
        parts = [
            (m.start() + value.start() + start, m.start() + value.start() + end)
            for value in _VALUE.finditer(m[0])
            if len(value[0]) >= _MIN_RANDOM
            for start, end in _random_parts(value[0], n_tokens, max_ratio)
        ]
        parts = [(start, end) for start, end in parts if end - start >= _MIN_RANDOM and is_new(start, end)]
        if not parts and is_new(*m.span()) and len(m[0]) <= max_ratio * n_tokens(m[0]):
            parts = [m.span()]
        found += [(start, 3, end) for start, end in parts]
    return found


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def _scan(ranks_file: bytes, max_ratio: float):
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks_file.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

        def n_tokens(text: str) -> int:
            return len(encoding.encode_ordinary(text))

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                base = base_spans(text)
                extra = random_spans(text, base, n_tokens, max_ratio)
                kinds = [kind for _, kind, _ in base]
                rows.append(
                    (doc_id, kinds.count(0), kinds.count(1), kinds.count(2), sha256(_listed(base).encode()).hexdigest(),
                     _listed(base + extra), len(extra))
                )
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    return scan


def find_secrets(docs: DataFrame, ranks_path: str, max_ratio: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """One row per document: counts per kind and all spans as ``kind:start:end``.

    ``ranks_path`` names a byte-pair rank file (base64 token and rank per
    line); it is read once by the caller and sent to the tasks.
    ``base_sha256`` digests the spans of the three known forms.
    """
    with open(ranks_path, "rb") as file:
        ranks_file = file.read()
    return docs.select("doc_id", "text").mapInPandas(_scan(ranks_file, max_ratio), RESULT)
