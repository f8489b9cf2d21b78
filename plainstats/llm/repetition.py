"""Quality rules on how much a text repeats itself.

Simple counts come first: words, characters, signs, repeated lines and words in
repeated three-word windows. The verdict for the rest uses a suffix array over
the words of each text: from the longest common prefixes of neighbouring
suffixes follow all maximal repeated runs of words. Their spans are united, and
a text is dropped when they cover too much of it or when one is too long.

Words are runs without ASCII whitespace. Null and empty texts have no words and
fail the length rule. Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

BLANKS = " \t\n\x0b\x0c\r"
SIGNS = "#*$%&|<>"

#: Repeats of fewer words are idiom.
MIN_REPEAT = 10
MAX_COVERED = 0.3
MAX_LONGEST = 100

RESULT = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "covered_share double, longest_repeat bigint, base_failed boolean, kept boolean"
)


def word_codes(words: list[bytes]) -> np.ndarray:
    """A number per word, equal for equal words."""
    seen: dict[bytes, int] = {}
    return np.fromiter(map(seen.setdefault, words, count()), np.int64, len(words))


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64)


def repeat_lengths(codes: np.ndarray) -> np.ndarray:
    """For each place the length of the longest run from there that also starts elsewhere.

    The suffixes are sorted by their first 1, 2, 4, ... words until all differ.
    The ranks of every step then give the common prefix of each suffix with its
    neighbours in order, which are its longest matches.
    """
    n = len(codes)
    levels = [_ranks(codes)]
    width = 1
    while n > 1 and levels[-1].max() < n - 1:
        after = np.full(n, -1, np.int64)
        after[: max(0, n - width)] = levels[-1][width:]
        levels.append(_ranks(levels[-1] * (n + 1) + after + 1))
        width *= 2
    order = np.argsort(levels[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(max(0, n - 1), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        ranks = np.append(levels[level], [-1, -2])
        # A rank stands for 2**level words only where the text goes on that far.
        whole = np.maximum(left, right) + (1 << level) <= n
        same = whole & (ranks[np.minimum(left, n)] == ranks[np.minimum(right, n)])
        step = same.astype(np.int64) << level
        common, left, right = common + step, left + step, right + step
    longest = np.zeros(n, np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest


def covered(lengths: np.ndarray, least: int) -> int:
    """How many places the runs of at least ``least`` words cover together."""
    starts = np.flatnonzero(lengths >= least)
    edges = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths[starts], -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _repeated_lines(text: str) -> int:
    seen: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line.strip(BLANKS):
            repeats += line in seen
            seen.add(line)
    return repeats


def measure(text: str, max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> tuple:
    """The columns of the result for one text, without ``doc_id``."""
    words = text.encode().split()
    n = len(words)
    lengths = repeat_lengths(word_codes(words)) if n else np.zeros(0, np.int64)
    repeat_words = covered(np.where(lengths >= 3, 3, 0), 3)
    share = covered(lengths, MIN_REPEAT) / n if n else 0.0
    longest = int(lengths.max(initial=0))
    failed = n < 50 or 100 * repeat_words > 50 * n
    return (
        n,
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SIGNS)),
        _repeated_lines(text),
        repeat_words,
        share,
        longest,
        failed,
        not failed and share <= max_covered and longest <= max_longest,
    )


def repetition_verdicts(docs: DataFrame, max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> DataFrame:
    """One row per document: counts, repetition and whether to keep it."""

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [column.split()[0] for column in RESULT.split(", ")]
        for batch in batches:
            rows = [
                (doc_id, *measure(text or "", max_covered, max_longest))
                for doc_id, text in zip(batch["doc_id"], batch["text"])
            ]
            yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(judge, RESULT)
