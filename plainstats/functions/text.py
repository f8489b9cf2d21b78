"""Column expressions that split lines of text into tokens.

A token is a maximal run of characters that are not whitespace, where
whitespace means exactly the code points that Python's bare ``str.split()``
splits on. Tokens are never normalised: case, punctuation and Unicode form are
kept, so ``The``, ``the`` and ``the,`` are three different tokens. Lengths and
initials are measured in code points, which is what Spark's ``length`` and
``substring`` count.

Every expression here is a built-in Spark function, so tokenising stays inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.split() treats as whitespace, written as one
# Java regular-expression character class: U+0009-000D, U+001C-0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
# U+200B (zero width space) is deliberately not among them.
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"
# A line with no token at all: null, empty, or whitespace only.
BLANK_LINE = r"^" + WHITESPACE_CLASS + r"*\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text: str | Column) -> Column:
    """Array of the pieces between whitespace runs.

    Leading or trailing whitespace yields one empty piece at that end; callers
    drop empty pieces. A null line gives a null array, hence no tokens.
    """
    return F.split(_col(text), WHITESPACE_RUN)


def is_blank(text: str | Column) -> Column:
    """True when a line holds no token (null, empty or whitespace only)."""
    t = _col(text)
    return t.isNull() | t.rlike(BLANK_LINE)


def token_count(text: str | Column) -> Column:
    """Number of tokens on a line, without exploding it (0 for a null line)."""
    parts = split_words(text)
    empties = F.when(F.get(parts, 0) == "", 1).otherwise(0) + F.when(
        (F.size(parts) > 1) & (F.get(parts, F.size(parts) - 1) == ""), 1
    ).otherwise(0)
    return F.when(_col(text).isNull(), 0).otherwise(F.size(parts) - empties)


def initial(word: str | Column) -> Column:
    """First code point of a token."""
    return F.substring(_col(word), 1, 1)


def word_length(word: str | Column) -> Column:
    """Length of a token in code points."""
    return F.length(_col(word))
