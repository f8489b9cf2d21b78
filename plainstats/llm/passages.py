"""Remove repeated passages, wherever in a line they begin.

A passage is a run of words between two cuts with at least ``min_words`` words.
Cuts lie at line feeds and before the words whose hash is the smallest among
``WINDOW`` neighbours, so copies of a text are cut alike wherever they stand.
From each cut on, and up to each, the shortest run is hashed. A repeated run of
2 * ``WINDOW`` + ``min_words`` words always holds a passage, and repeated lines
with ``min_words`` words are covered whole. White space and letter case do not
count.

Of all passages with one digest the earliest by document and place stays, and
the others are removed. Passages overlap, so an earlier one may itself have lost
words to a still earlier one; each removed word still stands where it came
first. Shorter repeats are ordinary language, licence lines and headings, and
are left alone.

Null and empty texts have no passages. Rows with a null ``doc_id`` rank first.
Of repeated rows of a document, both are cut alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plainstats.llm.hash_filter import SHORT, HashFilter, frequent_filter, hash_filter, may_hold
from plainstats.llm.hashing import SubstringHashes, char_places, sliding_min, word_bounds
from plainstats.llm.landing import landed

MIN_WORDS = 20

#: One word in eight is a cut.
WINDOW = 15

SPANS = "array<struct<start: bigint, end: bigint, first_doc_id: bigint, first_start: bigint>>"

_PLACE_BITS = np.uint64(24)

#: Characters that are cut into passages at a time; a longer text is one part.
_PART_CHARS = 1_000_000


def _lower(text: str) -> str:
    """``text`` in lower case with every character in its place."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def chosen_words(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """The numbers of the words whose hash is the smallest among ``WINDOW`` neighbours of one text."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64)
    places = np.arange(len(words), dtype=np.uint64) & np.uint64((1 << 24) - 1)
    keys = (words >> _PLACE_BITS << _PLACE_BITS) | places
    least = sliding_min(keys, WINDOW)[texts[WINDOW - 1 :] == texts[: 1 - WINDOW]]
    is_chosen = np.zeros(1 << 24, bool)
    is_chosen[(least & np.uint64((1 << 24) - 1)).astype(np.int64)] = True
    return np.flatnonzero(is_chosen[places.astype(np.int64)])


def shortest_runs(cuts: np.ndarray, others: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """From and up to each of ``cuts``, the shortest run with ``min_words`` words that one of ``others`` bounds."""
    after = np.searchsorted(others, cuts + min_words)
    before = np.searchsorted(others, cuts - min_words, side="right") - 1
    has_after, has_before = after < len(others), before >= 0
    return (
        np.concatenate([cuts[has_after], others[before[has_before]]]),
        np.concatenate([others[after[has_after]], cuts[has_before]]),
    )


def text_passages(
    texts: list[str], min_words: int, hashes: SubstringHashes
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Digest, number of the text, start and end (in characters) of each passage of ``texts``."""
    lower = [_lower(text) for text in texts]
    joined = "\n".join(lower)
    data = np.frombuffer(joined.encode(), np.uint8)
    starts, ends = word_bounds(data)
    hashes.read(data)
    words = hashes.of(starts, ends)
    places = char_places(joined)
    text_starts = np.cumsum([0, *(len(text) + 1 for text in lower[:-1])])
    owners = np.searchsorted(places[text_starts], starts, side="right") - 1

    lines = np.unique(np.concatenate([[0], np.searchsorted(starts, np.flatnonzero(data == 10)), [len(words)]]))
    chosen = chosen_words(words, owners)
    # Copies with other line breaks have the runs that end at chosen words in common.
    found = [shortest_runs(lines, lines, min_words), shortest_runs(np.union1d(lines, chosen), chosen, min_words)]
    first, stop = (np.concatenate(part) for part in zip(*found))
    is_one_text = owners[first] == owners[stop - 1]
    first, stop = np.divmod(np.unique(first[is_one_text] * (len(words) + 1) + stop[is_one_text]), len(words) + 1)
    hashes.read_values(words)
    shift = text_starts[owners[first]]
    char_of = np.searchsorted(places, starts[first]) - shift, np.searchsorted(places, ends[stop - 1]) - shift
    return hashes.of(first, stop), owners[first], *char_of


def _parts(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows with a text, about ``_PART_CHARS`` characters at a time."""
    batch = batch[batch["text"].notna()]
    part = batch["text"].str.len().cumsum() // _PART_CHARS
    for _, rows in batch.groupby(part):
        yield rows


def _repeated(docs: DataFrame, min_words: int) -> HashFilter:
    """Knows the passages that may occur more than once."""

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        hashes = SubstringHashes()
        for batch in batches:
            for part in _parts(batch):
                yield text_passages(part["text"].tolist(), min_words, hashes)[0]

    # About one passage for 15 characters.
    n_chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    return frequent_filter(docs.select("text"), digests, 2, n_chars // 15)


def _passages(docs: DataFrame, min_words: int) -> DataFrame:
    """``(doc_id, start, end, digest)`` of the passages that may occur more than once."""
    may_repeat = _repeated(docs, min_words)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = SubstringHashes()
        for batch in batches:
            for part in _parts(batch):
                digests, owners, starts, ends = text_passages(part["text"].tolist(), min_words, hashes)
                hit = may_repeat(digests >> SHORT)
                doc_ids = part["doc_id"].array[owners[hit]]
                yield pd.DataFrame({"doc_id": doc_ids, "start": starts[hit], "end": ends[hit], "digest": digests[hit].view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(find, "doc_id bigint, start bigint, end bigint, digest bigint")


def _united(spans: pd.Series) -> pd.Series:
    """Neighbouring passages that also are neighbours where they came first, as one; covered ones go."""
    united = []
    for found in spans:
        kept, reach = [], -1
        for span in sorted(found, key=lambda s: (s["start"], -s["end"])):
            if span["end"] <= reach:
                continue
            last = kept[-1] if kept else None
            if (
                last
                and span["start"] <= reach + 1
                and span["first_doc_id"] == last["first_doc_id"]
                and span["first_start"] - span["start"] == last["first_start"] - last["start"]
            ):
                last["end"] = span["end"]
            else:
                kept.append(dict(span))
            reach = span["end"]
        united.append(kept)
    return pd.Series(united, dtype=object)


def _without(texts: pd.Series, spans: pd.Series) -> pd.Series:
    kept = []
    for text, removed in zip(texts, spans):
        parts, at = [], 0
        for span in sorted(removed, key=lambda s: s["start"]):
            parts.append(text[at : max(at, span["start"])])
            at = max(at, span["end"])
            at += text[at : at + 1].isspace()  # the line feed or blank after it goes too
        kept.append("".join(parts) + text[at:])
    return pd.Series(kept, dtype=object)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every passage that occurs more than once.

    Returns ``(doc_id, start, end, first_doc_id, first_start)``: offsets in
    code points of the original text, end exclusive, and the earliest
    occurrence, which has a row too. What overlaps that occurrence in its own
    document is left out.
    """
    passages = landed(_passages(docs, min_words), "passages")
    place = F.struct("doc_id", "start", "end")
    first = (
        passages.groupBy("digest")
        .agg(F.min(place).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    is_later = ~F.col("first").eqNullSafe(place)
    overlap = F.when(is_later & F.col("first.doc_id").eqNullSafe(F.col("doc_id")), F.col("first.end"))
    return (
        passages.join(first, "digest")
        .select(
            "doc_id",
            F.greatest("start", overlap).alias("start"),
            "end",
            F.col("first.doc_id").alias("first_doc_id"),
            F.col("first.start").alias("first_start"),
        )
        .where("start < end")
    )


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with repeated passages: what was removed, what stays for all, and what remains.

    Returns ``(doc_id, removed, kept, text)``: the removed spans with their
    original offsets and the place where each came first, by start; the spans
    that came first here, each of which was removed elsewhere; and the rest of
    the text. Spans overlap where passages with different first places do.
    """
    is_first = F.col("first_doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first_start") == F.col("start"))
    span = F.struct("start", "end", "first_doc_id", "first_start")
    found = repeated_passages(docs, min_words).groupBy("doc_id").agg(
        F.collect_set(F.when(~is_first, span)).alias("found"), F.collect_set(F.when(is_first, span)).alias("first")
    )
    united = F.pandas_udf(_united, SPANS)
    spans = landed(found.select("doc_id", united("found").alias("removed"), united("first").alias("kept")), "removed-passages")
    # Only the texts with a passage are shuffled.
    concerned = hash_filter(spans.select(F.xxhash64("doc_id").alias("key")), "key")
    texts = docs.select("doc_id", "text").where(may_hold(concerned, F.xxhash64("doc_id")))
    cut = F.pandas_udf(_without, "string")
    return texts.join(spans, "doc_id").select("doc_id", "removed", "kept", cut("text", "removed").alias("text"))
