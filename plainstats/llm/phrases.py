"""Find phrases whose words stand together far more often than chance would have it.

Texts are cut into pieces at punctuation and line ends, pieces into words. A
phrase can only be frequent if the two phrases one word shorter in it are. So
runs of two words are counted first, then runs of three among the frequent ones,
and so on: by short hashes, which count some runs together and so can only let
too many pass. What is left out can be part of no frequent phrase.

Each task then turns the runs that passed into automata with exact counts, one
for each range of first word pairs; those of one range are united and their
counts added up, which gives every phrase's occurrences as the weight of its
state.

The score of a phrase compares its count with those of the two parts it can be
cut into, at the cut where it stands out least. The parts are looked up by
joining the automaton's paths with each other.

Words are compared by 64-bit hashes and keep their text in a table. Null texts
are empty, a null language is ``und``. Repeated rows count each time. Memory
grows with the longest stretch of text without any punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plainstats.llm.hash_filter import SHORT, HashFilter, frequent_filter, hash_filter
from plainstats.llm.hashing import SubstringHashes, mixed
from plainstats.llm.landing import landed
from plainstats.llm.transducers import CountTransducer

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000

#: A phrase goes when a longer one has this share of its occurrences, in percent.
WITHIN_PERCENT = 100

#: Sequences in one automaton of a task, and about as many in each range that is united.
SEQUENCES = 1_000_000

#: Characters read at a time.
_BLOCK = 1_000_000

_ENDS = ".,;:!?\n\u000b\f\r"
_BLANKS = " \t"
_END = re.compile(f"[{_ENDS}]")
_IS_END, _IS_OUTSIDE = np.zeros(256, bool), np.zeros(256, bool)
_IS_END[list(_ENDS.encode())] = True
_IS_OUTSIDE[list((_ENDS + _BLANKS).encode())] = True

PHRASES = "lang string, path array<bigint>, n bigint"


def _blocks(texts: list[str]) -> Iterator[str]:
    """The texts in blocks of some length, each ending where a piece ends."""
    block, size = [], 0
    for text in texts:
        at = 0
        while len(text) - at > _BLOCK:
            end = _END.search(text, at + _BLOCK)
            cut = end.end() if end else len(text)
            yield text[at:cut]
            at = cut
        block.append(text[at:])
        size += len(block[-1])
        if size > _BLOCK:
            yield "\n".join(block)
            block, size = [], 0
    yield "\n".join(block)


def word_hashes(text: str, hashes: SubstringHashes) -> tuple[np.ndarray, np.ndarray]:
    """A non-zero hash for each word of ``text``, and the number of its piece."""
    data = np.frombuffer(text.encode().lower(), np.uint8)  # bytes: only A-Z change
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_OUTSIDE[data]
    steps = np.diff(inside)
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    hashes.read(data)
    pieces = np.searchsorted(np.flatnonzero(_IS_END[data]), starts)
    return hashes.of(starts, ends) | np.uint64(1), pieces


def open_runs(words: np.ndarray, pieces: np.ndarray, filters: Sequence[HashFilter]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 2, 3, ... words, by first word: their hashes, and which can be frequent.

    The first filter knows the frequent words, the next one the frequent runs
    of two words, and so on. There is one step for each filter.
    """
    hashes, is_open = words, filters[0](words)
    is_open, together = is_open[:-1] & is_open[1:], pieces[1:] == pieces[:-1]
    for size, known in enumerate([*filters[1:], None], 2):
        hashes = mixed(hashes[:-1] * np.uint64(5) + words[size - 1 :])
        is_open = is_open & together if size == 2 else is_open[:-1] & is_open[1:]
        if known:
            is_open = is_open & known(hashes >> SHORT)
        yield hashes, is_open


def _longer_filter(texts: DataFrame, filters: Sequence[HashFilter], min_count: int, total: int) -> HashFilter:
    """Knows the runs one word longer than those of the last filter that may occur ``min_count`` times."""

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
        hashes = SubstringHashes()
        for batch in batches:
            for block in _blocks(batch["text"].tolist()):
                *_, (found, is_open) = open_runs(*word_hashes(block, hashes), filters)
                yield found[is_open]

    return frequent_filter(texts.select("text"), runs, min_count, total)


def sequences(words: np.ndarray, pieces: np.ndarray, filters: Sequence[HashFilter]) -> np.ndarray:
    """From each word on the longest run that can be frequent, if it has two words, padded with zeros."""
    lengths = np.ones(len(words), np.int64)
    for _, is_open in open_runs(words, pieces, filters):
        lengths[: len(is_open)] += is_open
    starts = np.flatnonzero(lengths > 1)
    places = np.arange(len(filters) + 1)
    padded = np.append(words, np.zeros(len(filters), np.uint64))
    return np.where(places < lengths[starts, None], padded[starts[:, None] + places], np.uint64(0))


def _count(docs: DataFrame, filters: Sequence[HashFilter], min_count: int, ranges: int) -> DataFrame:
    """Phrases of two words or more, up to one more than there are filters, that occur ``min_count`` times or more."""

    def automata(found: dict[str, list[np.ndarray]]) -> Iterator[pd.DataFrame]:
        for lang, parts in found.items():
            rows = np.concatenate(parts)
            places = (mixed(rows[:, 0] * np.uint64(5) + rows[:, 1]) % np.uint64(ranges)).astype(np.int32)
            order = np.argsort(places, kind="stable")
            numbers, starts = np.unique(places[order], return_index=True)
            packed = [CountTransducer.of_sequences(rows[own]).packed() for own in np.split(order, starts[1:])]
            yield pd.DataFrame({"lang": lang, "place": numbers, "automaton": packed[: len(numbers)]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = SubstringHashes()
        found: dict[str, list[np.ndarray]] = {}
        size = 0
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for block in _blocks(texts.tolist()):
                    rows = sequences(*word_hashes(block, hashes), filters)
                    found.setdefault(lang, []).append(rows)
                    size += len(rows)
                    if size > SEQUENCES:
                        yield from automata(found)
                        found, size = {}, 0
        yield from automata(found)

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        whole = CountTransducer.union([CountTransducer.unpacked(data) for data in group["automaton"]])
        frames = []
        for length in range(2, len(filters) + 2):
            paths, counts = whole.frequent(length, min_count)
            frames.append(pd.DataFrame({"path": pd.Series(list(paths.view(np.int64)), dtype=object), "n": counts}))
        return pd.concat(frames).assign(lang=group["lang"].iloc[0])[["lang", "path", "n"]]

    shards = docs.mapInPandas(count, "lang string, place int, automaton binary")
    return shards.groupBy("lang", "place").applyInPandas(unite, PHRASES)


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(lang, word, n)`` of every word."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.split(F.translate("text", upper, upper.lower()), f"[{_ENDS}{_BLANKS}]+")
    # The outer form keeps Spark from splitting every text a second time in a filter.
    found = texts.select("lang", F.explode_outer(words).alias("word")).where("word != ''")
    return found.groupBy("lang", "word").agg(F.count("*").alias("n"))


def frequent_phrases(texts: DataFrame, words: DataFrame, total: int, max_words: int, min_count: int) -> DataFrame:
    """``(lang, path, n)`` of the phrases with ``min_count`` occurrences or more, single words included.

    ``texts`` has ``lang`` and ``text``, ``words`` the hash ``label`` of each
    frequent word; ``total`` is the number of words in the texts.
    """
    ranges = -(-total // SEQUENCES) or 1
    filters = [hash_filter(words, "label")]
    while len(filters) < max_words - 1:
        filters.append(_longer_filter(texts, filters, min_count, total))
    single = words.select("lang", F.array("label").alias("path"), "n")
    return landed(single.unionByName(_count(texts, filters, min_count, ranges)), "phrases")


def _weakest_cut(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Each phrase with the lowest-scoring of its cuts: ``(lang, path, a, n, cut)``."""
    size = F.size("path")
    cuts = phrases.where(size > 1).select("lang", "path", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    parts = cuts.withColumn("first", F.slice("path", 1, F.col("k"))).withColumn("rest", F.slice("path", F.col("k") + 1, size))
    left, right = (phrases.select("lang", F.col("path").alias(part), F.col("n").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    counted = parts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang")
    # Whole numbers of 38 digits: the products pass 64 bits.
    score = F.expr("(1000 * cast(a AS decimal(17,0)) * cast(n AS decimal(16,0))) div (cast(l AS decimal(18,0)) * cast(r AS decimal(18,0)))")
    return counted.groupBy("lang", "path", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))


def _outlived(phrases: DataFrame, percent: int) -> DataFrame:
    """``(lang, path)`` of the phrases that hardly occur outside a longer one.

    A phrase occurs at least as often as any that contains it, so looking one
    word further is enough.
    """
    size = F.size("path")
    inner = F.array(F.slice("path", 1, size - 1), F.slice("path", 2, size - 1))
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("path"), F.col("n").alias("within"))
    most = longer.groupBy("lang", "path").agg(F.max("within").alias("within"))
    return phrases.join(most, ["lang", "path"]).where(100 * F.col("within") >= percent * F.col("n")).select("lang", "path")


def _spelled(rows: DataFrame, words: DataFrame) -> DataFrame:
    """``(lang, path, phrase)`` with the words of each path."""
    steps = rows.select("lang", "path", F.posexplode("path").alias("at", "label"))
    ordered = F.array_sort(F.collect_list(F.struct("at", "word")))
    return steps.join(words.select("lang", "label", "word"), ["lang", "label"]).groupBy("lang", "path").agg(
        F.array_join(F.transform(ordered, lambda step: step["word"]), " ").alias("phrase")
    )


def _labels(words: Column) -> Column:
    def hashed(batch: pd.Series) -> pd.Series:
        found, _ = word_hashes("\n".join(batch), SubstringHashes())
        return pd.Series(found.view(np.int64))

    return F.pandas_udf(hashed, "bigint")(words)


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, top: int = TOP,
    within_percent: int = WITHIN_PERCENT,
) -> DataFrame:
    """The ``top`` phrases of two words or more per language: ``(lang, rank, phrase, a, l, r, n, score)``.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the weakest cut, ``n``
    all words of the language; ``score`` is 1000 * a * n / (l * r), rounded down.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = landed(_word_counts(texts), "words")
    totals = landed(counts.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    total = totals.agg(F.sum("n")).first()[0] or 0
    words = landed(counts.where(F.col("n") >= min_count).withColumn("label", _labels(F.col("word"))), "frequent-words")
    phrases = frequent_phrases(texts, words, total, max_words, min_count)
    kept = landed(
        _weakest_cut(phrases, totals).join(_outlived(phrases, within_percent), ["lang", "path"], "left_anti"), "kept-phrases"
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        kept.join(_spelled(kept.select("lang", "path"), words), ["lang", "path"])
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
