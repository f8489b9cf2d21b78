"""Token statistics per source file (and across all sources).

Every function takes DataFrames and returns a lazy DataFrame built only from
built-in Spark expressions. Counting is done by ``groupBy().agg()``, which Spark
plans as a partial (map-side) aggregate, one shuffle of the partial results
and a final aggregate, so a very frequent token or a very large source never
sends its raw occurrences through one task.

``tokens`` arguments are DataFrames of ``(source, word)`` as made by
``plainstats.sources.text_lines.tokens``; ``counts`` arguments are the result of
``word_counts``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plainstats.functions.text import initial, is_blank, token_count, word_length
from plainstats.sources.text_lines import distinct_lines

SHORT_WORD_MAX_LENGTH = 5


def word_counts(
    tokens: DataFrame, by: Sequence[str] = ("source",), max_length: int | None = None
) -> DataFrame:
    """Occurrences of each token per group: ``*by, word, n``.

    ``max_length`` keeps only tokens of at most that many code points: it is a
    length filter, not a top-n.
    """
    if max_length is not None:
        tokens = tokens.where(word_length("word") <= max_length)
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("n"))


def avg_length_by_initial(tokens: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Mean token length per first code point, over every occurrence.

    Returns ``*by, initial, avg_length``. The average is over occurrences, not
    over distinct tokens, so a repeated word weighs as often as it occurs.
    """
    return tokens.groupBy(*by, initial("word").alias("initial")).agg(
        F.avg(word_length("word")).alias("avg_length")
    )


def source_profile(lines: DataFrame, dedup: bool = True) -> DataFrame:
    """Per source: lines, lines without tokens and token occurrences.

    Tokens are counted per line without exploding the line, so this is one
    aggregation over the lines themselves.
    """
    if dedup:
        lines = distinct_lines(lines)
    return lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(is_blank("text"), 1)).alias("n_blank"),
        F.sum(token_count("text")).cast("bigint").alias("n_tokens"),
    )


def top_words(counts: DataFrame, k: int = 10, by: Sequence[str] = ("source",)) -> DataFrame:
    """The k most frequent tokens per group: ``*by, rank, word, n``.

    Ties in ``n`` are broken by the token, ascending by code point. Spark plans
    the ``row_number() <= k`` filter with a partial group limit before the
    shuffle, so each map task forwards at most k rows per group.
    """
    w = Window.partitionBy(*by).orderBy(F.col("n").desc(), F.col("word").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*by, F.col("rank").cast("int").alias("rank"), "word", "n")
    )


def vocabulary_size(counts: DataFrame, sources: DataFrame | None = None) -> DataFrame:
    """Distinct tokens and token occurrences per source: ``source, n_words, n_tokens``.

    When ``sources`` (a one-column DataFrame of source names) is given, every
    one of them gets a row, with zeros for a source without tokens.
    """
    sizes = counts.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_words"), F.sum("n").alias("n_tokens")
    )
    if sources is None:
        return sizes
    return sources.join(sizes, "source", "left").select(
        "source",
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
    )


def word_source_frequency(counts: DataFrame) -> DataFrame:
    """For each token: in how many sources it occurs, and its total occurrences."""
    return counts.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_sources"), F.sum("n").alias("n")
    )


def length_histogram(tokens: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Token occurrences per length: ``*by, word_length, n``."""
    return tokens.groupBy(*by, word_length("word").alias("word_length")).agg(
        F.count(F.lit(1)).alias("n")
    )


def short_word_share(
    tokens: DataFrame, max_length: int = SHORT_WORD_MAX_LENGTH, by: Sequence[str] = ("source",)
) -> DataFrame:
    """Share of token occurrences of at most ``max_length`` code points."""
    return (
        tokens.groupBy(*by)
        .agg(
            F.count(F.lit(1)).alias("n_tokens"),
            F.count(F.when(word_length("word") <= max_length, 1)).alias("n_short"),
        )
        .withColumn("share", F.col("n_short") / F.col("n_tokens"))
    )


def avg_word_length(tokens: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Mean token length over all occurrences per group: ``*by, avg_length``."""
    return tokens.groupBy(*by).agg(F.avg(word_length("word")).alias("avg_length"))


def hapax_count(counts: DataFrame) -> DataFrame:
    """Tokens occurring exactly once, and distinct tokens, per source."""
    return counts.groupBy("source").agg(
        F.count(F.when(F.col("n") == 1, 1)).alias("n_hapax"),
        F.count(F.lit(1)).alias("n_words"),
    )


def initial_profile(counts: DataFrame, by: Sequence[str] = ("source",)) -> DataFrame:
    """Per first code point: occurrences, distinct tokens and mean length.

    Built from per-token counts, so distinct tokens need no second distinct
    aggregation: each ``counts`` row is one distinct token.
    """
    return counts.groupBy(*by, initial("word").alias("initial")).agg(
        F.sum("n").alias("n_tokens"),
        F.count(F.lit(1)).alias("n_words"),
        (F.sum(F.col("n") * word_length("word")) / F.sum("n")).alias("avg_length"),
    )


def corpus_avg_length_by_initial(tokens: DataFrame) -> DataFrame:
    """Mean token length and occurrences per first code point over all sources."""
    return tokens.groupBy(initial("word").alias("initial")).agg(
        F.avg(word_length("word")).alias("avg_length"),
        F.count(F.lit(1)).alias("n_tokens"),
    )


def approx_vocabulary_size(tokens: DataFrame, bits: int = 14) -> DataFrame:
    """Estimated distinct tokens per source with HyperLogLog sketches.

    Each task keeps one sketch per source, so the shuffle carries sketches, not
    tokens. Small sources are counted exactly; 2**14 registers keep the error
    of large ones well inside 5%.
    """
    return tokens.groupBy("source").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", bits)).alias("n_words_approx")
    )


def late_line_share(lines: DataFrame, delay_seconds: int = 3600, dedup: bool = True) -> DataFrame:
    """Per source: lines, lines that arrived more than ``delay_seconds`` after
    they were written, and their share: ``source, n_lines, n_late, share_late``.

    Late lines are what a streaming report with a watermark of that delay on
    writing time would refuse, so this sizes the cost of finalising windows.
    """
    if dedup:
        lines = distinct_lines(lines, ("written_at", "arrived_at"))
    late = F.col("arrived_at").cast("long") - F.col("written_at").cast("long") > delay_seconds
    return (
        lines.groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count(F.when(late, 1)).alias("n_late"))
        .withColumn("share_late", F.col("n_late") / F.col("n_lines"))
    )


def counts_per_period(tokens: DataFrame, period: str = "1 day", time_col: str = "written_at") -> DataFrame:
    """Token occurrences per UTC period of ``time_col``: ``period_start, source, word, n``.

    Periods are fixed windows aligned to the epoch, so a day runs from UTC
    midnight to UTC midnight whatever the session's time zone.
    """
    return tokens.groupBy(
        F.window(time_col, period).start.alias("period_start"), "source", "word"
    ).agg(F.count(F.lit(1)).alias("n"))
