"""Per-source text reports over the ``text_lines`` table of a tables folder.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame. Lines delivered more than once are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plainstats.functions.dates import monday
from plainstats.operators import approx, phrases, style, words
from plainstats.sources.tables import read_table
from plainstats.sources.text_lines import distinct_lines, token_occurrences, tokens
from plainstats.storage import landed

TOP_WORDS_K = 10


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token per source: ``source, word, n``."""
    return words.word_counts(tokens(_lines(spark, tables_dir)))


def short_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per source of tokens of at most five code points."""
    return words.word_counts(
        tokens(_lines(spark, tables_dir)), max_length=words.SHORT_WORD_MAX_LENGTH
    )


def avg_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean token length by first code point per source: ``source, initial, avg_length``."""
    return words.avg_length_by_initial(tokens(_lines(spark, tables_dir)))


def source_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, blank lines and tokens per source."""
    return words.source_profile(_lines(spark, tables_dir))


def token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token occurrence with its line, position, initial and length."""
    return token_occurrences(_lines(spark, tables_dir))


def corpus_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token across all sources: ``word, n``."""
    return words.word_counts(tokens(_lines(spark, tables_dir)), by=())


def top_words_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent tokens of each source, ranked."""
    return words.top_words(word_count(spark, tables_dir), k=TOP_WORDS_K)


def source_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tokens and token occurrences of every source, zeros included."""
    lines = _lines(spark, tables_dir)
    return words.vocabulary_size(
        words.word_counts(tokens(lines)), sources=lines.select("source").distinct()
    )


def word_source_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each token: number of sources holding it and total occurrences."""
    return words.word_source_frequency(word_count(spark, tables_dir))


def word_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences per source and length."""
    return words.length_histogram(tokens(_lines(spark, tables_dir)))


def short_word_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each source's occurrences that are at most five code points long."""
    return words.short_word_share(tokens(_lines(spark, tables_dir)))


def avg_word_length_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean token length of each source over all occurrences."""
    return words.avg_word_length(tokens(_lines(spark, tables_dir)))


def hapax_count_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens occurring exactly once, and distinct tokens, per source."""
    return words.hapax_count(word_count(spark, tables_dir))


def initial_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences, distinct tokens and mean length per source and initial."""
    return words.initial_profile(word_count(spark, tables_dir))


def corpus_avg_word_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean token length and occurrences per initial over all sources."""
    return words.corpus_avg_length_by_initial(tokens(_lines(spark, tables_dir)))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct tokens per source (HyperLogLog++)."""
    return words.approx_vocabulary_size(tokens(_lines(spark, tables_dir)))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate ten most frequent tokens per source, from bounded summaries."""
    return approx.approx_top_words(_lines(spark, tables_dir), k=TOP_WORDS_K)


def late_line_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: lines, lines arriving over an hour after writing, and their share."""
    return words.late_line_share(_lines(spark, tables_dir))


def daily_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token occurrences per source and UTC day of writing: ``period_start, source, word, n``."""
    toks = tokens(_lines(spark, tables_dir), by=("source", "written_at"))
    return words.counts_per_period(toks, "1 day")


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much more often two words stand side by side than by chance: ``first_word, second_word, n, lift``."""
    return phrases.lift(landed(phrases.word_pairs(distinct_lines(_lines(spark, tables_dir))), "word_pairs"))


def source_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that most set each source apart: ``source, rank, word, n, score``."""
    return phrases.keywords(landed(word_count(spark, tables_dir), "word_counts"))


def source_style_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources grouped by their use of the most frequent words: ``source, cluster, n_tokens``."""
    shares = style.word_shares(landed(word_count(spark, tables_dir), "word_counts"))
    return style.style_clusters(landed(shares, "word_shares"))


def rising_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words whose use rose most in each week: ``week_start, rank, word, n, n_before, score``."""
    lines = _lines(spark, tables_dir).withColumn("period", monday("written_at"))
    counts = landed(words.word_counts(tokens(lines, by=("period",)), by=("period",)), "weekly_word_counts")
    week = F.date_from_unix_date(F.col("period").cast("int")).alias("week_start")
    return phrases.rising_words(counts).select(week, "rank", "word", "n", "n_before", "score")
