"""Words that belong together, that mark a source, or that are on the rise.

``counts`` arguments are token counts as made by ``words.word_counts`` and are
read several times: pass a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plainstats.functions.text import split_words

#: Scores are compared after rounding to so many digits; then the word decides.
SCORE_DIGITS = 6


def word_pairs(lines: DataFrame) -> DataFrame:
    """``(first_word, second_word, n)``: how often two tokens stand side by side on a line.

    ``lines`` has every line once. Overlapping pairs all count.
    """
    parts = F.col("parts")
    pairs = F.arrays_zip(parts.alias("first_word"), F.slice(parts, 2, F.size(parts)).alias("second_word"))
    found = lines.select(split_words("text").alias("parts")).select(F.inline_outer(pairs))
    # Whitespace at the ends of a line leaves empty pieces there.
    return found.where("first_word != '' AND second_word != ''").groupBy("first_word", "second_word").agg(
        F.count(F.lit(1)).alias("n")
    )


def lift(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``lift``: how much more often than by chance the two words meet.

    A pair's count is compared with those of all pairs with its first word and
    with its second. Both are counted apart and joined, so that adaptive
    execution can split the rows of a frequent word.
    """
    total = pairs.agg(F.sum("n")).first()[0] or 0
    firsts = pairs.groupBy("first_word").agg(F.sum("n").alias("f"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").alias("s"))
    chance = F.col("f").cast("double") * F.col("s")
    return pairs.join(firsts, "first_word").join(seconds, "second_word").select(
        "first_word", "second_word", "n", (F.col("n") * F.lit(float(total)) / chance).alias("lift")
    )


def _top(scored: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` rows with the highest ``score`` for each value of ``by``, with their ``rank``."""
    order = Window.partitionBy(by).orderBy(F.round("score", SCORE_DIGITS).desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that most set a source apart: ``source, rank, word, n, score``.

    The score is the word's count in the source times the logarithm of the
    share of sources that hold it, inverted; words of every source score 0.
    """
    n_sources = counts.select("source").distinct().count()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    scored = counts.join(spread, "word").withColumn("score", F.col("n") * F.log(F.lit(float(n_sources)) / F.col("d")))
    return _top(scored, "source", k).select("source", "rank", "word", "n", "score")


def rising_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words whose use rose most in each period: ``period, rank, word, n, n_before, score``.

    ``counts`` has ``period, word, n``. A word rises if its share of the
    period's tokens exceeds that of all periods before. The score is the
    log-likelihood ratio of the two shares against a common one.
    """
    order = Window.orderBy("period")
    # One row per period, so one task may add them up.
    totals = counts.groupBy("period").agg(F.sum("n").alias("n_all"))
    totals = totals.withColumn("m_all", F.sum("n_all").over(order) - F.col("n_all")).where("m_all > 0")
    before = F.sum("n").over(Window.partitionBy("word").orderBy("period")) - F.col("n")
    n, m, n_all, m_all = (F.col(name).cast("double") for name in ("n", "n_before", "n_all", "m_all"))
    share = (n + m) / (n_all + m_all)
    score = 2 * (n * F.log(n / (n_all * share)) + F.when(m > 0, m * F.log(m / (m_all * share))).otherwise(0.0))
    both = counts.withColumn("n_before", before).join(totals, "period").where(n / n_all > m / m_all)
    return _top(both.withColumn("score", score), "period", k).select("period", "rank", "word", "n", "n_before", "score")
