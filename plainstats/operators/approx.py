"""Approximate frequent tokens per source from bounded, mergeable summaries.

Each task keeps, per source, a Misra-Gries summary of at most ``capacity``
counters. Every Arrow batch of lines is counted exactly, added to the
summary, and when more than ``capacity`` counters remain, the
``(capacity + 1)``-th largest count is subtracted from all of them and the
ones that fall to zero are dropped. Each such cut removes at least
``capacity + 1`` times its size from the summary, so the cuts of a task add up
to at most its occurrences divided by ``capacity + 1``. The summaries of all
tasks are summed per (source, token) in Spark: every estimate is at most the
true count and falls short by less than ``N / (capacity + 1)`` for a source
with N occurrences, under 0.1% of N with the default capacity of 1000.

Memory per task is one batch plus ``capacity`` counters per source, and the
shuffle carries at most ``capacity`` rows per source and task.
"""

from __future__ import annotations

import heapq
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plainstats.operators.words import top_words
from plainstats.sources.text_lines import distinct_lines

# The functions below run inside Python workers. Shipping this module's code
# with them (rather than a reference to it) means executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_CAPACITY = 1000
SPARE = 10

SUMMARY_SCHEMA = "source string, word string, n bigint, dropped bigint"


def _cut(summary: Counter, capacity: int) -> tuple[Counter, int]:
    """Subtract the (capacity + 1)-th largest count; keep what stays positive.

    Where fewer than ``SPARE`` tokens stay, others fill up at count 0, so that
    a source of rare tokens still has some to report.
    """
    if len(summary) <= capacity:
        return summary, 0
    cut = heapq.nlargest(capacity + 1, summary.values())[-1]
    kept = Counter({w: c - cut for w, c in summary.items() if c > cut})
    spare = (w for w, c in summary.items() if c <= cut)
    kept.update(dict.fromkeys(islice(spare, max(0, SPARE - len(kept))), 0))
    return kept, cut


def _summarise(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summaries: dict[str, Counter] = defaultdict(Counter)
        cuts: dict[str, int] = defaultdict(int)
        for batch in batches:
            counts: dict[str, Counter] = defaultdict(Counter)
            for source, text in zip(batch["source"], batch["text"]):
                if isinstance(text, str):
                    # str.split() with no argument splits on exactly the
                    # whitespace that defines a token.
                    counts[source].update(text.split())
            for source, counter in counts.items():
                summary = summaries[source]
                summary.update(counter)
                summaries[source], cut = _cut(summary, capacity)
                cuts[source] += cut
        for source, summary in summaries.items():
            if not summary:  # only blank lines
                continue
            yield pd.DataFrame(
                {
                    "source": [source] * len(summary),
                    "word": list(summary.keys()),
                    "n": list(summary.values()),
                    "dropped": [cuts[source]] * len(summary),
                }
            )

    return summarise


def frequent_token_summaries(
    lines: DataFrame, capacity: int = DEFAULT_CAPACITY, dedup: bool = True
) -> DataFrame:
    """Per task and source, at most ``capacity`` tokens with their summary counts.

    ``dropped`` is the task's total cut for the source: the most any count of
    that source can fall short in this task.
    """
    if dedup:
        lines = distinct_lines(lines)
    return lines.select("source", "text").mapInPandas(_summarise(capacity), SUMMARY_SCHEMA)


def approx_top_words(
    lines: DataFrame, k: int = 10, capacity: int = DEFAULT_CAPACITY, dedup: bool = True
) -> DataFrame:
    """Approximate k most frequent tokens per source: ``source, word, n_approx``."""
    estimates = (
        frequent_token_summaries(lines, capacity, dedup)
        .groupBy("source", "word")
        .sum("n")
        .withColumnRenamed("sum(n)", "n")
    )
    return top_words(estimates, k=k).select("source", "word", F.col("n").alias("n_approx"))
