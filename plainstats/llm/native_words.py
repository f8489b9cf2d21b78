"""Words and word windows as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_words(text: Column, separators: str) -> Column:
    """Non-empty pieces of ``text`` between runs of ``separators`` (a character class)."""
    inner = F.regexp_replace(F.coalesce(text, F.lit("")), f"^{separators}+", "")
    return F.filter(F.split(inner, f"{separators}+"), lambda word: word != "")


def window_hashes(word_hashes: Column, size: int) -> Column:
    """64-bit hashes of every run of ``size`` neighbours in an array of word hashes.

    An array shorter than ``size`` gives no window.
    """
    starts = F.when(F.size(word_hashes) >= size, F.sequence(F.lit(0), F.size(word_hashes) - size))
    return F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda i: F.xxhash64(*[F.get(word_hashes, i + k) for k in range(size)]),
    )


def exploded_windows(texts: DataFrame, windows: str, *columns: str) -> DataFrame:
    """One row per element of the array column ``windows``: its ``place`` and ``window``.

    The outer form of the generator is deliberate: for the inner one Spark adds
    a filter on the array's size below the projection, and so computes the
    whole array within the filter as well.
    """
    return texts.select(*columns, F.posexplode_outer(windows).alias("place", "window")).where("window IS NOT NULL")
