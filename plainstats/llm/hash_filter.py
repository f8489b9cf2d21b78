"""A set of 64-bit hashes in a bitmap of fixed size, to leave rows out before a shuffle.

A hash of the set always passes; others pass by chance, more of them the larger
the set. So a filter may only save work, never decide a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2**26 bits are 8 MB, however many hashes there are.
BITS = 26

#: Words of the bitmap that the driver gets in one row.
_ROW_WORDS = 1 << 14

#: Hashes are counted by their upper 40 bits.
SHORT, _SHORT_BITS = np.uint64(24), 40

#: Hashes that a task counts before it passes them on, and about as many meet in one group.
TOGETHER = 1_000_000


class HashFilter:
    """Tells for many hashes at once whether they may be in the set."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        places = hashes & np.uint64(64 * len(self.words) - 1)
        return (self.words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1) == 1


def may_hold(known: HashFilter, hashes: Column) -> Column:
    """Whether ``known`` may hold each value of a bigint column."""
    return F.pandas_udf(lambda values: pd.Series(known(values.to_numpy(np.int64).view(np.uint64))), "boolean")(hashes)


def hash_filter(rows: DataFrame, column: str, bits: int = BITS) -> HashFilter:
    """The filter of the hashes in a bigint column; Spark unites them, the driver gets the bitmap."""
    places = rows.select(F.col(column).bitwiseAND(F.lit((1 << bits) - 1)).alias("place"))
    united = places.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 AS int))")).alias("bits")
    )
    size = min(1 << (bits - 6), _ROW_WORDS)

    def filled(group: pd.DataFrame) -> pd.DataFrame:
        words = np.zeros(size, np.int64)
        words[group["word"] % size] = group["bits"]
        return pd.DataFrame({"part": group["word"].iloc[:1] // size, "words": [words.tobytes()]})

    words = np.zeros(1 << (bits - 6), np.uint64)
    for part, own in united.groupBy(F.floor(F.col("word") / size)).applyInPandas(filled, "part bigint, words binary").collect():
        words[part * size : (part + 1) * size] = np.frombuffer(own, np.uint64)
    return HashFilter(words)


def _packed(numbers: np.ndarray) -> bytes:
    """Bytes of equal weight together: the upper ones are mostly zero and compress well."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(dtype).ravel()


def frequent_filter(
    rows: DataFrame, hashes: Callable[[Iterator[pd.DataFrame]], Iterator[np.ndarray]], min_count: int, total: int
) -> HashFilter:
    """The filter of the hashes that occur ``min_count`` times or more in ``rows``, by their upper bits.

    ``hashes`` takes the batches of a task and yields arrays; ``total`` is about
    the number of all hashes. Only short hashes are shuffled, sorted and as
    gaps. Those that share their upper bits count together, so too many may pass.
    """
    ranges = -(-total // TOGETHER) or 1
    width = (1 << _SHORT_BITS) // ranges + 1
    borders = np.arange(1, ranges, dtype=np.uint64) * np.uint64(width)

    def shard(found: list[np.ndarray]) -> pd.DataFrame:
        keys, counts = np.unique(np.concatenate(found) >> SHORT, return_counts=True)
        counts = np.minimum(counts, min_count).astype(np.uint32)
        cuts = np.searchsorted(keys, borders)
        ranged = enumerate(zip(np.split(keys, cuts), np.split(counts, cuts)))
        parts = [(k, _packed(np.diff(own, prepend=np.uint64(0))), _packed(n)) for k, (own, n) in ranged if len(own)]
        return pd.DataFrame(parts, columns=["place", "gaps", "counts"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, size = [np.zeros(0, np.uint64)], 0
        for own in hashes(batches):
            found.append(own)
            size += len(own)
            if size > TOGETHER:
                yield shard(found)
                found, size = [np.zeros(0, np.uint64)], 0
        yield shard(found)

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        keys = np.concatenate([np.cumsum(_unpacked(gaps, np.uint64), dtype=np.uint64) for gaps in group["gaps"]])
        counts = np.concatenate([_unpacked(own, np.uint32) for own in group["counts"]])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sums = np.add.reduceat(counts[order].astype(np.int64), first)
        return pd.DataFrame({"key": keys[first][sums >= min_count].astype(np.int64)})

    shards = rows.mapInPandas(count, "place int, gaps binary, counts binary")
    return hash_filter(shards.groupBy("place").applyInPandas(unite, "key bigint"), "key")
