"""Find the nearest vectors by learned partitions.

A sample of the vectors is joined to a neighbour graph, and the graph halved
again and again where the fewest neighbours part, into partitions of equal
size. A small network learns in which partitions a vector's neighbours lie. It
puts every vector into its most probable partition, and sends every query to as
many of the most probable ones as together hold its neighbours with a given
probability: to a few where vectors form clusters, to most where they do not.
Distances to all vectors there are then computed in full.

Equal vectors are compared once: of each, the smallest ids are kept that any
answer can name. Vectors that are null, zero or of another width than the
commonest, or that hold null or non-finite components, take no part.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plainstats.llm.landing import landed

NEIGHBOURS = 10

#: The partitions are halved this often: 64 of them. More pay off on more vectors, with a larger sample.
HALVINGS = 6
#: Vectors that the partitions are learned from, chosen by a hash of their id.
SAMPLE_ROWS = 16_384

#: The partitions searched hold a neighbour with this probability, by the network's estimate.
COVERAGE = 0.95

_GRAPH_DEGREE = 10
_HIDDEN = 128
_EPOCHS = 20
_BATCH = 256
_LEARNING_RATE = 2e-3

#: Vectors and queries that are compared in one group.
_VECTORS, _QUERIES = 16_384, 32_768

FOUND = "query_id bigint, vec_id bigint, score double"

Network = list[np.ndarray]


def neighbour_graph(x: np.ndarray, degree: int) -> np.ndarray:
    """The ``degree`` nearest other rows of every row."""
    squares = (x * x).sum(axis=1)
    near = np.empty((len(x), degree), np.int64)
    for start in range(0, len(x), 256):
        distances = squares - 2 * x[start : start + 256] @ x.T
        rows = np.arange(len(distances))
        distances[rows, rows + start] = np.inf
        near[start : start + 256] = np.argpartition(distances, degree - 1, axis=1)[:, :degree]
    return near


def halved(near: np.ndarray, halvings: int, rng: np.random.Generator) -> np.ndarray:
    """A partition number for every node, all of equal size.

    Random values spread along the edges within a part until neighbours hold
    similar ones; the part is then cut at the median.
    """
    part = np.zeros(len(near), np.int64)
    for _ in range(halvings):
        sizes = np.bincount(part)
        inside = part[near] == part[:, None]
        values = rng.standard_normal(len(near))
        for _ in range(40):
            values = (values + (values[near] * inside).sum(axis=1)) / (1 + inside.sum(axis=1))
            values -= (np.bincount(part, values) / sizes)[part]
            values /= np.sqrt(np.bincount(part, values * values) / sizes)[part] + 1e-12
        order = np.lexsort((values, part))
        rank = np.empty(len(near), np.int64)
        rank[order] = np.arange(len(near)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = np.unique(2 * part + (2 * rank >= sizes[part]), return_inverse=True)[1]
    return part


def probabilities(network: Network, x: np.ndarray) -> np.ndarray:
    """For each row the probability of each partition."""
    scale, first, first_bias, second, second_bias = network
    scores = np.maximum(x * scale @ first + first_bias, 0) @ second + second_bias
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fitted(x: np.ndarray, halvings: int = HALVINGS, seed: int = 5) -> Network:
    """Partition the neighbour graph of the rows of ``x`` and learn where neighbours lie."""
    rng = np.random.default_rng(seed)
    near = neighbour_graph(x, min(_GRAPH_DEGREE, len(x) - 1)) if len(x) > 1 else np.zeros((len(x), 0), np.int64)
    part = halved(near, halvings, rng)
    n_parts = part.max() + 1
    wanted = np.zeros((len(x), n_parts))
    around = np.column_stack([np.arange(len(x)), near])
    np.add.at(wanted, (np.arange(len(x))[:, None], part[around]), 1 / around.shape[1])
    width = x.shape[1]
    network = [
        np.array(1 / (x.std() + 1e-12)),
        rng.standard_normal((width, _HIDDEN)) * np.sqrt(2 / width),
        np.zeros(_HIDDEN),
        rng.standard_normal((_HIDDEN, n_parts)) * np.sqrt(1 / _HIDDEN),
        np.zeros(n_parts),
    ]
    means, spreads = ([np.zeros_like(weights) for weights in network[1:]] for _ in range(2))
    step = 0
    for _ in range(_EPOCHS):
        order = rng.permutation(len(x))
        for start in range(0, len(x), _BATCH):
            rows = order[start : start + _BATCH]
            inputs = x[rows] * network[0]
            hidden = np.maximum(inputs @ network[1] + network[2], 0)
            error = (probabilities(network, x[rows]) - wanted[rows]) / len(rows)
            below = (error @ network[3].T) * (hidden > 0)
            slopes = (inputs.T @ below, below.sum(axis=0), hidden.T @ error, error.sum(axis=0))
            step += 1
            for weights, slope, mean, spread in zip(network[1:], slopes, means, spreads):
                mean += 0.1 * (slope - mean)
                spread += 0.001 * (slope * slope - spread)
                weights -= _LEARNING_RATE * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return network


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding, width)`` of the vectors without null and non-finite components that are not zero."""
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = vectors.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda v: v != 0))
    return kept.withColumn("width", F.size("embedding"))


def _learned(distinct: DataFrame, halvings: int, rows: int) -> Network:
    """The network of a bounded sample, trained in one task."""

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(list(batches)).sort_values("vec_id")
        network = fitted(np.stack(sample["embedding"]).astype(float), halvings)
        yield pd.DataFrame({"network": [pickle.dumps(network)]})

    sample = distinct.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(rows)
    return pickle.loads(sample.coalesce(1).mapInPandas(fit, "network binary").first()["network"])


def _parts(
    network: Network, coverage: float = 0.0, least: int = 0, sizes: dict[int, int] | None = None
) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    """The most probable partitions: as many as together have the probability ``coverage`` and ``least`` vectors."""
    held = np.array([(sizes or {}).get(part, 0) for part in range(len(network[-1]))])

    def choose(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            if not len(batch):
                yield pd.Series([], dtype=object)
                continue
            chance = probabilities(network, np.stack(batch).astype(float))
            order = np.argsort(-chance, axis=1)
            reached = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
            is_short = (reached < coverage) | (np.cumsum(held[order], axis=1) < least)
            n = 1 + is_short[:, :-1].sum(axis=1)
            yield pd.Series([own[:k].astype(np.int32) for own, k in zip(order, n)])

    return choose


def nearest_in_group(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> Iterator[tuple[int, int, float]]:
    """(query_id, vec_id, distance) of the ``k`` nearest of ``vectors`` for each query, ties included.

    A matrix product leaves out the vectors that are clearly farther; the rest
    is measured exactly. ``ids`` lists the smallest ids of each vector.
    """
    x = np.stack(vectors["embedding"]).astype(float)
    squares = (x * x).sum(axis=1)
    ids = vectors["ids"].tolist()
    query_ids = queries["vec_id"].tolist()
    for start in range(0, len(queries), 256):
        q = np.stack(queries["embedding"].iloc[start : start + 256]).astype(float)
        rough = squares - 2 * q @ x.T
        # One more than asked: the query itself is among them.
        cut = np.partition(rough, min(k, len(x) - 1), axis=1)[:, min(k, len(x) - 1)]
        slack = 1e-9 * (squares.max() + (q * q).sum(axis=1))
        for row, query_id, own in zip(rough <= (cut + slack)[:, None], query_ids[start:], q):
            close = np.flatnonzero(row)
            distances = np.sqrt(((x[close] - own) ** 2).sum(axis=1)).tolist()
            found = [(d, vec_id) for d, place in zip(distances, close) for vec_id in ids[place] if vec_id != query_id]
            yield from ((query_id, vec_id, d) for d, vec_id in sorted(found)[:k])


def _sizes(rows: DataFrame) -> dict[int, int]:
    """Rows per partition, of which there are few."""
    return {row["part"]: row["count"] for row in rows.groupBy("part").count().collect()}


def _dealt(rows: DataFrame, sizes: dict[int, int], most: int, name: str, other: str, others: dict[int, int], other_most: int) -> DataFrame:
    """``rows`` in blocks of about ``most`` a partition, each once for every block of the other side."""

    def blocks(counts: dict[int, int], size: int):
        known = [F.lit(x) for part, n in counts.items() for x in (part, -(-n // size))]
        return F.coalesce(F.create_map(*known)[F.col("part")], F.lit(1)) if known else F.lit(1)

    own = F.pmod(F.xxhash64("vec_id"), blocks(sizes, most)).cast("int").alias(name)
    return rows.select("*", own, F.explode(F.sequence(F.lit(0), blocks(others, other_most) - 1)).alias(other))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, coverage: float = COVERAGE,
    halvings: int = HALVINGS, sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``(query_id, rank, vec_id, score)``.

    Both tables have ``vec_id`` and ``embedding``; a vector with the query's own
    id is no answer. ``score`` is the Euclidean distance, ties go to the smaller
    id. With ``k`` other vectors or fewer, all of them are found.
    """
    found = usable(vectors)
    widths = found.groupBy("width").count().orderBy(F.desc("count"), "width").first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    width = widths["width"]
    place = Window.partitionBy("embedding").orderBy("vec_id")
    first_ids = found.where(F.col("width") == width).withColumn("place", F.row_number().over(place)).where(F.col("place") <= k + 1)
    distinct = landed(
        first_ids.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).select(
            F.col("ids")[0].alias("vec_id"), "embedding", "ids"
        ),
        "distinct-vectors",
    )
    network = _learned(distinct, halvings, sample_rows)
    home = F.pandas_udf(_parts(network), "array<int>")("embedding")
    stored = landed(distinct.select("*", home[0].alias("part")), "stored-vectors")
    n_vectors = _sizes(stored)
    routes = F.pandas_udf(_parts(network, coverage, k + 1, n_vectors), "array<int>")("embedding")
    asked = usable(queries).where(F.col("width") == width)
    sent = landed(asked.select("vec_id", "embedding", F.explode(routes).alias("part")), "routed-queries")
    n_queries = _sizes(sent)

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = nearest_in_group(queries, vectors, k) if len(queries) and len(vectors) else ()
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ("part", "vector_block", "query_block")
    left = _dealt(sent, n_queries, _QUERIES, "query_block", "vector_block", n_vectors, _VECTORS)
    right = _dealt(stored, n_vectors, _VECTORS, "vector_block", "query_block", n_queries, _QUERIES)
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
