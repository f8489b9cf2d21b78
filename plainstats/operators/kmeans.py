"""k-means clustering (Lloyd's algorithm) on DataFrames, for many centre sets at once.

Points stay on the executors. Centres are few (``k`` vectors per set, checked
against a bound), so they travel to the tasks with the function that uses
them. Inside each task, a batch of points arrives through Arrow and NumPy
computes the squared distance to every centre, keeps the nearest (the lowest
cluster index wins ties), and adds the batch's points into per-cluster sums
and counts. Only those partial sums, ``k`` rows per set and batch, go through
the shuffle; Spark adds them up per cluster. The driver receives ``k`` rows per
set, computes the new centres and the shift, and starts the next pass from
the cached points, so the plan does not grow with the number of passes.
``cached_points`` keeps them for several computations in a row.

A pass moves each centre that received points to their mean; a centre that
received none stays. The pass's shift is the sum over moved centres of the
squared distance moved. Passes repeat until the shift is at most the
threshold, at least once and at most ``max_iter`` times.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plainstats.functions.vectors import element

# The functions below run inside Python workers. Shipping this module's code
# with them (rather than a reference to it) means executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bound on the centre coordinates (centres times width, summed over the sets)
# shipped to every task and held by the driver.
MAX_CENTRE_TERMS = 1_000_000

CentreSets = Mapping[str, Sequence[Sequence[float]]]


def load_centre_sets(centres: DataFrame, max_rows: int = 100_000) -> dict[str, list[list[float]]]:
    """Read ``model, cluster, centroid`` rows into ``{model: [centre, ...]}``.

    Cluster indexes must run 0..k-1 within a model. The table is checked to
    hold at most ``max_rows`` rows before anything is brought to the driver.
    """
    n = centres.count()
    if n > max_rows:
        raise ValueError(f"{n} centre rows exceed the limit of {max_rows}")
    sets: dict[str, dict[int, list[float]]] = {}
    for row in centres.select("model", "cluster", "centroid").collect():
        sets.setdefault(row["model"], {})[int(row["cluster"])] = [float(x) for x in row["centroid"]]
    out: dict[str, list[list[float]]] = {}
    for model, by_index in sorted(sets.items()):
        if sorted(by_index) != list(range(len(by_index))):
            raise ValueError(f"clusters of {model!r} are not numbered 0..k-1")
        out[model] = [by_index[j] for j in range(len(by_index))]
    _check_size(out)
    return out


def _check_size(sets: CentreSets) -> None:
    terms = sum(len(c) * len(c[0]) for c in sets.values() if c)
    if terms > MAX_CENTRE_TERMS:
        raise ValueError(f"{terms} centre coordinates exceed the limit of {MAX_CENTRE_TERMS}")


def _width(sets: CentreSets) -> int:
    widths = {len(c) for cs in sets.values() for c in cs}
    if len(widths) != 1:
        raise ValueError(f"centres must share one width, found {sorted(widths)}")
    return widths.pop()


def _x_names(width: int) -> list[str]:
    return [f"_x{i}" for i in range(width)]


def with_elements(points: DataFrame, width: int, features: str = "features") -> DataFrame:
    """Points with their coordinates as double columns ``_x0 .. _x{width-1}``."""
    if set(_x_names(width)) <= set(points.columns):
        return points
    return points.select("*", *[element(features, i).alias(n) for i, n in enumerate(_x_names(width))])


@contextmanager
def cached_points(
    points: DataFrame, width: int, keep: Sequence[str] = (), features: str = "features"
) -> Iterator[DataFrame]:
    """The coordinates and the columns ``keep`` of ``points``, cached on the executors until the block ends.

    Every function here takes such a frame in place of points with a
    ``features`` column. What is computed from it must be collected or written
    within the block.
    """
    cached = with_elements(points, width, features).select(*keep, *_x_names(width)).persist()
    try:
        yield cached
    finally:
        cached.unpersist()


# Rows of a batch compared with all centres at once are capped so that the
# distance matrix stays near 32 MB whatever k is.
_MAX_DISTANCE_CELLS = 4_000_000


def sq_distances(x: np.ndarray, centres: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Squared distances of the rows of ``x`` to all centres, a chunk of rows at a time.

    Squares are added in coordinate order. Chunks keep the distance matrix
    bounded for large k. Points run along its fastest axis in memory, as they
    are many and centres may be few.
    """
    step = max(1, _MAX_DISTANCE_CELLS // max(1, len(centres)))
    for start in range(0, len(x), step):
        columns = np.ascontiguousarray(x[start : start + step].T)
        dist = np.zeros((len(centres), columns.shape[1]))
        for row, centre in zip(dist, centres):
            for column, coordinate in zip(columns, centre):
                diff = column - coordinate
                diff *= diff
                row += diff
        yield slice(start, start + columns.shape[1]), dist.T


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of, and squared distance to, the nearest centre for each row of ``x``.

    The first (lowest) index among equal distances is kept.
    """
    index, best = np.zeros(len(x), dtype=np.int64), np.zeros(len(x))
    if len(centres):
        for rows, dist in sq_distances(x, centres):
            least, which = dist[:, 0].copy(), index[rows]
            for j in range(1, len(centres)):
                closer = dist[:, j] < least
                np.copyto(which, j, where=closer)
                np.minimum(least, dist[:, j], out=least)
            best[rows] = least
    return index, best


def _matrices(sets: CentreSets) -> list[tuple[str, np.ndarray]]:
    _check_size(sets)
    return [(model, np.asarray(cs, dtype=float)) for model, cs in sets.items()]


def assign(
    points: DataFrame, sets: CentreSets, id_col: str = "point_id", features: str = "features", id_type: str = "bigint"
) -> DataFrame:
    """Nearest centre of every point in every set: ``point_id, model, cluster, sq_distance``."""
    width = _width(sets)
    names = _x_names(width)
    mats = _matrices(sets)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[names].to_numpy(dtype=float)
            for model, centres in mats:
                index, dist = nearest(x, centres)
                yield pd.DataFrame(
                    {id_col: batch[id_col].to_numpy(), "model": model,
                     "cluster": index.astype("int32"), "sq_distance": dist}
                )

    schema = f"{id_col} {id_type}, model string, cluster int, sq_distance double"
    return with_elements(points, width, features).select(id_col, *names).mapInPandas(label, schema)


def partial_sums(
    points_x: DataFrame, sets: CentreSets, width: int, by: str | None = None, earlier: CentreSets | None = None
) -> DataFrame:
    """Per set and cluster: points, coordinate sums and squared distances.

    Each batch is reduced in the task to at most ``k`` rows per set before the
    shuffle. Returns ``model, cluster, n, _s0.., cost, farthest, relabelled``;
    only clusters that received points appear. ``cost`` adds up the squared
    distances and ``farthest`` is the largest. With ``by``, a bigint column
    without nulls, the sums are kept apart for each of its values.
    ``relabelled`` counts the points that the centres of ``earlier`` gave to
    another cluster.
    """
    names = _x_names(width)
    mats = _matrices(sets)
    before = dict(_matrices(earlier or {}))

    def reduce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[names].to_numpy(dtype=float)
            if not len(x):
                continue
            groups, group = np.unique(batch[by], return_inverse=True) if by else (np.zeros(1, int), 0)
            for model, centres in mats:
                index, dist = nearest(x, centres)
                k = len(centres)
                cell = group * k + index
                counts = np.bincount(cell, minlength=len(groups) * k)
                hit = np.nonzero(counts)[0]
                sums = [np.bincount(cell, weights=column, minlength=len(counts)) for column in x.T]
                farthest = np.zeros(len(counts))
                np.maximum.at(farthest, cell, dist)
                moved = index != nearest(x, before[model])[0] if model in before else np.zeros(len(x), bool)
                frame = {by: groups[hit // k]} if by else {}
                frame |= {"model": model, "cluster": (hit % k).astype("int32"), "n": counts[hit]}
                frame |= {f"_s{i}": sums[i][hit] for i in range(width)}
                frame["cost"] = np.bincount(cell, weights=dist, minlength=len(counts))[hit]
                frame["farthest"] = farthest[hit]
                frame["relabelled"] = np.bincount(cell, weights=moved, minlength=len(counts))[hit].astype(int)
                yield pd.DataFrame(frame)

    keys = [by] if by else []
    totals = ["n", *[f"_s{i}" for i in range(width)], "cost", "relabelled"]
    schema = ", ".join(
        [f"{key} bigint" for key in keys]
        + ["model string, cluster int, n bigint"]
        + [f"_s{i} double" for i in range(width)]
        + ["cost double, farthest double, relabelled bigint"]
    )
    return (
        points_x.select(*keys, *names)
        .mapInPandas(reduce_batches, schema)
        .groupBy(*keys, "model", "cluster")
        .agg(*[F.sum(name).alias(name) for name in totals], F.max("farthest").alias("farthest"))
    )


def cluster_sums(points: DataFrame, sets: CentreSets, features: str = "features") -> DataFrame:
    """Points and element-wise sums per set and cluster: ``model, cluster, n, total``.

    Only clusters that receive at least one point appear.
    """
    width = _width(sets)
    sums = partial_sums(with_elements(points, width, features), sets, width)
    return sums.select("model", "cluster", "n", F.array(*[F.col(f"_s{i}") for i in range(width)]).alias("total"))


def cost(points: DataFrame, sets: CentreSets, features: str = "features") -> DataFrame:
    """Points and total squared distance to the nearest centre per set: ``model, n_points, cost``."""
    width = _width(sets)
    sums = partial_sums(with_elements(points, width, features), sets, width)
    return sums.groupBy("model").agg(F.sum("n").alias("n_points"), F.sum("cost").alias("cost"))


@dataclass
class ModelResult:
    """Outcome of k-means for one centre set.

    ``assigned_to`` are the centres that the last pass assigned points to,
    ``centres`` those it moved them to.
    """

    centres: list[list[float]]
    sizes: list[int]
    assigned_to: list[list[float]] = field(default_factory=list)
    passes: int = 0
    shift: float | None = None
    moved: int = 0
    converged: bool = False
    history: list[float] = field(default_factory=list)


def _sq(a: Sequence[float], b: Sequence[float]) -> float:
    return sum((x - y) * (x - y) for x, y in zip(a, b))


def lloyd(
    points: DataFrame,
    sets: CentreSets,
    threshold: float | None,
    max_iter: int = 100,
    features: str = "features",
) -> dict[str, ModelResult]:
    """Run k-means from every centre set until its shift is at most ``threshold``.

    A threshold of None runs until a pass leaves every point in its cluster.
    ``points`` must hold only valid points of the centres' width. They are
    cached for the loop, unless they come from ``cached_points`` or are read
    only once. Each pass is one Spark job over all unfinished sets;
    ``max_iter=0`` returns the given centres unchanged.
    """
    if threshold is not None and threshold < 0:
        raise ValueError("threshold must be non-negative")
    if max_iter < 0:
        raise ValueError("max_iter must be non-negative")
    width = _width(sets)
    results = {
        model: ModelResult(centres=[list(map(float, c)) for c in cs], sizes=[0] * len(cs))
        for model, cs in sets.items()
    }
    points_x = with_elements(points, width, features)
    if points_x is points or max_iter <= 1:
        _run_passes(points_x, results, width, threshold, max_iter)
    else:
        with cached_points(points, width, features=features) as cached:
            _run_passes(cached, results, width, threshold, max_iter)
    return results


def _run_passes(
    points_x: DataFrame, results: dict[str, ModelResult], width: int, threshold: float | None, max_iter: int
) -> None:
    active = [m for m in results if max_iter > 0]
    while active:
        earlier = {m: results[m].assigned_to for m in active if threshold is None and results[m].passes}
        rows = partial_sums(points_x, {m: results[m].centres for m in active}, width, earlier=earlier).collect()
        for m in active:
            res = results[m]
            res.assigned_to, res.centres = res.centres, list(res.centres)
            res.sizes, res.shift = [0] * len(res.centres), 0.0
            own = [row for row in rows if row["model"] == m]
            for row in own:
                j, n = row["cluster"], row["n"]
                mean = [row[f"_s{i}"] / n for i in range(width)]
                res.shift += _sq(res.centres[j], mean)
                res.centres[j], res.sizes[j] = mean, n
            res.moved = len(own)
            res.passes += 1
            res.history.append(res.shift)
            if threshold is None:
                res.converged = res.passes > 1 and not any(row["relabelled"] for row in own)
            else:
                res.converged = res.shift <= threshold
        active = [m for m in active if not results[m].converged and results[m].passes < max_iter]


def results_frame(spark: SparkSession, results: Mapping[str, ModelResult]) -> DataFrame:
    """``model, cluster, centroid, size, passes`` rows from k-means results."""
    rows = [
        (model, j, [float(x) for x in c], int(res.sizes[j]), int(res.passes))
        for model, res in results.items()
        for j, c in enumerate(res.centres)
    ]
    schema = "model string, cluster int, centroid array<double>, size bigint, passes int"
    return spark.createDataFrame(rows, schema)


def seed_sample(
    points: DataFrame, k: int, seed: int = 1, id_cols: Sequence[str] = ("point_id",), width: int | None = None
) -> DataFrame:
    """``k`` distinct points drawn at random, repeatably: ``cluster, *id_cols, centroid``.

    Points are ranked by a seeded 64-bit hash of their identity and the first
    ``k`` are kept; Spark plans this as a distributed top-k, so each task sends
    at most ``k`` rows. Every point can be drawn, and the same seed and input
    give the same points. ``width`` is given for points of ``cached_points``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    features = F.array(*_x_names(width)) if width else F.col("features")
    key = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in id_cols])
    top = points.select(*id_cols, features.alias("centroid"), key.alias("_key")).orderBy(
        "_key", *id_cols
    ).limit(k)
    w = Window.orderBy("_key", *id_cols)
    return top.select((F.row_number().over(w) - 1).cast("int").alias("cluster"), *id_cols, "centroid")


def cluster_spread(points: DataFrame, sets: CentreSets, features: str = "features") -> DataFrame:
    """How tight each cluster is: ``model, cluster, n, mean_sq_distance, max_sq_distance``."""
    width = _width(sets)
    return partial_sums(with_elements(points, width, features), sets, width).select(
        "model", "cluster", "n", (F.col("cost") / F.col("n")).alias("mean_sq_distance"),
        F.col("farthest").alias("max_sq_distance"),
    )
