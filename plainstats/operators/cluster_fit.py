"""How well given centres fit points: separation, outliers, drift.

``points`` may come from ``kmeans.cached_points``. Clusters are reduced to a few
numbers each (count, sum, squared distances), so no pair of points is compared
and only one row per cluster reaches the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plainstats.operators.kmeans import CentreSets, assign, partial_sums, sq_distances, with_elements

# The functions below run inside Python workers. Shipping this module's code
# with them (rather than a reference to it) means executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OUTLIER_FACTOR = 3.0


def _width(sets: CentreSets) -> int:
    return len(next(iter(sets.values()))[0])


def silhouette(points: DataFrame, sets: CentreSets) -> DataFrame:
    """Mean silhouette of every set over squared Euclidean distances: ``model, k, silhouette``.

    The mean squared distance of a point to those of a cluster is its squared
    distance to their mean plus their own mean squared distance to it. ``k``
    counts the clusters with points; with one, the silhouette is null.
    """
    width = _width(sets)
    names = [f"_x{i}" for i in range(width)]
    points_x = with_elements(points, width)
    rows = partial_sums(points_x, sets, width).collect()
    clusters = {}
    for model, centres in sets.items():
        own = sorted((row for row in rows if row["model"] == model), key=lambda row: row["cluster"])
        if own:
            hit = np.array([row["cluster"] for row in own])
            sizes = np.array([row["n"] for row in own], float)
            means = np.array([[row[f"_s{i}"] for i in range(width)] for row in own]) / sizes[:, None]
            around_centres = np.array([row["cost"] for row in own]) / sizes
            centres = np.array(centres, float)[hit]
            spreads = np.maximum(around_centres - ((means - centres) ** 2).sum(axis=1), 0)
            clusters[model] = (centres, sizes, means, spreads)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[names].to_numpy(dtype=float)
            for model, (centres, sizes, means, spreads) in clusters.items():
                if len(centres) < 2:
                    continue
                total = 0.0
                for part, to_centres in sq_distances(x, centres):
                    own = to_centres.argmin(axis=1)
                    ((_, distances),) = sq_distances(x[part], means)
                    distances += spreads
                    at = np.arange(len(own)), own
                    inner = distances[at] * sizes[own] / np.maximum(sizes[own] - 1, 1)
                    distances[at] = np.inf
                    outer = distances.min(axis=1)
                    larger = np.maximum(inner, outer)
                    is_scored = (sizes[own] > 1) & (larger > 0)
                    total += ((outer - inner)[is_scored] / larger[is_scored]).sum()
                yield pd.DataFrame({"model": [model], "total": [total]})

    totals = points_x.select(*names).mapInPandas(score, "model string, total double").groupBy("model").agg(F.sum("total"))
    found = dict(map(tuple, totals.collect()))
    result = []
    for model in sets:
        sizes = clusters[model][1] if model in clusters else np.zeros(0)
        result.append((model, len(sizes), float(found[model] / sizes.sum()) if model in found else None))
    return points.sparkSession.createDataFrame(result, "model string, k int, silhouette double")


def outliers(points: DataFrame, centres: list[list[float]], factor: float = OUTLIER_FACTOR, id_col: str = "point_id") -> DataFrame:
    """Every point with its place in its cluster: ``point_id, cluster, distance, ratio, is_outlier``.

    ``ratio`` is the distance to the nearest centre divided by the cluster's
    spread, the root mean square of these distances; it is 0 without spread.
    """
    sets = {"": centres}
    sums = partial_sums(with_elements(points, len(centres[0])), sets, len(centres[0])).collect()
    spreads = points.sparkSession.createDataFrame(
        [(row["cluster"], float(np.sqrt(row["cost"] / row["n"]))) for row in sums], "cluster int, spread double"
    )
    distance = F.sqrt("sq_distance")
    ratio = F.when(F.col("spread") > 0, distance / F.col("spread")).otherwise(0.0)
    # One row per centre, of which kmeans bounds the number.
    return assign(points, sets, id_col).join(F.broadcast(spreads), "cluster").select(
        id_col, "cluster", distance.alias("distance"), ratio.alias("ratio"), (ratio > factor).alias("is_outlier")
    )


def drift(points: DataFrame, sets: CentreSets, period: str, base_period: int) -> list[tuple]:
    """How the points of each period fit the centres, compared with those of ``base_period``.

    ``period`` is a bigint column without nulls. Returns ``(model, period,
    n_points, fit_ratio, share_shift)``: the mean squared distance to the
    nearest centre divided by the base's, and half the sum over clusters of the
    difference between the shares of points. Both are None without base points,
    the first also if those lie on their centres.
    """
    width = _width(sets)
    sums = partial_sums(with_elements(points, width), sets, width, by=period).toPandas()
    found = []
    for model, own in sums.groupby("model"):
        sizes = own.pivot_table(index=period, columns="cluster", values="n", aggfunc="sum", fill_value=0)
        costs = own.groupby(period)["cost"].sum()
        totals = sizes.sum(axis=1)
        has_base = base_period in totals.index
        for at in totals.index.drop(base_period) if has_base else totals.index:
            fit_ratio = share_shift = None
            if has_base:
                base_cost = costs[base_period] / totals[base_period]
                fit_ratio = float(costs[at] / totals[at] / base_cost) if base_cost > 0 else None
                shares = sizes.loc[[at, base_period]].div(totals[[at, base_period]], axis=0)
                share_shift = float((shares.iloc[0] - shares.iloc[1]).abs().sum() / 2)
            found.append((model, int(at), int(totals[at]), fit_ratio, share_shift))
    return found
