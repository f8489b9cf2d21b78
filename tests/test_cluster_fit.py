"""Separation, outliers and drift of clusters, against comparing every pair of points."""

from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from plainstats.operators import cluster_fit, kmeans
from plainstats.plans import clustering


def frame(spark, x):
    return spark.createDataFrame([(k, list(map(float, v))) for k, v in enumerate(x)], "point_id bigint, features array<double>")


def labels(x, centres):
    return ((x[:, None] - np.array(centres, float)) ** 2).sum(-1).argmin(1)


def brute_silhouette(x, label):
    distances = ((x[:, None] - x) ** 2).sum(-1)
    scores = []
    for i, own in enumerate(label):
        others = np.arange(len(x)) != i
        mates = others & (label == own)
        if not mates.any():
            scores.append(0.0)
            continue
        a = distances[i, mates].mean()
        b = min(distances[i, label == j].mean() for j in set(label) - {own})
        scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return np.mean(scores)


def test_silhouette_matches_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(c, 1, (40, 3)) for c in (1000, 1004, 1020)] + [[[2000.0] * 3], [[1000.0] * 3] * 5])
    sets = {
        "three": [[1000.0] * 3, [1004.0] * 3, [1020.0] * 3, [2000.0] * 3],
        "unused": [[1000.0] * 3, [1e6] * 3, [1010.0] * 3],
        "one": [[0.0] * 3],
    }
    got = {r["model"]: (r["k"], r["silhouette"]) for r in cluster_fit.silhouette(frame(spark, x), sets).collect()}
    assert got["one"] == (1, None)
    for model, k in (("three", 4), ("unused", 2)):
        assert got[model][0] == k
        assert got[model][1] == pytest.approx(brute_silhouette(x, labels(x, sets[model])), rel=1e-9)
    none = cluster_fit.silhouette(frame(spark, x).limit(0), sets).collect()
    assert {(r["k"], r["silhouette"]) for r in none} == {(0, None)}


def test_silhouettes_of_the_tables_lie_in_range(spark, tables):
    found = clustering.kmeans_silhouette(spark, tables).collect()
    assert {r["model"] for r in found} == set(clustering.centre_sets(spark, tables))
    assert all(-1 <= r["silhouette"] <= 1 for r in found if r["k"] > 1)


def test_outliers_lie_beyond_the_exact_factor(spark):
    # Nine points on the centre and one apart: its distance is sqrt(10) = 3.16 times the spread.
    x = [(0, 0)] * 9 + [(3, 4)] + [(100, 0)] * 2
    got = {r["point_id"]: r for r in cluster_fit.outliers(frame(spark, x), [[0.0, 0.0], [100.0, 0.0]]).collect()}
    assert (got[9]["distance"], got[9]["cluster"]) == (5.0, 0) and got[9]["ratio"] == pytest.approx(10**0.5)
    assert [k for k, r in got.items() if r["is_outlier"]] == [9]
    assert (got[10]["cluster"], got[10]["ratio"]) == (1, 0.0)  # no spread
    equal = cluster_fit.outliers(frame(spark, [(0,), (2,)]), [[1.0]], factor=1.0)
    assert equal.where("is_outlier").count() == 0 and equal.where("ratio = 1").count() == 2


def test_every_valid_point_is_judged_once(spark, tables):
    found = clustering.point_outliers(spark, tables)
    assert found.count() == found.select("point_id").distinct().count() == clustering.valid_points(spark, tables).count()
    assert found.where(F.col("is_outlier") != (F.col("ratio") > 3)).count() == 0


def test_drift_against_numpy(spark, tables):
    points = clustering.clean_points(clustering.read_table(spark, tables, "points")).toPandas()
    x = np.stack(points["features"])
    base_end = datetime.datetime(2026, 11, 2)
    is_base = (points["arrived_at"] < base_end).to_numpy()
    sets = {"k4": clustering.centre_sets(spark, tables)["k4"]}
    base = kmeans.lloyd(frame(spark, x[is_base]), sets, clustering.CONVERGENCE_THRESHOLD)["k4"].centres
    label = labels(x, base)
    cost = ((x - np.array(base)[label]) ** 2).sum(1)
    days = points["arrived_at"].dt.normalize()
    monday = (days - points["arrived_at"].dt.weekday.astype("timedelta64[D]")).dt.date.to_numpy()
    got = {r["week_start"]: r for r in clustering.cluster_drift(spark, tables).where("model = 'k4'").collect()}
    assert set(got) == set(monday[~is_base])
    for week, row in got.items():
        own = ~is_base & (monday == week)
        shares = [np.bincount(label[rows], minlength=4) / rows.sum() for rows in (own, is_base)]
        assert row["n_points"] == own.sum()
        assert row["fit_ratio"] == pytest.approx(cost[own].mean() / cost[is_base].mean(), rel=1e-9)
        assert row["share_shift"] == pytest.approx(abs(shares[0] - shares[1]).sum() / 2, abs=1e-12)


def test_drift_without_base_points(spark):
    points = frame(spark, [(0,), (1,)]).withColumn("week", F.lit(7).cast("bigint"))
    assert cluster_fit.drift(points, {"m": [[0.0]]}, "week", base_period=0) == [("m", 7, 2, None, None)]
