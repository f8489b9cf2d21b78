"""k-means: tie-breaking, empty clusters, stopping, parsing and a NumPy model."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from plainstats.operators import kmeans
from plainstats.plans import clustering, jobs
from plainstats.sources.points import parse_point_lines


def _points(spark, coords):
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(coords)]
    return spark.createDataFrame(rows, "point_id bigint, features array<double>")


TWO_GROUPS = [(0, 0), (0, 2), (10, 0), (10, 2)]


def test_two_groups(spark):
    res = kmeans.lloyd(_points(spark, TWO_GROUPS), {"m": [[0, 0], [10, 0]]}, threshold=0.01)["m"]
    assert res.centres == [[0.0, 1.0], [10.0, 1.0]]
    assert res.history == [2.0, 0.0]
    assert res.sizes == [2, 2]


def test_empty_cluster_keeps_its_centre(spark):
    res = kmeans.lloyd(_points(spark, TWO_GROUPS), {"m": [[0, 0], [10, 0], [99, 99]]}, threshold=0.01)["m"]
    assert res.centres == [[0.0, 1.0], [10.0, 1.0], [99.0, 99.0]]
    assert res.history == [2.0, 0.0]
    assert res.sizes == [2, 2, 0]


def test_tie_goes_to_lowest_index(spark):
    res = kmeans.lloyd(_points(spark, [(0,), (1,), (2,)]), {"m": [[0], [2]]}, threshold=0.01)["m"]
    assert res.centres == [[0.5], [2.0]]
    assert res.history == [0.25, 0.0]


def test_identical_centres_never_use_the_second(spark, tables):
    labels = clustering.cluster_assignment(spark, tables).where(F.col("model") == "k3_tie")
    assert labels.where(F.col("cluster") == 1).count() == 0


def test_threshold_controls_passes(spark):
    pts = _points(spark, TWO_GROUPS)
    assert kmeans.lloyd(pts, {"m": [[0, 0], [10, 0]]}, threshold=2.0)["m"].passes == 1
    assert kmeans.lloyd(pts, {"m": [[0, 0], [10, 0]]}, threshold=1.5)["m"].passes == 2


def test_zero_passes_return_the_seeds(spark):
    res = kmeans.lloyd(_points(spark, TWO_GROUPS), {"m": [[0, 0], [10, 0]]}, threshold=0.0, max_iter=0)["m"]
    assert res.centres == [[0.0, 0.0], [10.0, 0.0]] and res.passes == 0


def _numpy_lloyd(x, centres, threshold, max_iter=100):
    centres = np.array(centres, dtype=float)
    passes = 0
    while True:
        d = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
        idx = d.argmin(1)
        shift, new = 0.0, centres.copy()
        for j in range(len(centres)):
            members = x[idx == j]
            if len(members):
                new[j] = members.mean(0)
                shift += ((new[j] - centres[j]) ** 2).sum()
        centres, passes = new, passes + 1
        if shift <= threshold or passes >= max_iter:
            return centres, np.bincount(idx, minlength=len(centres)), passes


def test_matches_numpy_model_on_the_tables(spark, tables):
    got = clustering.kmeans_from_seed_centroids(spark, tables).collect()
    x = np.array([r["features"] for r in clustering.valid_points(spark, tables).collect()])
    sets = clustering.centre_sets(spark, tables)
    for model in ("k2", "k3_far", "k3_tie", "k4"):
        centres, sizes, passes = _numpy_lloyd(x, sets[model], clustering.CONVERGENCE_THRESHOLD)
        mine = sorted((r for r in got if r["model"] == model), key=lambda r: r["cluster"])
        assert [r["passes"] for r in mine] == [passes] * len(mine)
        assert [r["size"] for r in mine] == list(sizes)
        np.testing.assert_allclose(np.array([r["centroid"] for r in mine]), centres, rtol=1e-9, atol=1e-9)


def test_cost_never_rises_between_passes(spark, tables):
    pts = clustering.valid_points(spark, tables)
    sets = {"k6": clustering.centre_sets(spark, tables)["k6"]}
    costs = []
    for _ in range(4):
        costs.append(kmeans.cost(pts, sets).first()["cost"])
        sets = {"k6": kmeans.lloyd(pts, sets, threshold=0.0, max_iter=1)["k6"].centres}
    assert all(b <= a + 1e-6 for a, b in zip(costs, costs[1:]))


def test_seed_sample_is_repeatable_and_distinct(spark, tables):
    a = clustering.kmeans_seed_sample(spark, tables).collect()
    b = clustering.kmeans_seed_sample(spark, tables).collect()
    assert sorted(a) == sorted(b)
    assert sorted(r["cluster"] for r in a) == list(range(6))
    assert len({r["point_id"] for r in a}) == 6
    other = kmeans.seed_sample(clustering.valid_points(spark, tables), 6, seed=2).collect()
    assert {r["point_id"] for r in other} != {r["point_id"] for r in a}


def test_seed_sample_with_k_above_point_count(spark):
    got = kmeans.seed_sample(_points(spark, [(1,), (2,)]), 5).collect()
    assert sorted(r["cluster"] for r in got) == [0, 1]


def test_point_line_parsing(spark):
    # Made-up point lines: quotes, exponents, blanks, bad values and widths.
    raw = [
        ("p.csv", 1, '"1.5", 2e1'),
        ("p.csv", 2, "   "),
        ("p.csv", 3, "x,1"),
        ("p.csv", 4, "nan,1"),
        ("p.csv", 5, "1,2,"),
        ("p.csv", 6, "1,2,3,4,5,6,7,8\r"),
        ("p.txt", 1, "1 2 3 4 5 6 7 8"),
        ("p.txt", 2, "1  2 3 4 5 6 7 8"),
        ("p.csv", 7, "1e999,1,1,1,1,1,1,1"),
    ]
    lines = spark.createDataFrame(raw, "file string, line_no bigint, line string")
    got = {(r["file"], r["line_no"]): (r["features"], r["reason"]) for r in parse_point_lines(lines).collect()}
    assert got[("p.csv", 1)] == ([1.5, 20.0], "width")
    assert ("p.csv", 2) not in got
    assert got[("p.csv", 3)][1] == "number"
    assert got[("p.csv", 4)][1] == "number"
    assert got[("p.csv", 5)][1] == "number"
    assert got[("p.csv", 6)] == ([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0], None)
    assert got[("p.txt", 1)][1] is None
    assert got[("p.txt", 2)][1] == "number"
    assert got[("p.csv", 7)][1] == "number"


def test_kmeans_job_writes_centres_inside_the_bounding_box(spark, tables, scratch_dir):
    out, rejects = f"{scratch_dir}/centres", f"{scratch_dir}/rejects"
    res = jobs.run_kmeans(spark, f"{tables}/point_lines.parquet", out, 6, 0.001, rejects_path=rejects)
    centres = spark.read.parquet(out).orderBy("cluster").collect()
    assert [r["cluster"] for r in centres] == list(range(6))
    assert res.converged or res.passes == 100
    pts = np.array([
        r["features"]
        for r in parse_point_lines(spark.read.parquet(f"{tables}/point_lines.parquet").where(F.col("file").endswith(".csv")))
        .where(F.col("reason").isNull())
        .collect()
    ])
    for r in centres:
        c = np.array(r["centroid"])
        assert np.all(c >= pts.min(0) - 1e-9) and np.all(c <= pts.max(0) + 1e-9)
    assert spark.read.parquet(rejects).count() > 0


def test_kmeans_job_refuses_bad_calls(spark, tables, scratch_dir):
    with pytest.raises(ValueError):
        jobs.run_kmeans(spark, f"{tables}/point_lines.parquet", f"{scratch_dir}/c", 0, 0.001)
    with pytest.raises(ValueError):
        jobs.run_kmeans(spark, "", f"{scratch_dir}/c", 3, 0.001)


def test_kmeans_job_fails_clearly_without_valid_points(spark, scratch_dir):
    # Made-up point lines, none of them a usable 8-number point.
    lines = spark.createDataFrame(
        [("p.csv", 1, "x,1"), ("p.csv", 2, "1,2,3"), ("p.csv", 3, "")], "file string, line_no bigint, line string"
    )
    src = os.path.join(scratch_dir, "lines")
    lines.write.parquet(src)
    with pytest.raises(ValueError, match="no valid point"):
        jobs.run_kmeans(spark, src, os.path.join(scratch_dir, "c"), 2, 0.01)


def test_kmeans_job_reads_comma_separated_files(spark, scratch_dir):
    # Made-up points in two files: two well separated groups, one bad line.
    rng = np.random.default_rng(0)
    a = rng.normal(0.0, 1.0, size=(40, 8))
    b = rng.normal(50.0, 1.0, size=(40, 8))
    folder = os.path.join(scratch_dir, "csv")
    os.makedirs(folder)
    for name, block in (("a.csv", a), ("b.csv", b)):
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(",".join(repr(float(x)) for x in row) for row in block) + "\nx,1\n")
    out, rejects = os.path.join(scratch_dir, "centres"), os.path.join(scratch_dir, "rejects")
    res = jobs.run_kmeans(spark, folder, out, 2, 1e-9, rejects_path=rejects, input_format="csv")
    centres = sorted((r["centroid"] for r in spark.read.parquet(out).collect()), key=lambda c: c[0])
    np.testing.assert_allclose(centres[0], a.mean(0), rtol=1e-9)
    np.testing.assert_allclose(centres[1], b.mean(0), rtol=1e-9)
    assert res.sizes and sorted(res.sizes) == [40, 40]
    assert spark.read.parquet(rejects).count() == 2


def test_nearest_matches_brute_force_across_chunks():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 3))
    centres = rng.normal(size=(2500, 3))
    idx, dist = kmeans.nearest(x, centres)
    full = ((x[:, None, :] - centres[None]) ** 2).sum(-1)
    np.testing.assert_array_equal(idx, full.argmin(1))
    np.testing.assert_allclose(dist, full.min(1), rtol=1e-12)


@pytest.mark.parametrize("k", [1, 3, 40])
def test_nearest_centres_equal_a_plain_search_with_ties(k):
    rng = np.random.default_rng(k)
    x, centres = rng.integers(-3, 4, (500, 8)) / 2, rng.integers(-3, 4, (k, 8)) / 2
    centres[-1] = centres[0]
    index, dist = kmeans.nearest(x, centres)
    every = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert (index == every.argmin(axis=1)).all() and (dist == every.min(axis=1)).all()
