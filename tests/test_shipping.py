"""Python code that runs in workers does not need the package installed there."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent

SCRIPT = """
import sys
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from plainstats.operators import approx, kmeans
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false").getOrCreate())
points = spark.createDataFrame([(1, [0.0, 0.0]), (2, [9.0, 9.0])], "point_id bigint, features array<double>")
labels = sorted(r["cluster"] for r in kmeans.assign(points, {{"m": [[0.0, 0.0], [10.0, 10.0]]}}).collect())
lines = spark.createDataFrame([("s", 1, "a a b")], "source string, line_no bigint, text string")
top = approx.approx_top_words(lines, k=1).collect()
print(labels, top[0]["word"], top[0]["n_approx"])
spark.stop()
"""


def test_worker_functions_run_without_the_package_on_the_workers_path():
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    cwd = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT.format(root=str(ROOT))],
        cwd=cwd, env=env, capture_output=True, text=True, timeout=600,
    )
    assert out.returncode == 0, out.stderr[-2000:]
    assert "[0, 1] a 2" in out.stdout
