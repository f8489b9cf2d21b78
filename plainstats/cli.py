"""Command line for the batch jobs, for use with ``spark-submit``.

Examples::

    spark-submit plainstats/cli.py word-count /data/text_lines /results/counts
    spark-submit plainstats/cli.py short-word-count /data/text_lines /results/counts_at_most_5
    spark-submit plainstats/cli.py avg-word-length /data/text_lines /results/averages
    spark-submit plainstats/cli.py word-count --dir /data/corpus /results/counts
    spark-submit plainstats/cli.py land-lines /data/text_lines /landed/text_lines
    spark-submit plainstats/cli.py kmeans /data/point_lines /results/centroids 6 0.001 \
        --rejects /results/rejected_point_lines
    spark-submit plainstats/cli.py kmeans /data/points.csv /results/centroids 6 0.001 --format csv
    spark-submit plainstats/cli.py staff-reports "/data/extract/part-m-*" /results/staff
    spark-submit plainstats/cli.py staff-merge "/data/extract/part-m-*" /stored/staff /results/rejected_staff_lines

Input tables are Parquet; with ``--dir`` the text commands read a folder of
plain-text files instead, one per source. The staff commands read raw extract
files; ``staff-merge`` updates a table made by ``plainstats.versions``. The
session comes from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="plainstats")
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("word-count", "short-word-count", "avg-word-length"):
        s = sub.add_parser(name)
        s.add_argument("input")
        s.add_argument("output")
        s.add_argument("--dir", action="store_true", help="input is a folder of plain-text files, one per source")
    land = sub.add_parser("land-lines", help="write every text line once, partitioned by source")
    land.add_argument("input")
    land.add_argument("output")
    k = sub.add_parser("kmeans")
    k.add_argument("input")
    k.add_argument("output")
    k.add_argument("k", type=int)
    k.add_argument("threshold", type=float)
    k.add_argument("--rejects")
    k.add_argument("--max-iter", type=int, default=100)
    k.add_argument("--seed", type=int, default=1)
    k.add_argument("--format", choices=("lines", "csv"), default="lines")
    r = sub.add_parser("staff-reports", help="write the three employee reports over extract files")
    r.add_argument("input", help="path or pattern of the files")
    r.add_argument("output")
    r.add_argument("--first", type=int, default=5)
    m = sub.add_parser("staff-merge", help="merge extract files into the stored employee table")
    m.add_argument("input", help="path or pattern of the files")
    m.add_argument("store")
    m.add_argument("rejects", help="new folder for rejected lines")
    return p


def run(argv: list[str], spark: SparkSession) -> int:
    """Run one command; returns a process exit code."""
    from plainstats.operators import words
    from plainstats.plans import jobs
    from plainstats.sources.files import read_numbered_lines, read_text_dir, write_by_source
    from plainstats.sources.text_lines import distinct_lines

    args = _parser().parse_args(argv)
    if args.command in ("word-count", "short-word-count", "avg-word-length"):
        # Lines of files have no copies.
        lines = read_text_dir(spark, args.input) if args.dir else spark.read.parquet(args.input)
        if args.command == "avg-word-length":
            jobs.run_avg_word_length(lines, args.output, dedup=not args.dir)
        else:
            limit = words.SHORT_WORD_MAX_LENGTH if args.command == "short-word-count" else None
            jobs.run_word_count(lines, args.output, max_length=limit, dedup=not args.dir)
    elif args.command == "land-lines":
        lines = distinct_lines(spark.read.parquet(args.input), ("text", "written_at", "arrived_at"))
        write_by_source(lines, args.output, order=("line_no",))
    elif args.command == "kmeans":
        result = jobs.run_kmeans(
            spark, args.input, args.output, args.k, args.threshold,
            rejects_path=args.rejects, seed=args.seed, max_iter=args.max_iter, input_format=args.format,
        )
        print(f"passes={result.passes} shift={result.shift} converged={result.converged}")
    elif args.command == "staff-reports":
        jobs.run_staff_reports(spark, args.input, args.output, first=args.first)
    elif args.command == "staff-merge":
        jobs.run_staff_merge(read_numbered_lines(spark, args.input), args.store, args.rejects)
    return 0


def main() -> int:
    spark = SparkSession.builder.appName("plainstats").getOrCreate()
    try:
        return run(sys.argv[1:], spark)
    finally:
        spark.stop()


if __name__ == "__main__":
    sys.exit(main())
