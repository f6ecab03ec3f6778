"""Command-line entry for the lexstats jobs.

Run with ``spark-submit`` (or ``python -m lexstats.cli`` for a local run)::

    python -m lexstats.cli word-statistics --input a.txt,texts/ --output out/
    python -m lexstats.cli keyed-word-statistics --input keyed/*.tsv --output out/
    python -m lexstats.cli merge-stat-lines --input runs.parquet --output merged/ --quarantine bad/
    python -m lexstats.cli merge-saved-stats --input saved.parquet --output merged/ --quarantine bad/
    python -m lexstats.cli stat-lines-to-table --input runs.parquet --output table/ --quarantine bad/

The process exits with status 1 when the job fails, for instance when the
output folder already exists, and prints the run counters as JSON otherwise.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from lexstats.plans import jobs as J
from lexstats.session import build_session
from lexstats.sources.text_files import split_path_list


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lexstats", description="Per-word paragraph statistics jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)
    for name in ("word-statistics", "keyed-word-statistics"):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True, help="comma-separated files, folders or globs")
        s.add_argument("--output", required=True, help="new output folder")
        s.add_argument("--format", default="text", help="text (one paragraph per line) or a table format such as parquet")
        s.add_argument("--column", default=None, help="text column of a table input")
    for name in ("merge-stat-lines", "merge-saved-stats", "stat-lines-to-table"):
        s = sub.add_parser(name)
        s.add_argument("--input", required=True, help="Parquet table of earlier results")
        s.add_argument("--output", required=True)
        s.add_argument("--quarantine", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    owned = SparkSession.getActiveSession() is None
    spark = build_session()
    try:
        if args.job == "word-statistics":
            result = J.run_word_statistics_job(spark, args.input, args.output, args.format, args.column or "text")
            print(json.dumps(result.counters))
        elif args.job == "keyed-word-statistics":
            result = J.run_keyed_word_statistics_job(spark, args.input, args.output, args.format, args.column or "line")
            print(json.dumps(result.counters))
        else:
            frames = [spark.read.parquet(p) for p in split_path_list(args.input)]
            table = frames[0]
            for f in frames[1:]:
                table = table.unionByName(f)
            run = {
                "merge-stat-lines": J.run_merge_stat_lines_job,
                "merge-saved-stats": J.run_merge_saved_stats_job,
                "stat-lines-to-table": J.run_stat_lines_to_table_job,
            }[args.job]
            rows = run(spark, table, args.output, args.quarantine).count()
            print(json.dumps({"rows": rows}))
        return 0
    except Exception as exc:
        print(f"lexstats: {args.job} failed: {exc}", file=sys.stderr)
        return 1
    finally:
        if owned:
            spark.stop()


if __name__ == "__main__":
    sys.exit(main())
