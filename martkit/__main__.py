"""Command line: run the daily publish or any warehouse job.

    spark-submit -m martkit publish --sources DIR --output DIR --run-date 2024-10-01
    spark-submit -m martkit run JOB --sources DIR --output DIR [--format parquet]
    python -m martkit list

``publish`` exits with status 1 after reporting when any check fails.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = ["martkit.plans." + m for m in (
    "warehouse", "storage", "loads", "checks", "quality_jobs", "analytics", "rotations", "distributions",
    "network", "models", "incremental_jobs")] + ["martkit.streaming.jobs"]


def jobs() -> dict:
    """Every public function taking (spark, source_dir) in the job modules."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "source_dir"]:
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="martkit")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="check sources, build, check staged results, publish")
    pub.add_argument("--sources", required=True)
    pub.add_argument("--output", required=True)
    pub.add_argument("--run-date", required=True)
    pub.add_argument("--expected-fact-rows", type=int)
    pub.add_argument("--expected-dimension-rows", type=int)
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--sources", required=True)
    run.add_argument("--output", required=True)
    run.add_argument("--format", default="parquet")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"martkit-{args.command}").getOrCreate()
    if args.command == "publish":
        from martkit.plans.storage import validated_daily_publish

        report = validated_daily_publish(spark, args.sources, args.run_date, args.expected_fact_rows,
                                         args.expected_dimension_rows, output_root=args.output)
        rows = report.collect()
        for r in rows:
            print(f"{r['position']:>2} {'ok  ' if r['success'] else 'FAIL'} {r['table_name']}.{r['column_name']} "
                  f"{r['check_name']} rows={r['row_count']} unexpected={r['unexpected_count']} "
                  f"sample={r['sample']}")
        return 0 if all(r["success"] for r in rows) else 1
    table = jobs()[args.job](spark, args.sources)
    table.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
