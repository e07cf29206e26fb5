"""Command line: run one job over a folder of landed tables.

    python -m teachload workload_report /data/landed --year 2025 --term 2
    python -m teachload capacity_summary /data/landed --campus CAMPUS-AV --range 8 16
    python -m teachload workload_all_periods /data/landed --output /data/reports/loads
    python -m teachload land_workbooks /data/workbooks --landed /data/landed

Without ``--output`` the first rows are printed; with it the result is
written as Parquet to a path that must not exist yet. Jobs that maintain tables write them under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from teachload import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="teachload", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet")
    parser.add_argument("--year", type=int)
    parser.add_argument("--term", type=int)
    parser.add_argument("--include-partial", action="store_true")
    parser.add_argument("--campus", action="append", default=[])
    parser.add_argument("--sector", action="append", default=[])
    parser.add_argument("--posting", action="append", default=[])
    parser.add_argument("--range", nargs=2, type=float, metavar=("LO", "HI"))
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--landed", help="landed-tables folder (for land_workbooks)")
    parser.add_argument("--rows", type=int, default=50, help="rows to print without --output")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    accepted = inspect.signature(job).parameters
    options = {
        "year": args.year,
        "term": args.term,
        "include_partial": args.include_partial,
        "campuses": args.campus,
        "sectors": args.sector,
        "postings": args.posting,
        "load_range": tuple(args.range) if args.range else None,
        "landed_dir": args.landed,
    }
    kwargs = {k: v for k, v in options.items() if k in accepted}
    if "landed_dir" in accepted and not args.landed:
        parser.error(f"{args.job} needs --landed")
    spark = SparkSession.builder.appName(f"teachload-{args.job}").getOrCreate()
    result = job(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
