"""Run one job by name and write its result as Parquet.

    python -m tracklab source_summary /data/library /data/reports/source_summary

The output folder must not exist yet. Session settings come from the usual
Spark configuration (spark-submit options or spark-defaults), plus the
settings of ``tracklab.session``.
"""

from __future__ import annotations

import argparse
import sys

from tracklab import jobs, session


def job_names() -> list[str]:
    return sorted(n[len("run_"):] for n in dir(jobs) if n.startswith("run_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tracklab", description="Run a tracklab job and write its result.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir", help="folder holding the stored tables")
    parser.add_argument("out_dir", help="new folder for the result (Parquet)")
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession

    spark = session.apply(SparkSession.builder.appName(f"tracklab-{args.job}")).getOrCreate()
    getattr(jobs, f"run_{args.job}")(spark, args.tables_dir).write.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
