"""Run one job from the command line.

    python -m taxilake JOB SOURCE_DIR [--show N] [--output PATH]
    spark-submit --py-files taxilake.zip -m taxilake JOB SOURCE_DIR ...

The job's result is shown, or written as Parquet to ``--output``. The session
comes from the environment (``spark-submit`` settings or a local default);
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from taxilake.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="taxilake", description="Run a taxilake job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding the landed tables as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"taxilake-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
