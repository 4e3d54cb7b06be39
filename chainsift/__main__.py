"""Run one named job from the command line.

    python -m chainsift <job> <root> [--out PATH] [--as-of YYYY-MM-DD] [--show N]

``root`` holds the export tables as ``<table>.parquet``.  With ``--out`` the
result is written there as Parquet (replacing it); otherwise ``--show`` rows
are printed.  ``python -m chainsift --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from chainsift.plans import jobs


def job_names():
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and name != "materialize")


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m chainsift", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")
    fn = getattr(jobs, args.job)
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = SparkSession.builder.appName(f"chainsift {args.job}").getOrCreate()
    df = fn(spark, args.root, **kwargs)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
