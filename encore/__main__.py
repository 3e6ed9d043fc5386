"""Run one job or query over a data folder: ``python -m encore <name> <data_dir> [--out PATH]``.

Without ``--out`` the first rows are printed; with it the full result is written as
Parquet to a new location. ``python -m encore --list`` names every runner.
"""

from __future__ import annotations

import argparse

from encore.plans import runs
from encore.session import configure, local_session


def main(argv: list[str] | None = None) -> None:
    names = sorted(n[len("run_"):] for n in dir(runs) if n.startswith("run_"))
    parser = argparse.ArgumentParser(prog="python -m encore", description=__doc__)
    parser.add_argument("name", nargs="?", choices=names)
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this new location")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list runners and exit")
    parser.add_argument("--local", type=int, default=0, help="start a local session with this many cores")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(names))
        return
    if not args.data_dir:
        parser.error("data_dir is required")
    if args.local:
        spark = local_session(cores=args.local, shuffle_partitions=args.local)
    else:
        from pyspark.sql import SparkSession

        spark = configure(SparkSession.builder.getOrCreate())
    result = getattr(runs, f"run_{args.name}")(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
