"""Run one analysis from the command line.

    python -m emporium list
    python -m emporium sales_by_store_country /data/retail --show 20
    python -m emporium integrated_sales /data/retail --write /data/out/integrated_sales

``folder`` holds the raw tables as ``<name>.parquet``. ``--write`` stores the
result as Parquet (replacing that folder); otherwise rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from emporium import jobs
from emporium.session import build_session


def available_jobs() -> dict[str, object]:
    return {
        name: fn for name, fn in vars(jobs).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m emporium", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="analysis name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder with the raw tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--write", help="write the result as Parquet to this folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.job == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry or not args.folder:
        parser.error(f"give a job name from 'list' and a folder (got {args.job!r})")
    spark = build_session(app_name=f"emporium-{args.job}", master=args.master)
    result = registry[args.job](spark, args.folder)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
