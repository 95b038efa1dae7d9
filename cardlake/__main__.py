"""Command line: load a folder of feeds into a warehouse folder.

    spark-submit -m cardlake load <feed_dir> <out_dir>      (or: python -m cardlake ...)

The session comes from ``spark-submit`` (master, memory, shuffle partitions);
only the library's adaptive-execution defaults are added.
"""

from __future__ import annotations

import argparse

from cardlake.plans.loading import load_warehouse
from cardlake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cardlake")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="load every feed of a folder into a warehouse folder")
    load.add_argument("feed_dir")
    load.add_argument("out_dir")
    load.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master, "cardlake-load", None)
    tables = load_warehouse(spark, args.feed_dir, args.out_dir)
    for name, table in tables.items():
        print(f"{name}: {table.count()} rows")


if __name__ == "__main__":
    main()
