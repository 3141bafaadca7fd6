"""Run one job from the command line and print or save its result.

    python -m wagelens operators.paygap:pay_gap_national /data/wages
    python -m wagelens plans.refresh:full_refresh /data/wages --out /data/out

The first argument names a job function ``<module>:<name>`` below the
package, with or without its ``_job`` suffix; the second is the folder of
the stored tables.  ``--save`` writes the result as Parquet instead of
showing it.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from wagelens.session import OUTPUT_DIR_KEY, build_session


def resolve(spec: str):
    module, _, name = spec.partition(":")
    mod = importlib.import_module(f"wagelens.{module}")
    if name.endswith("_job"):
        return getattr(mod, name)
    return getattr(mod, f"{name}_job")


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m wagelens")
    ap.add_argument("job", help="<module>:<job>, e.g. operators.paygap:pay_gap_national")
    ap.add_argument("tables", help="folder holding the stored tables")
    ap.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    ap.add_argument("--out", default=None, help="folder for the tables that jobs write")
    ap.add_argument("--save", default=None, help="write the result as Parquet here")
    ap.add_argument("--rows", type=int, default=50, help="rows to show")
    args = ap.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    conf = {OUTPUT_DIR_KEY: args.out} if args.out else {}
    spark = build_session(args.master, **conf)
    df = resolve(args.job)(spark, args.tables)
    if args.save:
        df.write.mode("errorifexists").parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
