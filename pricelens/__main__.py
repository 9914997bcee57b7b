"""Command line: run one job over a table folder.

    python -m pricelens daily_history --tables /data/tables --out /data/out/history
    python -m pricelens latest_price_gaps --tables /data/tables --show 20

Jobs that write keep their tables under the folder named by ``spark.checkpoint.dir``;
``--out`` additionally saves the job's result rows as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pricelens.plans import archive, history, ingest, pair_log, reports
from pricelens.session import build_session
from pricelens.streaming import jobs as streaming


def available_jobs() -> dict:
    """Every ``(spark, tables_dir)`` job of the plan and streaming modules, by name."""
    found = {}
    for module in (reports, ingest, archive, history, pair_log, streaming):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "tables_dir"] \
                    and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv=None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="pricelens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    parser.add_argument("--out", default=None, help="save the result rows here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables)
    if args.explain:
        result.explain("formatted")
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show and not args.explain:
        print(result.count())


if __name__ == "__main__":
    main()
