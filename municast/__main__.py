"""Command line: run one job over a folder of tables and save its result.

    python -m municast list
    python -m municast run enrich_with_asof_snapshot --tables /data/tables --out /data/out/enriched
    python -m municast run backfill_run_range --tables /data/tables --out /data/out/current \\
        --arg first=2022060408 --arg last=2022060523

The session must name a shared ``spark.checkpoint.dir`` (``--checkpoint``
sets it when the cluster does not), since writing jobs use it for their
outputs.  Results are written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from municast.plans import averages, enrichment, exports, ingest, pipeline, reports
from municast.session import apply_recommended_conf

MODULES = [averages, enrichment, reports, ingest, pipeline, exports]


def jobs() -> dict:
    """Every public ``(spark, folder, ...)`` job of the plans modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="municast")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the <name>.parquet tables")
    run.add_argument("--out", required=True, help="where to write the result as Parquet")
    run.add_argument("--arg", action="append", default=[], help="job parameter as name=value")
    run.add_argument("--checkpoint", help="shared folder for spark.checkpoint.dir if the cluster sets none")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m municast list'")
    # A batch job needs no web UI; keep it off so the job opens no port.
    builder = SparkSession.builder.appName(f"municast {args.job}").config("spark.ui.enabled", "false")
    if args.checkpoint:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint)
    spark = builder.getOrCreate()
    apply_recommended_conf(spark)
    params = dict(a.split("=", 1) for a in args.arg)
    result = registry[args.job](spark, args.tables, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
