"""Run one analysis or job by name.

    python -m urlscope https_by_label /data/phishing
    python -m urlscope eda_report /data/phishing --out /data/reports/eda_summary
    python -m urlscope --list

Any function ``name(spark, base_dir)`` of the plan modules can be run. Without
``--out`` the first rows are printed; with it the result is written as
Parquet (replacing what was there). Under spark-submit the cluster's session
settings apply; run directly, a local session is started.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from urlscope.plans import (
    crawling, eda, evaluation, experiments, features, feeds, history, maintenance, models, preparation, promotion, quality,
    reports, url_model, verdicts,
)

MODULES = [eda, evaluation, preparation, quality, maintenance, features, feeds, models, reports, crawling, promotion,
           url_model, history, experiments, verdicts]


def available() -> dict:
    """Plan functions taking ``(spark, base_dir)``, by name."""
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters)
            returns_frame = sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
            extra_have_defaults = all(sig.parameters[p].default is not inspect.Parameter.empty for p in params[2:])
            if params[:2] == ["spark", "base_dir"] and extra_have_defaults and returns_frame:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the named plan, print or write its result."""
    parser = argparse.ArgumentParser(prog="python -m urlscope", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="analysis or job to run")
    parser.add_argument("base_dir", nargs="?", help="folder holding the tables")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the available names")
    args = parser.parse_args(argv)
    jobs = available()
    if args.list or not args.name:
        print("\n".join(sorted(jobs)))
        return 0
    if args.name not in jobs or not args.base_dir:
        parser.error(f"unknown name {args.name!r} or missing table folder; see --list")
    from urlscope.session import local_session
    spark = local_session(f"urlscope-{args.name}")
    result = jobs[args.name](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
