"""Run one job and store its result: ``python -m linkscope JOB DATA_DIR OUT [--format parquet|csv]``.

``DATA_DIR`` holds the tables as ``<name>.parquet``; the result is written to
``OUT``. ``python -m linkscope --list`` prints the jobs. ``--start``, ``--end``
and ``--page-limit`` bound the archive jobs, ``--sink`` names the format of ``archive_export``, ``--halves`` the classification jobs.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from linkscope.plans import analytics, archive, classify, crawl, links, pages, store, streams

_MODULES = (links, classify, analytics, crawl, pages, store, archive, streams)


def jobs() -> dict:
    """Every public job function ``(spark, data_dir)`` of the plans modules, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="linkscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    options = ("start", "end", "page_limit", "sink", "halves")
    parser.add_argument("--start", type=dt.date.fromisoformat, help="first day, YYYY-MM-DD")
    parser.add_argument("--end", type=dt.date.fromisoformat, help="day after the last, YYYY-MM-DD")
    parser.add_argument("--page-limit", type=int, help="pages per day")
    parser.add_argument("--sink", choices=("csv", "parquet"), help="format of the delivered archive files")
    parser.add_argument("--halves", nargs="+", help="half-year labels such as H1Y2010")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--ui", action="store_true", help="start the Spark web UI (off by default)")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.data_dir or not args.out:
        parser.error(f"need a known job, DATA_DIR and OUT; jobs: {', '.join(sorted(available))}")
    job = available[args.job]
    given = {name: getattr(args, name) for name in options if getattr(args, name) is not None}
    if unknown := set(given) - set(inspect.signature(job).parameters):
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = (
        SparkSession.builder.appName(f"linkscope-{args.job}")
        .config("spark.ui.enabled", "true" if args.ui else "false")
        .getOrCreate()
    )
    result = job(spark, args.data_dir, **given)
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)


if __name__ == "__main__":
    main()
