"""Run one job from the command line and write its answer as Parquet.

    python -m unistats.cli grade_stats --tables /data/tables --out /data/answers/grade_stats
    python -m unistats.cli busiest_subject_in_term --tables /data/tables --out /tmp/x -p term=6 -p grade_text=9
    python -m unistats.cli --list

Parameters are passed as ``-p name=value`` and converted to the type of the
job's default value. Jobs that keep streaming state or cut lineage need
``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from unistats.plans import analytics, exams, feed, publications, reports

MODULES = (exams, publications, feed, analytics, reports)
HELPERS = {"exam_lines", "sittings", "records", "publication_lines", "exam_results", "feed_source",
           "write_core_reports", "read_reports"}
# Jobs that write several tables themselves: name -> function of (spark, tables, out).
WRITERS = {"write_exam_ingest", "write_publication_ingest", "write_core_reports"}


def jobs() -> dict:
    """Every job function of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS:
                found[name] = fn
    return found


def _typed(fn, assignments: list[str]) -> dict:
    params = inspect.signature(fn).parameters
    out = {}
    for item in assignments:
        key, _, raw = item.partition("=")
        default = params[key].default
        out[key] = type(default)(raw) if default is not inspect.Parameter.empty and default is not None else raw
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="unistats", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables", help="folder holding exam_lines.parquet, publication_lines.parquet, ...")
    parser.add_argument("--out", help="where to write the answer (Parquet)")
    parser.add_argument("-p", "--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:38s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    from unistats.session import build_session

    spark = build_session(args.master)
    if args.job in WRITERS:
        from unistats.plans import outputs, reports as report_jobs

        writer = getattr(outputs, args.job, None) or getattr(report_jobs, args.job)
        writer(spark, args.tables, args.out)
        return
    fn = registry[args.job]
    result = fn(spark, args.tables, **_typed(fn, args.param))
    result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
