"""Run one job over a book folder: ``python -m quire JOB ROOT [OUTPUT]``.

Without OUTPUT the first rows are printed; with it the result is written as
Parquet to that new folder. ``python -m quire --list`` names every job.

ROOT may also be a book that ``book_catch_up --store`` keeps; jobs then read it as its last run left it. Jobs run as of the
present time unless ``--now`` gives an instant, and a filter that is not given drops out.
"""

from __future__ import annotations

import argparse
import inspect
import json
from datetime import date

from quire import jobs
from quire.functions.clock import DEFAULT_TZ, Clock
from quire.plans.catch_up import current_book


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def _value(text: str) -> object:
    """A query parameter: a number, null or text in JSON, or any other text as it is."""
    try:
        value = json.loads(text)
    except ValueError:
        return text
    return value if value is None or isinstance(value, (int, float, str)) else text


#: Parameters that jobs may take, by option; those with None filter nothing.
FILTERS = ("project_id", "client_id", "status", "due_before", "include_done", "month", "limit")
OTHERS = ("sql", "params", "words", "store", "backup")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quire", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="new folder to write the result to")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--now", help="run as of this instant, such as 2026-08-21T18:30:00Z, instead of the present time")
    parser.add_argument("--tz", default=DEFAULT_TZ, help="time zone of the local calendar")
    parser.add_argument("--month", help="month to report, yyyy-MM")
    parser.add_argument("--project-id", type=int, help="only this project")
    parser.add_argument("--client-id", type=int, help="only this client")
    parser.add_argument("--status", help="only this status")
    parser.add_argument("--due-before", type=date.fromisoformat, help="only tasks due by this day, yyyy-MM-dd")
    parser.add_argument("--include-done", action="store_true", default=None, help="list finished tasks too")
    parser.add_argument("--limit", type=int, help="rows of a list, 1 to 200")
    parser.add_argument("--sql", help="the query that adhoc_sql runs")
    parser.add_argument("--param", dest="params", action="append", type=_value, help="value for the next ? of the query")
    parser.add_argument("--words", help="what book_search looks for")
    parser.add_argument("--store", help="folder of the book that book_catch_up keeps current")
    parser.add_argument("--backup", help="folder of the earlier book that book_compare compares with")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without OUTPUT")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return
    if not args.job or not args.root:
        parser.error("JOB and ROOT are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    job = getattr(jobs, args.job)
    takes = inspect.signature(job).parameters.keys()
    given = {name: getattr(args, name) for name in (*FILTERS, *OTHERS) if getattr(args, name) is not None}
    for name in given.keys() - takes:
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    given = {name: None for name in FILTERS if name in takes} | given
    clock = Clock.at(args.now, args.tz) if args.now else Clock.system(args.tz)
    if "instants" in takes:
        given["instants"] = [clock.now_utc_text]

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"quire {args.job}").getOrCreate()
    usual, jobs.CLOCK = jobs.CLOCK, clock
    try:
        result = job(spark, current_book(spark, args.root), **given)
    finally:
        jobs.CLOCK = usual
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
