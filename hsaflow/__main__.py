"""Run one job from the command line.

    python -m hsaflow JOB DATA_DIR [--year N] [--as-of DATE] [--cutoff DATE] [--buckets N]
                                   [--out FOLDER] [--show N] [--master URL]

DATA_DIR holds the feeds as ``<feed>.parquet`` or as folders ``<feed>`` of
comma-separated text. Jobs take those of the first four options that their
``--list`` entry names. Without ``--out`` the first
N result rows are printed; with it the result is written as a new Parquet
version under FOLDER (earlier versions stay). ``python -m hsaflow --list``
lists the jobs.

    python -m hsaflow csv_report_run --feed members=FOLDER --feed dependents=FOLDER --feed claims=FOLDER
                                     --feed claim_details=FOLDER --feed transactions=FOLDER --out FOLDER [--as-of DATE]
    python -m hsaflow csv_feature_run --feed ... --out FOLDER [--year N] [--as-of DATE]

take each feed from a folder of comma-separated text and write comma-separated text under --out.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys


OPTIONS = {"year": int, "as_of": dt.datetime.fromisoformat, "cutoff": dt.datetime.fromisoformat, "buckets": int}


def options_of(job) -> list[str]:
    """Names of a job's parameters after (spark, data_dir)."""
    return list(inspect.signature(job).parameters)[2:]


def available_jobs() -> dict:
    """Every job taking (spark, data_dir) and options, by name."""
    from hsaflow.plans import jobs, lapse, model
    from hsaflow.streaming import jobs as streaming_jobs
    found = {}
    for module, prefix in ((jobs, ""), (streaming_jobs, "stream_"), (model, "deposit_label"), (lapse, "contribution_lapse_model")):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and name.startswith(prefix) and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"] and set(options_of(fn)) <= set(OPTIONS):
                found[name] = fn
    return found


def run_text_job(parser: argparse.ArgumentParser, args: argparse.Namespace) -> int:
    """Run a job whose feeds are text folders named one by one."""
    from hsaflow.plans import jobs, runs
    from hsaflow.session import build_session
    folders, report = dict(f.split("=", 1) for f in args.feed), args.job == "csv_report_run"
    needed = {"members", "dependents", "transactions"} | ({"claims", "claim_details"} if report else set())
    if missing := needed - set(folders):
        parser.error(f"{args.job} needs --feed {', '.join(sorted(missing))}")
    if not args.out:
        parser.error(f"{args.job} needs --out")
    spark, as_of = build_session(args.master), args.as_of or jobs.AS_OF
    if report:
        result = runs.csv_report_run(spark, folders, args.out, as_of)
    else:
        result = runs.csv_feature_run(spark, folders, args.out, args.year or 2014, as_of)
    result.show(args.show, truncate=False)
    return 0


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="python -m hsaflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    for option, kind in OPTIONS.items():
        parser.add_argument(f"--{option.replace('_', '-')}", type=kind)
    parser.add_argument("--feed", action="append", default=[], metavar="NAME=FOLDER")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            options = "".join(f" [--{option.replace('_', '-')}]" for option in options_of(jobs[name]))
            print(f"{name:36s} {doc}{options}")
        return 0
    if args.job in ("csv_report_run", "csv_feature_run"):
        return run_text_job(parser, args)
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")
    given = {option: getattr(args, option) for option in OPTIONS if getattr(args, option) is not None}
    if unknown := set(given) - set(options_of(jobs[args.job])):
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown))}")
    from hsaflow.session import build_session
    from hsaflow.sinks.snapshots import write_version
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data_dir, **given)
    if args.out:
        print(write_version(result, args.out, "parquet"))
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
