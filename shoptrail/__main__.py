"""The command line: list the jobs, or run one."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from shoptrail.plans.catalog import (
    SUBJECTS,
    all_jobs,
    get_subject_jobs,
    run_periodically,
)
from shoptrail.session import build_session
from shoptrail.streaming.consumer import StreamOptions


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(arguments)
    if args.command == "list":
        for subject in SUBJECTS:
            print(subject)
            for name, job in get_subject_jobs(subject).items():
                print(f"  {name}: {inspect.getdoc(job).splitlines()[0]}")
        return

    job = all_jobs()[args.job]
    option_names = ("work_dir", "ingested", "trained")
    job_kwargs = {
        name: value for name in option_names if (value := getattr(args, name))
    }
    parameters = inspect.signature(job).parameters
    for name in job_kwargs.keys() - parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    if (args.every or args.trigger) and (args.output or not args.work_dir):
        parser.error("--every and --trigger need --work-dir, and take no --output")
    if args.trigger:
        if "options" not in parameters:
            parser.error(
                f"{args.job} has no stream to keep running; rerun it with --every"
            )
        job_kwargs["options"] = StreamOptions(every=timedelta(seconds=args.trigger))

    run_job = partial(job, build_session(args.master), args.data_dir, **job_kwargs)
    if args.every:
        for run_number, _ in enumerate(
            run_periodically(run_job, timedelta(seconds=args.every)), 1
        ):
            print(f"{args.job} has caught up (run {run_number})", flush=True)
    elif args.output:
        run_job().write.parquet(args.output)
    else:
        run_job().show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and what they do")
    run = subparsers.add_parser("run", help="run one job")
    run.add_argument(
        "job", choices=all_jobs(), metavar="JOB", help="a name from the list"
    )
    run.add_argument("data_dir", help="the folder with the input tables")
    run.add_argument(
        "--work-dir", help="the warehouse folder; reuse it to carry on from last time"
    )
    run.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    schedule = run.add_mutually_exclusive_group()
    schedule.add_argument(
        "--every", type=float, metavar="SECONDS", help="rerun at this interval"
    )
    schedule.add_argument(
        "--trigger",
        type=float,
        metavar="SECONDS",
        help="keep streams up, with a batch this often",
    )
    run.add_argument(
        "--ingested", action="store_true", help="train on the ingested events"
    )
    run.add_argument(
        "--trained", action="store_true", help="score with the published detectors"
    )
    run.add_argument("--master", help="the Spark master, unless spark-submit sets it")
    return parser


if __name__ == "__main__":
    main()
