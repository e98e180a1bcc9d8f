"""Run a job: ``python -m hamsift JOB DATA_DIR [--work-dir DIR] [--config FILE] [--output DIR]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from hamsift.plans import all_jobs
from hamsift.session import start_session
from hamsift.settings import Settings
from hamsift.storage import staging


def _parse_job_arguments(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``NAME=VALUE`` arguments, decoding values as JSON unless the job expects a string."""
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    for assignment in assignments:
        name, separator, value = assignment.partition("=")
        if not separator:
            raise ValueError(f"expected NAME=VALUE, not {assignment!r}")
        is_string = (
            name in parameters
            and str(parameters[name].annotation).split(" | ")[0] == "str"
        )
        job_kwargs[name] = value if is_string else json.loads(value)
    return job_kwargs


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    jobs = jobs or all_jobs()
    job_help = "\n".join(
        f"  {name}: {jobs[name].__doc__.splitlines()[0]}" for name in sorted(jobs)
    )
    parser = argparse.ArgumentParser(
        "hamsift",
        epilog=f"jobs:\n{job_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--work-dir", help="where the job keeps its outputs and finds earlier ones"
    )
    parser.add_argument("--config", dest="settings", help="a TOML file of settings")
    parser.add_argument(
        "--output", help="a new folder for the result; else some rows are shown"
    )
    parser.add_argument("--master", help="the Spark master, if not set by spark-submit")
    parser.add_argument(
        "--with",
        dest="assignments",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a further argument of the job's function: a text, or a number or list in JSON",
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    try:
        job_kwargs = _parse_job_arguments(job, args.assignments)
        if args.work_dir:
            job_kwargs["work_dir"] = args.work_dir
        if args.settings:
            job_kwargs["settings"] = Settings.from_file(args.settings)
        inspect.signature(job).bind(None, args.data_dir, **job_kwargs)
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"{args.job}: {error}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("hamsift").setLevel(logging.INFO)
    spark = start_session(args.master)
    with staging(spark):
        result_df = job(spark, args.data_dir, **job_kwargs)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)


if __name__ == "__main__":
    main()
