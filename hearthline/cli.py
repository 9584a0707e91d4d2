"""Command-line interface: `python -m hearthline JOB --input DIR --output DIR`."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearthline.functions.status import FAIL
from hearthline.jobs import JOBS
from hearthline.plans.refresh import full_refresh
from hearthline.plans.release import roll_dashboard_release
from hearthline.plans.validation import REPORT, validate_extracts, verdict
from hearthline.scratch import scratch_scope
from hearthline.session import build_session
from hearthline.settings import DEFAULTS, Settings
from hearthline.sources.store import Store

LIST_SUPERSEDED = "list_superseded"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and show the first rows of its result. Return 1 if a check failed, else 0."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job in JOBS and not args.input:
        parser.error("a job needs --input")
    try:
        settings = Settings(**dict(args.set))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    spark = build_session(args.master, dict(pair.split("=", 1) for pair in args.conf))
    if args.job == LIST_SUPERSEDED:
        for path in Store(spark, args.output).superseded():
            print(path)
        return 0
    result_df = run_job(spark, args.job, args.input, args.output, settings)
    result_df.show(truncate=False)
    if JOBS[args.job] in (full_refresh, validate_extracts, roll_dashboard_release):
        result_df = Store(spark, args.output).table(REPORT).read()
        result_df.show(truncate=False)
    return int(
        "status" in result_df.columns and verdict(result_df).first()["status"] == FAIL
    )


def run_job(
    spark: SparkSession,
    job_name: str,
    input_dir: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the named job and clean up its scratch tables.

    If the job doesn't write its own output, its result is saved to a table named after the job.
    """
    job = JOBS[job_name]
    job_params = inspect.signature(job).parameters
    options = {"output_dir": output_dir, "settings": settings}
    with scratch_scope():
        result_df = job(
            spark,
            input_dir,
            **{key: options[key] for key in options if key in job_params},
        )
        if "output_dir" in job_params:
            return result_df
        return Store(spark, output_dir).table(job_name).replace(result_df)


def parse_setting(assignment: str) -> tuple[str, object]:
    """Parse `name=value`, casting the value to the type of that setting's default."""
    name, _, raw_value = assignment.partition("=")
    defaults = asdict(DEFAULTS)
    if name not in defaults:
        raise argparse.ArgumentTypeError(
            f"{name!r} is not one of: {', '.join(defaults)}"
        )
    if isinstance(defaults[name], tuple):
        return name, tuple(map(date.fromisoformat, raw_value.split(",")))
    if isinstance(defaults[name], date):
        return name, date.fromisoformat(raw_value)
    return name, type(defaults[name])(raw_value)


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name:<28}{inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    maintenance_help = (
        f"  {LIST_SUPERSEDED:<28}Print the output's folders that are no longer read."
    )
    parser = argparse.ArgumentParser(
        prog="hearthline",
        description="Run a housing analytics job on Spark. Exits with 1 if a check fails.",
        epilog="\n".join(["jobs:", *summaries, "", "upkeep:", maintenance_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=[*JOBS, LIST_SUPERSEDED], metavar="JOB")
    parser.add_argument("--input", help="the folder of input tables")
    parser.add_argument(
        "--output", required=True, help="the folder to store results in"
    )
    parser.add_argument(
        "--master", help="a Spark master URL, if not given to spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=parse_setting,
        metavar="NAME=VALUE",
        help="change a setting, such as focus_state=BC; separate several dates by commas",
    )
    return parser
