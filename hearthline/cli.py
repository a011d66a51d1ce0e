"""Command-line interface for running jobs from a shell, a scheduler or ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hearthline import plans, streaming
from hearthline.feeds.runner import FEEDS
from hearthline.plans.loads import backfill
from hearthline.session import get_local_session
from hearthline.settings import PlantSettings, use_settings
from hearthline.sinks.warehouse import Warehouse
from hearthline.streaming.microbatch import Pace


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the functions in ``plans`` and ``streaming`` whose required parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = inspect.signature(function).parameters.values()
                if [p.name for p in parameters if p.default is p.empty] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--out",
        required=True,
        help="warehouse folder; a later run continues from what is there",
    )
    common_parser.add_argument(
        "--local", type=int, metavar="CORES", help="start a session on this machine"
    )
    common_parser.add_argument(
        "--settings", type=Path, metavar="FILE", help="plant settings as a JSON object"
    )

    parser = argparse.ArgumentParser(prog="hearthline")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="show all jobs and what they do")
    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job and store its result"
    )
    run_parser.add_argument("job", choices=job_names, metavar="JOB")
    run_parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep a streaming job running at this interval",
    )
    backfill_parser = subparsers.add_parser(
        "backfill",
        parents=[common_parser],
        help="load feeds for one day or a range of days",
    )
    backfill_parser.add_argument("first_day", type=date.fromisoformat)
    backfill_parser.add_argument("last_day", type=date.fromisoformat, nargs="?")
    backfill_parser.add_argument(
        "--feeds", nargs="+", choices=list(FEEDS), default=list(FEEDS)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """List the jobs, or run one and print the path of its result."""
    jobs = discover_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return

    if args.command == "backfill":
        job = backfill
        options = {
            "first_day": args.first_day,
            "last_day": args.last_day,
            "feeds": args.feeds,
        }
    else:
        job = jobs[args.job]
        options = {"pace": Pace(interval_seconds=args.every)} if args.every else {}
    job_params = inspect.signature(job).parameters
    if "pace" in options and "pace" not in job_params:
        parser.error(f"{args.job} is not a streaming job")
    if "out_dir" in job_params:
        options["out_dir"] = args.out

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("hearthline").setLevel(logging.INFO)
    spark = (
        get_local_session(args.local)
        if args.local
        else SparkSession.builder.appName("hearthline").getOrCreate()
    )
    warehouse = Warehouse(spark, args.out)
    with use_settings(
        args.settings and PlantSettings.from_json(args.settings.read_text())
    ):
        warehouse.save(job(spark, args.data, **options), "result")
    print(warehouse.run_path("result"))
