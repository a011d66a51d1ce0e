"""Running one corpus job from a shell: ``python -m hearthline.llm JOB --data FOLDER --out NEW_FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from hearthline.llm import queries
from hearthline.session import get_local_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job of :mod:`hearthline.llm.queries` and write its result as Parquet."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    jobs = {
        name: job
        for name, job in functions
        if job.__module__ == queries.__name__
        and "data_dir" in inspect.signature(job).parameters
    }
    parser = argparse.ArgumentParser(prog="hearthline.llm")
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, benchmark and pages",
    )
    parser.add_argument(
        "--out", required=True, help="folder for the result, which must not exist yet"
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="start a session on this machine"
    )
    args = parser.parse_args(argv)

    spark = (
        get_local_session(args.local)
        if args.local
        else SparkSession.builder.appName("hearthline").getOrCreate()
    )
    jobs[args.job](spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
