"""Run a job from the command line: ``python -m closebell JOB --data-dir FOLDER [options]``.

Options are generated from the job function's parameters, plus the fields of ``Study`` if it takes one.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from closebell.operators import (
    cleaning,
    comovement,
    corrections,
    market,
    models,
    performance,
    portfolios,
    profiling,
    repairs,
)
from closebell.plans import reports, screen_review, upkeep, warehouse
from closebell.sources import calendars, exchange, index_files, price_files
from closebell.streaming import feeds
from closebell.study import Study

MODULES = [
    calendars,
    index_files,
    price_files,
    exchange,
    profiling,
    corrections,
    warehouse,
    upkeep,
    screen_review,
    cleaning,
    repairs,
    performance,
    market,
    portfolios,
    comovement,
    models,
    reports,
    feeds,
]
PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    float | None: lambda text: None if text == "none" else float(text),
    date: date.fromisoformat,
}


def find_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: functions that take a session and an input path and return a DataFrame."""
    jobs = {}
    for module in modules:
        for name, function in vars(module).items():
            if inspect.isfunction(function) and function.__module__ == module.__name__:
                signature = inspect.signature(function)
                path_params = {"data_dir", "landing_dir", "csv_path"} & set(
                    signature.parameters
                )
                if path_params and signature.return_annotation is DataFrame:
                    jobs[name] = function
    return jobs


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = MODULES
) -> None:
    parser = argparse.ArgumentParser(
        prog="closebell", description="Run one of the jobs below on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--save", help="write the result as Parquet to this new folder"
        )

        parameters = dict(inspect.signature(job).parameters)
        if "study" in parameters:
            parameters |= inspect.signature(Study).parameters
        for parameter in parameters.values():
            flag = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            if parameter.annotation is bool:
                job_parser.add_argument(flag, action="store_true")
            elif parameter.annotation in PARSERS:
                job_parser.add_argument(
                    flag,
                    type=PARSERS[parameter.annotation],
                    required=required,
                    default=parameter.default,
                    help=None if required else "default: %(default)s",
                )

    arguments = vars(parser.parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save")
    if "study" in inspect.signature(job).parameters:
        arguments["study"] = Study(
            **{field.name: arguments.pop(field.name) for field in fields(Study)}
        )

    spark = SparkSession.builder.appName(f"closebell {job.__name__}").getOrCreate()
    result = job(spark, **arguments)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
