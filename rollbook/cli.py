"""CLI for ``python -m rollbook``: the ``list``, ``run``, ``load`` and ``populate`` subcommands."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from rollbook.catalog import JOBS, PACKAGES, Job
from rollbook.ingest.mapped import load_csv_sets
from rollbook.ingest.population import FileKind, populate_tables, open_populated_records
from rollbook.session import build_session
from rollbook.sources.deliveries import read_delivery_files
from rollbook.sources.formats import FORMATS
from rollbook.sources.records import Records, Source, open_records
from rollbook.sources.schemas import TABLES
from rollbook.sources.stored import overwrite_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(_format_job_list()))
        return
    if args.command == "load":
        spark = SparkSession.getActiveSession() or build_session(args.master)
        file_sets = dict(args.files)
        header_map = dict(args.header)
        load_csv_sets(
            spark, args.table, file_sets, header_map, args.output
        ).misfits.show(1000, False)
        return
    if args.command == "populate":
        mapping = json.loads(args.mapping.read_text(encoding="utf-8"))
        file_specs = {
            name: FileKind.usual(**config) for name, config in mapping.items()
        }
        spark = SparkSession.getActiveSession() or build_session(args.master)
        populate_tables(spark, args.folder, args.output, file_specs).show(1000, False)
        return

    job = JOBS[args.job]
    try:
        job_kwargs = parse_job_arguments(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    job_writes_output = "output" in inspect.signature(job).parameters
    if job_writes_output:
        job_kwargs["output"] = args.output
    spark = SparkSession.getActiveSession() or build_session(args.master)
    result = job(spark, _resolve_source(spark, args), **job_kwargs)
    if args.output is None:
        result.show(truncate=40)
        return
    if not job_writes_output:
        overwrite_table(result, args.output, FORMATS[args.format])
    print(f"{args.job} is stored in {args.output}")


def parse_job_arguments(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` strings into job keyword arguments, cast to their defaults' types."""
    defaults = dict(job.__kwdefaults__ or {})
    defaults.pop("output", None)
    params = defaults.pop("parameters", None)
    param_defaults = dataclasses.asdict(params) if params else {}
    job_kwargs = _parse_assignments(assignments, defaults | param_defaults)
    if params:
        overrides = {
            name: job_kwargs.pop(name) for name in param_defaults if name in job_kwargs
        }
        job_kwargs["parameters"] = dataclasses.replace(params, **overrides)
    return job_kwargs


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Academic records on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    source_group = run.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder that holds <table>.parquet")
    source_group.add_argument(
        "--database", help="catalog database that holds the tables"
    )
    source_group.add_argument(
        "--populated", help="output folder of the populate command"
    )
    run.add_argument(
        "--deliveries", help="read extract_lines from <folder>/<number>/<table>.csv"
    )
    run.add_argument(
        "--output", help="folder to store the result in; without it, show a preview"
    )
    run.add_argument(
        "--format", choices=FORMATS, default="parquet", help="unless the job has one"
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set a parameter of the job; repeat the name to give a list",
    )
    run.add_argument("--master", help="Spark master, if not given to spark-submit")
    load = subparsers.add_parser(
        "load", help="load CSV files under your own names as a table"
    )
    load.add_argument("table", choices=TABLES, metavar="TABLE")
    for flag, metavar in (("--files", "SET=PATH"), ("--header", "HEADER=COLUMN")):
        load.add_argument(
            flag, action="append", default=[], type=_pair, metavar=metavar
        )
    load.add_argument("--output", required=True, help="folder to store the table in")
    load.add_argument("--master", help="Spark master, if not given to spark-submit")
    populate = subparsers.add_parser(
        "populate", help="load a folder of CSV files into the tables"
    )
    populate.add_argument(
        "folder", help="folder of files, or of numbered deliveries of files"
    )
    populate.add_argument(
        "--mapping",
        required=True,
        type=Path,
        help='JSON file of {FILE_NAME: {"table": TABLE, "headers": {HEADER: COLUMN}}}',
    )
    populate.add_argument(
        "--output", required=True, help="folder to store the tables in"
    )
    populate.add_argument("--master", help="Spark master, if not given to spark-submit")
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _format_job_list() -> Iterator[str]:
    for package in PACKAGES:
        yield package.__name__
        for name in package.__all__:
            yield f"  {name:<31}{inspect.getdoc(JOBS[name]).splitlines()[0]}"


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.populated:
        source = open_populated_records(spark, args.populated)
    else:
        source = args.input or Records.from_catalog(spark, args.database)
    if args.deliveries:
        lines = read_delivery_files(spark, args.deliveries)
        return open_records(spark, source).replacing(extract_lines=lines)
    return source


def _parse_assignments(
    assignments: Sequence[str], defaults: Mapping[str, Any]
) -> dict[str, Any]:
    values: dict[str, Any] = {}
    for assignment in assignments:
        name, separator, text = assignment.partition("=")
        if not separator or name not in defaults:
            raise ValueError(
                f"cannot set {assignment!r}; the parameters are {sorted(defaults)}"
            )
        if isinstance(defaults[name], tuple):
            values.setdefault(name, []).append(
                _parse_as_type_of(defaults[name][0], text)
            )
        else:
            values[name] = _parse_as_type_of(defaults[name], text)
    return values


def _parse_as_type_of(default: Any, text: str) -> Any:
    if default is None:
        return json.loads(text) if text.startswith("[") else text
    if isinstance(default, date):
        return type(default).fromisoformat(text)
    return type(default)(text)
