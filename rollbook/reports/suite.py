"""Orchestration of the semester report suite."""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

from rollbook.reports.courses import (
    course_pass_rates,
    low_enrollment_courses,
    repeated_courses,
)
from rollbook.reports.headcounts import (
    classification_headcount,
    gpa_distribution,
    passing_students_by_term,
)
from rollbook.reports.inputs import JoinedRecords
from rollbook.reports.parameters import DEFAULT_PARAMETERS, ReportParameters
from rollbook.reports.probation import probation_exits, probation_students
from rollbook.reports.registrar import transcripts
from rollbook.reports.scorecard import program_scorecard
from rollbook.sources.fingerprints import fingerprints
from rollbook.sources.folders import Manifest
from rollbook.sources.literals import literal_table
from rollbook.sources.records import Records, Source, validate_tables, open_records
from rollbook.sources.schemas import ACADEMIC_TABLES
from rollbook.sources.scratch import scratch_folder, temporary_steps
from rollbook.sources.stored import overwrite_table

_SELF_WRITING_REPORTS = (transcripts, program_scorecard)

Report = Callable[..., DataFrame]


def run_report_suite(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    parameters: ReportParameters = DEFAULT_PARAMETERS,
    max_workers: int = 4,
) -> DataFrame:
    """Run and write all ten reports, and return the row and column counts of each.

    The input tables are validated first. Each report is written to ``<output>/<report>`` and then
    recorded in the manifest at ``<output>/_finished``. A rerun into the same folder skips completed
    reports whose inputs and parameters are unchanged. Up to ``max_workers`` reports run
    concurrently, and all reuse a single join of the large tables.
    """
    validate_tables(spark, source, ACADEMIC_TABLES)
    output = output or scratch_folder(spark, "reports")
    manifest = Manifest(spark, f"{output}/_finished")
    revision, completed = manifest.load()
    records = open_records(spark, source)
    input_fingerprints = fingerprints(
        **{table: records[table] for table in ACADEMIC_TABLES}
    )
    report_arguments = _arguments_by_report(parameters)
    cache_keys = {
        report.__name__: {
            "parameters": _to_json_compatible(arguments),
            "inputs": input_fingerprints,
        }
        for report, arguments in report_arguments.items()
    }
    up_to_date = {
        name: entry
        for name, entry in completed.items()
        if entry.get("basis") == cache_keys[name]
    }
    if up_to_date != completed:
        # Invalidate reports before overwriting them, so an interrupted run leaves no stale entry.
        revision, completed = revision + 1, up_to_date
        manifest.save(revision, completed)
    pending = [
        job for job in report_arguments.items() if job[0].__name__ not in completed
    ]
    with temporary_steps(), ThreadPoolExecutor(max_workers) as pool:
        if len(pending) > 1:
            records = JoinedRecords(records)
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_produce), spark, records, output, *job
            )
            for job in pending
        ]
        for future in as_completed(futures):
            if future.exception() is None:
                name, counts = future.result()
                completed[name] = {**counts, "basis": cache_keys[name]}
                revision += 1
                manifest.save(revision, completed)
    # Raise failures only after every successful report has been recorded in the manifest.
    for future in futures:
        future.result()

    report_names = [report.__name__ for report in report_arguments]
    return literal_table(
        spark,
        [
            (name, completed[name]["row_count"], completed[name]["column_count"])
            for name in report_names
        ],
        {"report": "string", "row_count": "bigint", "column_count": "int"},
    )


def _arguments_by_report(parameters: ReportParameters) -> dict[Report, dict[str, Any]]:
    course_arguments = {
        "departments": parameters.teaching_departments,
        "programs": parameters.programs,
    }
    probation_arguments = {"departments": parameters.probation_departments}
    return {
        transcripts: {},
        classification_headcount: {
            "programs": parameters.headcount_programs,
            "classifications": parameters.headcount_classifications,
        },
        passing_students_by_term: {"programs": parameters.passing_programs},
        course_pass_rates: course_arguments,
        low_enrollment_courses: course_arguments,
        gpa_distribution: {
            "semesters": parameters.semesters,
            "years": parameters.years,
            "programs": parameters.programs,
        },
        probation_students: probation_arguments,
        probation_exits: probation_arguments,
        program_scorecard: {"excluded_programs": parameters.excluded_programs},
        repeated_courses: {"current_term_end": parameters.current_term_end},
    }


def _produce(
    spark: SparkSession,
    records: Records,
    output: str,
    report: Report,
    arguments: dict[str, Any],
) -> tuple[str, dict[str, int]]:
    """Write one report and return its name with its row and column counts."""
    report_path = f"{output}/{report.__name__}"
    if report in _SELF_WRITING_REPORTS:
        stored_df = report(spark, records, output=report_path, **arguments)
    else:
        stored_df = overwrite_table(report(spark, records, **arguments), report_path)
    return report.__name__, {
        "row_count": stored_df.count(),
        "column_count": len(stored_df.columns),
    }


def _to_json_compatible(arguments: dict[str, Any]) -> dict[str, Any]:
    return json.loads(json.dumps(arguments, default=str))
