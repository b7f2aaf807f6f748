"""Test physical plan structure, simulating tables too large to broadcast."""

from __future__ import annotations

import re
import threading

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from rollbook import Records, analytics, curriculum, reports, standing
from rollbook.catalog import equivalent_sql
from rollbook.plans.dimensions import ALL_DIMENSIONS, enrollment_rows
from rollbook.session import MAX_GROUP_ROWS
from rollbook.sources.bucketing import save_bucketed
from tests.support.college import FALL_23
from tests.support.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def cluster(session_with):
    """Return a session in which only the lookup tables fit under the broadcast threshold."""
    return session_with({"spark.sql.autoBroadcastJoinThreshold": 3000})


def get_formatted_plan(df) -> str:
    execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")


def get_table_scan(table: str, plan: str) -> str:
    return re.search(rf"{table}\.parquet\]\n(.+\n)+", plan).group()


def get_shuffle_keys(plan: str, carrying: str) -> list[str]:
    """Return the first partition key of each hash shuffle whose input has column `carrying`."""
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\((\w+)", plan
    )
    return [key for columns, key in shuffles if f"{carrying}#" in columns]


def test_enrollments_are_shuffled_twice_for_all_ten_dimensions(cluster, medium_sample):
    df = enrollment_rows(Records.from_folder(cluster, medium_sample), *ALL_DIMENSIONS)

    assert get_shuffle_keys(get_formatted_plan(df), carrying="enrollment_id") == [
        "offering_id",
        "student_id",
    ]


def test_enrollments_are_scanned_once_and_balanced_when_both_keys_are_skewed(
    session_with, college
):
    spark = session_with(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
            MAX_GROUP_ROWS.key: 100,
        }
    )
    college.take(1, FALL_23, "A", "B")
    college.tables["enrollments"] += college.tables["enrollments"][:1] * 4000

    df = enrollment_rows(
        Records.from_folder(spark, college.save()), "offering", "student"
    )

    plan = get_formatted_plan(df.filter("credits = 3 AND term_id = 1"))
    assert plan.count("enrollments.parquet]") == 1
    assert "EqualTo(credits,3)" in get_table_scan("enrollments", plan)
    assert "EqualTo(term_id,1)" in get_table_scan("offerings", plan)
    assert get_shuffle_keys(plan, carrying="enrollment_id") == [
        "offering_id",
        "student_id",
    ]
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 4002
        and len(partition_sizes) > 3
        and max(partition_sizes) < 2000
    )


def test_bucketed_enrollments_join_offerings_without_shuffle(
    session_with, small_sample, tmp_path
):
    spark = session_with(
        {"spark.sql.autoBroadcastJoinThreshold": 3000, MAX_GROUP_ROWS.key: 300}
    )
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")

    records = save_bucketed(spark, small_sample, "bucketed", buckets=8)

    entries = standing.probation_entries(spark, records)
    assert get_shuffle_keys(get_formatted_plan(entries), carrying="quality_point") == [
        "student_id"
    ]
    assert_matches_sql(
        entries, equivalent_sql(standing.probation_entries), small_sample
    )


def test_small_dimensions_are_broadcast(spark, medium_sample):
    df = enrollment_rows(Records.from_folder(spark, medium_sample), *ALL_DIMENSIONS)

    assert get_shuffle_keys(get_formatted_plan(df), carrying="enrollment_id") == []


def test_transcript_request_filter_is_pushed_down_to_both_large_scans(
    cluster, medium_sample
):
    plan = get_formatted_plan(reports.transcript_request(cluster, medium_sample))

    assert "EqualTo(student_id,111)" in get_table_scan("enrollments", plan)
    assert "EqualTo(student_id,111)" in get_table_scan("students", plan)


def test_reports_use_predicate_pushdown_and_column_pruning(cluster, medium_sample):
    plan = get_formatted_plan(reports.course_pass_rates(cluster, medium_sample))

    assert "In(program, [Applied Computing," in get_table_scan("programs", plan)
    assert "EqualTo(department_name,Computing & Mathematics)" in get_table_scan(
        "departments", plan
    )
    assert "Not(EqualTo(grade_id,9))" in get_table_scan("enrollments", plan)
    assert "struct<student_id:bigint,program_id:bigint>" in get_table_scan(
        "students", plan
    )
    assert "recorded_at" not in get_table_scan("enrollments", plan)


def test_semester_totals_and_windows_reuse_student_join_partitioning(
    cluster, medium_sample
):
    plan = get_formatted_plan(standing.probation_recoveries(cluster, medium_sample))

    assert get_shuffle_keys(plan, carrying="quality_point") == [
        "offering_id",
        "student_id",
    ]
    assert (
        get_shuffle_keys(plan, carrying="sum")
        == get_shuffle_keys(plan, carrying="graded_rows")
        == []
    )


def test_hardest_courses_applies_window_group_limit_before_shuffle(
    cluster, medium_sample
):
    plan = get_formatted_plan(analytics.hardest_courses(cluster, medium_sample))

    assert re.search(r"WindowGroupLimit\n.*\n.*Partial", plan)


@pytest.mark.parametrize(
    "job",
    [
        standing.degree_audit,
        standing.requirement_backlog,
        curriculum.timetable_clashes,
        curriculum.cancellation_impact,
    ],
)
def test_joins_on_skewed_offerings_are_salted(
    session_with, small_sample, monkeypatch, job
):
    spark = session_with(
        {"spark.sql.autoBroadcastJoinThreshold": -1, MAX_GROUP_ROWS.key: 300}
    )
    plans = []
    original_fn = DataFrameWriter.parquet
    thread = threading.current_thread()

    def parquet_spy(writer, path):
        if threading.current_thread() is thread:
            plans.append(get_formatted_plan(writer._df))
        original_fn(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    plans.append(get_formatted_plan(job(spark, small_sample)))

    shuffles = re.findall(
        r"Exchange\nInput (.*)\nArguments: hashpartitioning(.*)", "".join(plans)
    )
    shuffle_keys = [
        re.findall(r"(\w+)#", keys) for cols, keys in shuffles if "student_id#" in cols
    ]
    assert ["offering_id"] not in shuffle_keys and ["course_id"] not in shuffle_keys
    assert any(
        keys[0] == "offering_id" and keys[-1] == "_share" for keys in shuffle_keys
    )
