"""Test that shuffle task counts scale with input size without changing the results."""

from __future__ import annotations

import math
import random
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from rollbook.catalog import JOBS, equivalent_sql
from rollbook.operators.coloring import first_fit_colors
from rollbook.operators.components import connected_components
from rollbook.operators.page_rank import page_rank
from rollbook.operators.repeated_join import RepeatedJoin
from rollbook.session import MAX_GROUP_ROWS, TASK_BYTES
from rollbook.sources.scratch import materialize
from tests.support.college import (
    FALL_23,
    FALL_24,
    SPRING_21,
    SPRING_23,
    SPRING_24,
    values,
)
from tests.support.comparison import assert_matches_sql

_TASK_BYTES = 700
_SCAN_BYTES = 2400
_SPARK_CONF = {
    TASK_BYTES.key: _TASK_BYTES,
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture
def cluster(session_with):
    """Return a session configured to treat a table of a few kilobytes as large."""
    return session_with(_SPARK_CONF)


@pytest.fixture
def records(college) -> str:
    rng = random.Random(1)
    courses = [college.course() for _ in range(16)]
    terms = (SPRING_21, SPRING_23, FALL_23, SPRING_24, FALL_24)
    offerings = [college.offering(term, course) for term in terms for course in courses]
    for student in range(1, 25):
        for offering in rng.sample(offerings, 60 if student == 1 else 16):
            college.enroll(student, offering, rng.choice("AAABCFW"))
    return college.save()


@pytest.fixture
def plans(cluster, monkeypatch) -> list[str]:
    """Capture the physical plan of each DataFrame that the session writes to Parquet."""
    captured_plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        if writer._spark is cluster:
            captured_plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return captured_plans


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_task_counts(plans: list[str], *keys: str) -> set[int]:
    """Return the task counts of shuffles on these keys, or 0 where AQE may coalesce partitions."""
    shuffles = re.findall(
        r"Exchange hashpartitioning\((.*?), (\d+)\), (\w+)", "".join(plans)
    )
    return {
        int(num_tasks) if origin == "REPARTITION_BY_NUM" else 0
        for columns, num_tasks, origin in shuffles
        if tuple(re.findall(r"(\w+)#", columns)) == keys
    }


def get_expected_task_count(records: str) -> int:
    return math.ceil(Path(records, "enrollments.parquet").stat().st_size / _TASK_BYTES)


@pytest.mark.parametrize(
    "name",
    [
        "peak_credit_load",
        "program_scorecard_closing",
        "honor_roll",
        "probation_risk_model",
        "study_breaks",
        "best_semester_gpas",
        "next_semester_gpas",
        "cumulative_gpas",
        "cumulative_credits",
        "passed_all_courses",
        "running_gpa_ledger",
        "time_to_degree",
    ],
)
def test_student_shuffle_partitions_scale_with_enrollments_size(
    cluster, records, plans, name
):
    result_df = JOBS[name](cluster, records)

    assert get_shuffle_task_counts(
        [*plans, get_executed_plan(result_df)], "student_id"
    ) - {0} == {get_expected_task_count(records)}
    if sql := equivalent_sql(JOBS[name]):
        assert_matches_sql(result_df, sql, records)


@pytest.fixture
def one_reader(session_with):
    """Return a session that scans each table in a single task by default."""
    scan_conf = {
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 0,
    }
    return session_with({**_SPARK_CONF, **scan_conf, TASK_BYTES.key: _SCAN_BYTES // 8})


def get_enrollment_scan_task_counts(df) -> list[int]:
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size())]
    return [
        scan.inputRDD().getNumPartitions()
        for scan in scans
        if {"student_id", "offering_id"} <= set(scan.schema().fieldNames())
    ]


@pytest.mark.parametrize(
    "name",
    [
        "honor_roll",
        "probation_risk_model",
        "study_breaks",
        "best_semester_gpas",
        "next_semester_gpas",
        "cumulative_gpas",
        "cumulative_credits",
        "passed_all_courses",
        "running_gpa_ledger",
        "time_to_degree",
    ],
)
def test_scan_partitions_scale_with_enrollments_size(
    one_reader, records, monkeypatch, name
):
    task_counts = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        if writer._spark is one_reader:
            task_counts.extend(get_enrollment_scan_task_counts(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    result_df = JOBS[name](one_reader, records)

    size = Path(records, "enrollments.parquet").stat().st_size
    assert (
        min(task_counts + get_enrollment_scan_task_counts(result_df))
        >= size / _SCAN_BYTES
        > 1
    )
    if sql := equivalent_sql(JOBS[name]):
        assert_matches_sql(result_df, sql, records)


def test_skewed_student_key_does_not_reduce_parallelism(cluster, records):
    cluster.conf.set(MAX_GROUP_ROWS.key, 40)

    loads_df = JOBS["peak_credit_load"](cluster, records)

    assert get_expected_task_count(records) in get_shuffle_task_counts(
        [get_executed_plan(loads_df)], "student_id", "_share"
    )
    assert loads_df.rdd.getNumPartitions() == get_expected_task_count(records)
    assert_matches_sql(loads_df, equivalent_sql(JOBS["peak_credit_load"]), records)


def test_connected_components_partitions_edges_despite_hub_skew(cluster, plans):
    cluster.conf.set(MAX_GROUP_ROWS.key, 100)
    edges_df = materialize(
        cluster.range(2, 600).select((col("id") % 2).alias("hub"), "id")
    )

    assert values(connected_components(edges_df)) == [
        (node, node % 2) for node in range(600)
    ]
    assert (
        max(get_shuffle_task_counts(plans, "a", "_share")) > 2
        and max(get_shuffle_task_counts(plans, "b")) > 2
    )


def test_page_rank_iterations_do_not_shuffle_edges(cluster, plans):
    edges_df = cluster.range(40).selectExpr(
        "id AS source", "(id + 1) % 40 AS target", "id + 1 weight"
    )

    scores_df = page_rank(cluster.range(40).toDF("node"), edges_df, iterations=2)

    assert [score for _, score in values(scores_df)] == pytest.approx(
        [1 / 40] * 40, rel=1e-12
    )
    edge_join_plan = re.search(
        r"ShuffledHashJoin \[tile#.*?FileScan[^\n]*", plans[-1], re.S
    ).group()
    assert "Bucketed: true" in edge_join_plan and "Exchange" not in edge_join_plan


def test_repeated_join_partitions_scale_with_table_size(cluster):
    df = materialize(cluster.range(1000).selectExpr("id % 500 AS key", "id"))

    with RepeatedJoin(df, "key") as repeated_join:
        joined_df = repeated_join.join(cluster.range(500).toDF("key"))
        assert max(get_shuffle_task_counts([get_executed_plan(joined_df)], "key")) > 2
        assert values(joined_df) == values(df)


def test_coloring_partitions_scale_with_memberships_size(cluster, plans):
    members_df = materialize(
        cluster.range(600).selectExpr("0 part", "id DIV 2 `group`", "id node")
    )

    colors = dict(values(first_fit_colors(members_df)))

    assert all({colors[node], colors[node + 1]} == {1, 2} for node in range(0, 600, 2))
    assert min(get_shuffle_task_counts(plans, "part", "group")) > 2


def test_similar_students_ranking_and_verification_partitions_scale_with_input(
    cluster, records, plans
):
    pairs_df = JOBS["similar_students"](cluster, records)

    assert min(get_shuffle_task_counts(plans, "owner")) > 2
    assert (
        max(get_shuffle_task_counts([get_executed_plan(pairs_df)], "owner_b", "item"))
        > 2
    )
    assert_matches_sql(pairs_df, equivalent_sql(JOBS["similar_students"]), records)


def test_course_pairs_use_more_shuffle_tasks_than_schedules(cluster, records):
    pairs_df = JOBS["courses_taken_together"](cluster, records)

    plan = [get_executed_plan(pairs_df)]
    schedule_tasks = max(
        get_shuffle_task_counts(plan, "student_id", "year", "semester")
    )
    assert (
        min(get_shuffle_task_counts(plan, "course_id_a", "course_id_b"))
        > schedule_tasks
        > 2
    )
    assert_matches_sql(
        pairs_df, equivalent_sql(JOBS["courses_taken_together"]), records
    )


def test_recommendation_partitions_scale_with_input(spark, cluster, records):
    recommendations_df = JOBS["course_recommendations"](cluster, records)

    assert (
        min(
            get_shuffle_task_counts(
                [get_executed_plan(recommendations_df)], "student_id"
            )
        )
        > 2
    )
    assert values(recommendations_df) == values(
        JOBS["course_recommendations"](spark, records)
    )
