"""Teaching load and headcount metrics by department, instructor and subject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from rollbook.functions.numbers import percent, zero_if_null
from rollbook.operators.joins import join_null_safe
from rollbook.plans.dimensions import (
    enrollment_rows,
    offering_rows,
    inner_join_dimensions,
)
from rollbook.plans.seats import SEAT_KEYS, has_seat
from rollbook.plans.semesters import SEMESTER_KEYS, cumulative_window
from rollbook.policy import BREAK_EVEN_STUDENTS
from rollbook.sources.records import Source, open_records


def service_teaching(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate enrollments by teaching department and the student's home department.

    A department's own majors are included. Percentages are shares of enrollment rows, relative to
    the teaching department's total and to the overall total.
    """
    records = open_records(spark, source)
    per_student = (
        enrollment_rows(records, "teaching_department")
        .groupBy("student_id", "teaching_department_id")
        .agg(count("*").alias("entries"), F.sum("credits").alias("credits"))
    )
    names = records["departments"].select("department_id", "department_name")
    row_count = col("enrollment_rows")
    # Both windows see one row per department pair, so they do not grow with enrollment volume.
    department_total = F.sum(row_count).over(
        Window.partitionBy("teaching_department_id")
    )
    grand_total = F.sum(row_count).over(Window.partitionBy())
    return (
        inner_join_dimensions(per_student, records, "program")
        .groupBy("teaching_department_id", "home_department_id")
        .agg(
            F.sum("entries").alias("enrollment_rows"),
            count("*").alias("student_count"),
            F.sum("credits").alias("credit_hours"),
        )
        .join(
            names.toDF("teaching_department_id", "teaching_department"),
            "teaching_department_id",
        )
        .join(names.toDF("home_department_id", "home_department"), "home_department_id")
        .select(
            "teaching_department_id",
            "home_department_id",
            "teaching_department",
            "home_department",
            "enrollment_rows",
            "student_count",
            "credit_hours",
            percent(row_count, department_total).alias("percent_of_teaching"),
            percent(row_count, grand_total).alias("percent_of_all"),
        )
    )


def credit_hours_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up credit hours and headcount by year, teaching department and subject, with subtotals.

    Headcounts are distinct counts at each ``level``, so unlike credit hours they are not additive.
    """
    hierarchy = ("year", "department_id", "subject_id")
    level = (
        when(grouping("year") == 1, "total")
        .when(grouping("department_id") == 1, "year")
        .when(grouping("subject_id") == 1, "department")
        .otherwise("subject")
    )
    return (
        enrollment_rows(open_records(spark, source), "term", "teaching_department")
        .filter(col("year").isNotNull())
        .withColumnRenamed("teaching_department_id", "department_id")
        .rollup(*hierarchy)
        .agg(
            level.alias("level"),
            count("*").alias("enrollment_rows"),
            zero_if_null(F.sum("credits")).alias("credit_hours"),
            count_distinct("student_id").alias("student_count"),
        )
        .select("level", *hierarchy, "enrollment_rows", "credit_hours", "student_count")
    )


def instructor_workload(
    spark: SparkSession, source: Source, *, break_even: int = BREAK_EVEN_STUDENTS
) -> DataFrame:
    """Aggregate each instructor's sections, courses, students and credit hours per semester.

    Empty sections are included. Enrollments are deduplicated by student and offering, keeping the
    maximum credits.
    """
    records = open_records(spark, source)
    group_keys = ["employee_id", *SEMESTER_KEYS]
    offering_totals = (
        records["enrollments"]
        .filter(has_seat())
        .groupBy(*SEAT_KEYS)
        .agg(F.max("credits").alias("credits"))
        .groupBy("offering_id")
        .agg(count("*").alias("seats"), F.sum("credits").alias("credits"))
    )
    workloads = (
        offering_rows(records, "term", "instructor")
        .join(offering_totals, "offering_id", "left")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("offering_count"),
            count_distinct("course_id").alias("course_count"),
            zero_if_null(F.sum("credits")).alias("credit_hours"),
            count_if(zero_if_null("seats") < break_even).alias("below_break_even"),
        )
    )
    student_counts = (
        enrollment_rows(records, "term")
        .groupBy(*group_keys)
        .agg(count_distinct("student_id").alias("students"))
    )
    return join_null_safe(workloads, student_counts, group_keys, "left").select(
        *group_keys,
        "offering_count",
        "course_count",
        zero_if_null("students").alias("student_count"),
        "credit_hours",
        "below_break_even",
    )


def approx_subject_reach(
    spark: SparkSession, source: Source, *, precision: int = 16
) -> DataFrame:
    """Estimate yearly and cumulative distinct student counts for each subject.

    HyperLogLog sketches with ``2 ** precision`` registers are shuffled instead of student IDs.
    The union of a subject's yearly sketches counts a returning student only once. The default
    precision has a standard error of about 0.4 percent.
    """
    to_date_window = cumulative_window(Window.partitionBy("subject_id").orderBy("year"))
    cumulative_sketch = hll_union_agg("students").over(to_date_window)
    return (
        enrollment_rows(open_records(spark, source), "term", "subject")
        .dropna(subset=["student_id", "year"])
        .groupBy("subject_id", "year")
        .agg(
            count("*").alias("enrollment_rows"),
            hll_sketch_agg("student_id", precision).alias("students"),
        )
        .select(
            "subject_id",
            "year",
            "enrollment_rows",
            hll_sketch_estimate("students").alias("students_in_year"),
            hll_sketch_estimate(cumulative_sketch).alias("students_to_date"),
        )
    )
