"""Student headcounts for selected programs, by classification and GPA range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    inline,
    struct,
)

from rollbook.functions.grading import (
    is_finished,
    is_pass,
    mean_points,
    published_range_counts,
)
from rollbook.functions.text import is_one_of
from rollbook.operators.bands import classify
from rollbook.policy import LETTER_GRADES, PASS_MARK, PASSING_GRADES
from rollbook.reports.inputs import report_rows
from rollbook.reports.parameters import DEFAULT_PARAMETERS
from rollbook.sources.records import Source, open_records


def classification_headcount(
    spark: SparkSession,
    source: Source,
    *,
    programs: Sequence[str] = DEFAULT_PARAMETERS.headcount_programs,
    classifications: Sequence[str] = DEFAULT_PARAMETERS.headcount_classifications,
) -> DataFrame:
    """Return the total number of students in the given programs and classifications.

    Students are classified by total grade points, although the bands are defined in credit hours.
    A count of 0 returns no row. ``classification_breakdown`` classifies by earned credits.
    """
    records = open_records(spark, source)
    student_totals_df = (
        report_rows(records, "classification_headcount")
        .filter(is_one_of("program", programs))
        .groupBy("student_id")
        .agg(F.sum("quality_point").alias("points"))
    )
    return (
        classify(student_totals_df, records["classifications"], band=col("points"))
        .agg(count_if(is_one_of("band", classifications)).alias("student_count"))
        .filter(col("student_count") > 0)
    )


def passing_students_by_term(
    spark: SparkSession,
    source: Source,
    *,
    programs: Sequence[str] = DEFAULT_PARAMETERS.passing_programs,
    passing_grades: Sequence[str] = PASSING_GRADES,
    pass_mark: float = PASS_MARK,
) -> DataFrame:
    """Count students in the given programs with a grade of C or better, by term.

    Students with at least one pass are counted, and the classification is based on the whole
    group's total passing points. ``passed_all_courses`` requires a pass in every course and
    classifies each student individually.
    """
    records = open_records(spark, source)
    term_columns = ("semester", "year", "start_date", "end_date")
    term_totals_df = (
        report_rows(records, "passing_students_by_term")
        .filter(is_one_of("program", programs))
        .filter(is_one_of("grade", passing_grades) & is_finished() & is_pass(pass_mark))
        .groupBy(*term_columns)
        .agg(
            F.sum("quality_point").alias("points"),
            count_distinct("student_id").alias("student_count"),
        )
    )
    return (
        classify(
            term_totals_df, records["classifications"], classification=col("points")
        )
        .select(*term_columns, "classification", "student_count")
        .orderBy("start_date", "end_date")
    )


def gpa_distribution(
    spark: SparkSession,
    source: Source,
    *,
    semesters: Sequence[str] = DEFAULT_PARAMETERS.semesters,
    years: Sequence[int] = DEFAULT_PARAMETERS.years,
    programs: Sequence[str] = DEFAULT_PARAMETERS.programs,
) -> DataFrame:
    """Count students from the given programs in each of eight GPA ranges for a semester.

    A student has one GPA per sub-term and is counted once for each. If several semesters are
    selected, each gets a row with their combined counts. ``gpa_distribution_by_semester`` counts
    each student once and aggregates each semester separately.
    """
    return (
        report_rows(open_records(spark, source), "gpa_distribution")
        .filter(is_one_of("semester", semesters) & is_one_of("year", years))
        .filter(is_one_of("program", programs))
        .groupBy("student_id", "term_id", "year", "semester")
        .agg(mean_points().alias("gpa"))
        .agg(
            collect_set(struct("year", "semester")).alias("chosen"),
            *published_range_counts("gpa"),
        )
        .select(inline("chosen"), *(letter.column for letter in LETTER_GRADES))
    )
