"""Per-student reports: class bands, nested transcripts, GPA variants and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    greatest,
    least,
    sort_array,
    struct,
    when,
)

from rollbook.functions.grading import earned_credits, is_graded, mean_points
from rollbook.functions.numbers import percent
from rollbook.operators.bands import define_band_function
from rollbook.operators.groups import OrderedGroups
from rollbook.plans.dimensions import enrollment_rows, inner_join_dimensions
from rollbook.plans.semesters import SEMESTER_KEYS, student_semesters, with_progress
from rollbook.policy import PROBATION_GPA
from rollbook.sources.formats import JSON
from rollbook.sources.records import Source, open_records
from rollbook.sources.scratch import materialize, scratch_folder
from rollbook.sources.stored import overwrite_table


def classify_students(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each student two class bands: one by grade points and one by earned credits.

    The lookup uses the SQL function ``class_band``, which remains registered in the session.
    """
    records = open_records(spark, source)
    define_band_function(records["classifications"], "class_band")
    totals = (
        enrollment_rows(records, "grade")
        .groupBy("student_id")
        .agg(
            F.sum("quality_point").alias("total_points"),
            earned_credits().alias("earned_credits"),
        )
    )
    return (
        records["students"]
        .join(totals, "student_id", "left")
        .fillna({"earned_credits": 0})
        .selectExpr(
            "student_id",
            "total_points",
            "earned_credits",
            "class_band(total_points) AS class_by_points",
            "class_band(earned_credits) AS class_by_credits",
        )
    )


def transcript_documents(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write one JSON transcript per student, for portals and data exchange.

    Semesters are listed in order, each with its offerings, GPA, and cumulative GPA and credits.
    """
    records = open_records(spark, source)
    semesters = student_semesters(
        records, offering_ids=sort_array(collect_set("offering_id"))
    )
    summary = struct(
        *SEMESTER_KEYS, "offering_ids", "gpa", "cumulative_gpa", "earned_credits"
    )
    sorted_semesters = sort_array(
        collect_list(struct("semester_no", summary.alias("summary")))
    )
    histories = (
        with_progress(semesters)
        .groupBy("student_id")
        .agg(sorted_semesters["summary"].alias("semesters"))
    )
    documents = (
        records["students"]
        .join(histories, "student_id", "left")
        .select(
            "student_id",
            "first_name",
            "last_name",
            coalesce("semesters", array()).alias("semesters"),
        )
    )
    return overwrite_table(
        documents, output or scratch_folder(spark, "documents"), JSON
    )


def gpa_policy_comparison(
    spark: SparkSession, source: Source, *, threshold: float = PROBATION_GPA
) -> DataFrame:
    """Compare each student's unweighted, credit-weighted and latest-attempt GPAs.

    ``standing_differs`` flags students who are on probation under one policy but not another.
    """
    records = open_records(spark, source)
    credit_hours = when(col("credits") > 0, col("credits"))
    latest_attempt = F.max(struct("end_date", "enrollment_id", "quality_point"))
    policies = {
        "plain_gpa": F.sum("points") / F.sum("graded_rows"),
        "weighted_gpa": F.sum("weighted_points") / F.sum("hours"),
        "replacement_gpa": avg("last_points"),
    }
    standing_differs = (least(*policies) < threshold) & (
        greatest(*policies) >= threshold
    )
    return (
        enrollment_rows(records, "grade", "term", "course", "student")
        .filter(is_graded())
        .groupBy("student_id", "course_id")
        .agg(
            count("*").alias("graded_rows"),
            F.sum("quality_point").alias("points"),
            F.sum(credit_hours).alias("hours"),
            F.sum(credit_hours * col("quality_point")).alias("weighted_points"),
            latest_attempt["quality_point"].alias("last_points"),
        )
        .groupBy("student_id")
        .agg(*(gpa.alias(name) for name, gpa in policies.items()))
        .withColumn("standing_differs", standing_differs)
    )


def class_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all students by GPA within their program and across the institution.

    Ties share a rank and leave a gap after it. To avoid sorting all students, ranks are computed
    from student counts per GPA and joined back.
    """
    records = open_records(spark, source)
    gpas = (
        enrollment_rows(records, "grade")
        .filter(is_graded())
        .groupBy("student_id")
        .agg(mean_points().alias("gpa"))
    )
    students = materialize(
        inner_join_dimensions(gpas, records, "program").select(
            "student_id", "program_id", "gpa"
        )
    )
    # Every student here has a program, so a null program_id marks the institution-wide grouping set.
    counts = students.groupingSets(
        [("program_id", "gpa"), ("gpa",)], "program_id", "gpa"
    ).count()
    ranks = (
        OrderedGroups.of(counts, ["program_id"], ["gpa"])
        .running_sums(at_most=col("count"))
        .totals(everyone=F.sum("count"))
        .rows()
        .withColumn("rank", col("everyone") - col("at_most") + 1)
    )
    program_ranks = ranks.select("program_id", "gpa", col("rank").alias("program_rank"))
    overall_ranks = ranks.filter(col("program_id").isNull()).select(
        "gpa",
        col("rank").alias("overall_rank"),
        percent("at_most", "everyone").alias("percentile"),
    )
    return (
        students.join(program_ranks, ["program_id", "gpa"])
        .join(overall_ranks, "gpa")
        .select(
            "student_id",
            "program_id",
            "gpa",
            "program_rank",
            "overall_rank",
            "percentile",
        )
    )
