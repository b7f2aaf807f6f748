"""Student progress metrics: retention, time to degree, study breaks and credit load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    inline,
    lead,
    median,
    min_by,
    struct,
    when,
)

from rollbook.functions.numbers import percent, zero_if_null
from rollbook.operators.partitions import repartition_if_large
from rollbook.plans.dimensions import enrollment_rows
from rollbook.plans.seats import SEAT_KEYS
from rollbook.plans.semesters import SEMESTER_KEYS, student_semesters, with_progress
from rollbook.policy import GRADUATION_CREDITS
from rollbook.sources.records import Source, open_records
from rollbook.sources.scratch import materialize


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute yearly enrollment and retention for each program's entry cohorts.

    Years in which a cohort has no enrolled students report 0. Returning students are counted again.
    """
    records = open_records(spark, source)
    cohort_keys = ["program_id", "entry_year"]
    histories = (
        enrollment_rows(records, "term", "program")
        .select("student_id", "program_id", "year")
        .dropna()
        .distinct()
        .groupBy("student_id", "program_id")
        .agg(F.min("year").alias("entry_year"), collect_list("year").alias("years"))
    )
    yearly_counts = materialize(
        histories.select(*cohort_keys, explode("years").alias("year"))
        .groupBy(*cohort_keys, "year")
        .count()
    )
    all_years = yearly_counts.agg(collect_set("year")).scalar()
    return (
        yearly_counts.filter(col("year") == col("entry_year"))
        .select(
            *cohort_keys, col("count").alias("cohort_size"), all_years.alias("years")
        )
        .withColumn("year", explode("years"))
        .filter(col("year") >= col("entry_year"))
        .join(yearly_counts, [*cohort_keys, "year"], "left")
        .select(
            *cohort_keys,
            "year",
            "cohort_size",
            zero_if_null("count").alias("enrolled_count"),
        )
        .withColumn("retention_percent", percent("enrolled_count", "cohort_size"))
    )


def time_to_degree(
    spark: SparkSession, source: Source, *, graduation_credits: int = GRADUATION_CREDITS
) -> DataFrame:
    """Compute graduate counts and mean and median semesters to degree for each entry cohort.

    A student graduates on reaching ``graduation_credits``. Only semesters in which the student
    was enrolled count towards the duration.
    """
    records = open_records(spark, source)
    semesters = student_semesters(records, "program")
    return (
        with_progress(semesters, graduation_credits)
        .groupBy("student_id", "program_id")
        .agg(
            min_by("year", "semester_no").alias("entry_year"),
            F.min(when(col("graduates"), col("semester_no"))).alias("duration"),
        )
        .groupBy("program_id", "entry_year")
        .agg(
            count("*").alias("cohort_size"),
            count("duration").alias("graduate_count"),
            avg("duration").alias("mean_semesters"),
            # The median buffers one count per duration, so the number of semesters bounds its size.
            median("duration").alias("median_semesters"),
        )
    )


def study_breaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find gaps between a student's regular semesters, with the GPA before and after each gap.

    Only Spring and Fall are regular semesters, so summer enrollment does not shorten a gap.
    """
    semester_index = 2 * col("year").cast("bigint") + (col("semester") == "Fall").cast(
        "int"
    )
    student_window = Window.partitionBy("student_id").orderBy("number")
    return (
        student_semesters(open_records(spark, source))
        .filter(col("semester").isin("Spring", "Fall"))
        .withColumn("number", semester_index)
        .withColumn(
            "next", lead(struct("number", *SEMESTER_KEYS, "gpa")).over(student_window)
        )
        .select(
            "student_id",
            col("year").alias("left_year"),
            col("semester").alias("left_semester"),
            col("next.year").alias("return_year"),
            col("next.semester").alias("return_semester"),
            (col("next.number") - col("number") - 1).alias("semesters_missed"),
            col("gpa").alias("gpa_before"),
            col("next.gpa").alias("gpa_after"),
        )
        .filter(col("semesters_missed") > 0)
    )


def peak_credit_load(spark: SparkSession, source: Source) -> DataFrame:
    """Find each student's peak concurrent credit load, its first date and the days spent at it.

    Sub-terms can overlap. The load only changes at term boundaries, so a sweep line over start and
    end events scales with the number of terms per student rather than the number of days.
    """
    records = open_records(spark, source)
    credits = col("credits")
    boundary_events = array(
        struct(col("start_date").alias("day"), credits.alias("change")),
        struct(date_add("end_date", 1).alias("day"), (-credits).alias("change")),
    )
    credit_deltas = (
        enrollment_rows(records, "term", "student")
        .filter((credits > 0) & (col("start_date") <= col("end_date")))
        .groupBy(*SEAT_KEYS, "start_date", "end_date")
        .agg(F.max(credits).alias("credits"))
        .select("student_id", inline(boundary_events))
        .groupBy("student_id", "day")
        .agg(F.sum("change").alias("change"))
    )
    student_window = Window.partitionBy("student_id")
    ordered_window = student_window.orderBy("day")
    return (
        repartition_if_large(credit_deltas, "student_id")
        .withColumns(
            {
                "load": F.sum("change").over(ordered_window),
                "days": datediff(lead("day").over(ordered_window), "day"),
            }
        )
        .withColumn("peak_credits", F.max("load").over(student_window))
        .filter(col("load") == col("peak_credits"))
        .groupBy("student_id", "peak_credits")
        .agg(F.min("day").alias("first_peak_date"), F.sum("days").alias("days_at_peak"))
    )
