"""Graduation and subject demand forecasts for planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    lead,
    lit,
    map_from_entries,
    posexplode,
    regr_slope,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from rollbook.functions.numbers import clamp
from rollbook.plans.dimensions import inner_join_dimensions
from rollbook.plans.semesters import (
    SEMESTER_KEYS,
    year_window,
    cumulative_window,
    student_years,
)
from rollbook.policy import GRADUATION_CREDITS
from rollbook.sources.records import Records, Source, open_records

_GRADUATED_STAGE = 4
_STAGES = range(_GRADUATED_STAGE + 1)
_MIN_SEATS = 0.001


def graduation_outlook(
    spark: SparkSession,
    source: Source,
    *,
    observed_through: int = 2022,
    horizon: int = 8,
) -> DataFrame:
    """Forecast the probability of reaching graduation credits within 1 to ``horizon`` study years.

    A stage is a quarter of the required credits. After each year of study a student transitions to
    a stage or leaves permanently; the observed transition rates form a Markov chain per program.
    The data should extend past ``observed_through`` so that returning students can be detected.
    """
    transitions = _count_yearly_transitions(
        open_records(spark, source), observed_through
    )

    def count_transitions(stage: int, condition: Column) -> Column:
        return F.sum(
            when((col("stage") == stage) & condition, col("count")).otherwise(0)
        )

    transition_matrices = transitions.groupBy("program_id").agg(
        array(*(count_transitions(stage, lit(True)) for stage in _STAGES)).alias(
            "totals"
        ),
        array(
            *(
                array(
                    *(
                        count_transitions(src, col("next_stage") == dst)
                        for dst in _STAGES
                    )
                )
                for src in _STAGES
            )
        ).alias("moves"),
    )

    def advance_one_year(probabilities: Column, _year: Column) -> Column:
        def compute_probability(stage: int) -> Column:
            weighted_sum = sum(
                col("moves")[stage][dst] * probabilities[dst] for dst in _STAGES
            )
            return weighted_sum / greatest(col("totals")[stage], lit(1))

        return array(
            *(compute_probability(stage) for stage in range(_GRADUATED_STAGE)), lit(1.0)
        )

    initial_probabilities = lit([float(stage == _GRADUATED_STAGE) for stage in _STAGES])
    probabilities = aggregate(
        sequence(lit(1), "years_ahead"), initial_probabilities, advance_one_year
    )
    return (
        transition_matrices.select(
            "*", posexplode("totals").alias("stage", "move_count")
        )
        .filter(col("move_count") > 0)
        .withColumn("years_ahead", explode(sequence(lit(1), lit(horizon))))
        .withColumn("probability", get(probabilities, "stage"))
        .select("program_id", "stage", "years_ahead", "move_count", "probability")
    )


def subject_demand_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast next year's seats per subject and semester by extrapolating the linear trend.

    Years in which the semester was held but the subject had no seats are filled with 0.
    """
    records = open_records(spark, source)
    offering_sizes = (
        records["enrollments"]
        .groupBy("offering_id")
        .agg(count_distinct("student_id").alias("seats"))
    )
    semester_years = collect_set("year").over(Window.partitionBy("semester"))
    time_series = (
        inner_join_dimensions(
            offering_sizes.filter(col("seats") > 0), records, "term", "subject"
        )
        .dropna(subset=SEMESTER_KEYS)
        .groupBy("subject_id", *SEMESTER_KEYS)
        .agg(F.sum("seats").alias("seats"))
        .withColumn("years", sort_array(semester_years))
        .groupBy("subject_id", "semester", "years")
        .agg(map_from_entries(collect_list(struct("year", "seats"))).alias("by_year"))
        .withColumn("year", explode("years"))
        .withColumn("seats", coalesce(try_element_at("by_year", "year"), lit(0)))
    )
    next_year = F.max("year") + 1
    slope = coalesce(regr_slope("seats", "year"), lit(0.0))
    forecast = avg("seats") + slope * (next_year - avg("year"))
    return time_series.groupBy("subject_id", "semester").agg(
        count("*").cast("int").alias("years_used"),
        next_year.alias("forecast_year"),
        when(forecast < _MIN_SEATS, 0.0).otherwise(forecast).alias("forecast_seats"),
    )


def _count_yearly_transitions(records: Records, observed_through: int) -> DataFrame:
    """Count transitions per program, ``stage`` and ``next_stage`` (null if the student left)."""
    cumulative_credits = F.sum("new_credits").over(cumulative_window(year_window()))
    stage = clamp(
        floor(cumulative_credits * _GRADUATED_STAGE / GRADUATION_CREDITS),
        0,
        _GRADUATED_STAGE,
    )
    return (
        student_years(records, "program")
        .withColumn("stage", stage)
        .withColumn("next_stage", lead("stage").over(year_window()))
        .filter((col("year") <= observed_through) & (col("stage") < _GRADUATED_STAGE))
        .groupBy("program_id", "stage", "next_stage")
        .count()
    )
