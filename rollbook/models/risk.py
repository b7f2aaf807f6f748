"""Early-warning risk models using logistic regression on a student's academic history.

The trained model is saved to ``<output>/model.json``. An existing model is reused unchanged, so
later periods can be scored without retraining; use a new folder to retrain.
"""

from __future__ import annotations

import json
import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    row_number,
)

from rollbook.functions.grading import is_low_gpa
from rollbook.plans.semesters import (
    SEMESTER_KEYS,
    before,
    semester_window,
    year_window,
    gpa_over,
    cumulative_window,
    student_semesters,
    student_years,
)
from rollbook.policy import GRADUATION_CREDITS, PROBATION_GPA
from rollbook.sources.folders import Folder
from rollbook.sources.records import Source, open_records
from rollbook.sources.scratch import materialize, scratch_folder

_DEGREE_LEVELS = ("Undergraduate", "Graduate")
_MODEL_FILE = "model.json"
_MAX_ITERATIONS = 1000


class _LogisticModel(NamedTuple):
    intercept: float
    weights: list[float]


def probation_risk_model(
    spark: SparkSession,
    source: Source,
    *,
    train_through: int = 2022,
    output: str | None = None,
) -> DataFrame:
    """Predict at a semester's start which continuing students will finish it with a low GPA.

    ``risk`` is based on the student's prior grades and registered course load. Returns one row per
    student and graded semester after the training years, with the observed outcome in ``low_gpa``.
    """
    features = _probation_features()
    # A later semester with no date sorts first, and must not leak into the training history.
    is_training_row = (
        F.max("year").over(cumulative_window(semester_window())) <= train_through
    )
    examples = materialize(
        student_semesters(open_records(spark, source))
        .filter(col("graded_rows") > 0)
        .select(
            "student_id",
            *SEMESTER_KEYS,
            is_low_gpa("gpa").alias("low_gpa"),
            is_training_row.alias("is_known"),
            row_number().over(semester_window()).alias("semester_no"),
            array(*features).alias("signs"),
        )
        .filter(col("semester_no") > 1)
    )
    model = _load_or_train_model(examples.filter("is_known"), "low_gpa", output)
    scoring_df = examples.filter(col("year") > train_through)
    return _with_risk(scoring_df, model).select(
        "student_id", *SEMESTER_KEYS, "low_gpa", "risk"
    )


def dropout_risk_model(
    spark: SparkSession, source: Source, *, year: int = 2023, output: str | None = None
) -> DataFrame:
    """Predict which students in ``year`` will not enroll the next year, including graduates.

    ``risk`` is based on the student's level, course load, grades and degree progress through that
    year. ``departed`` is the observed outcome.
    """
    records = open_records(spark, source)
    level_flags = {
        name: bool_or(col("student_level").eqNullSafe(name)) for name in _DEGREE_LEVELS
    }
    yearly_stats = student_years(
        records, fall_rows=count_if(col("semester") == "Fall"), **level_flags
    )
    features = _dropout_features()
    departed = ~lead("year").over(year_window()).eqNullSafe(col("year") + 1)
    examples = materialize(
        yearly_stats.withColumns(
            {"departed": departed, "signs": array(*features)}
        ).select("student_id", "year", "departed", "signs")
    )
    model = _load_or_train_model(
        examples.filter(col("year") < year), "departed", output
    )
    scoring_df = examples.filter(col("year") == year)
    return _with_risk(scoring_df, model).select("student_id", "departed", "risk")


def _probation_features() -> list[Column]:
    prior_window = before(semester_window())
    prior_grade_count = F.sum("graded_rows").over(prior_window)
    margin = gpa_over(prior_window) - PROBATION_GPA
    previous_gpa = lag("gpa").over(semester_window())
    pass_rate = F.sum("passed_rows").over(prior_window) / prior_grade_count
    load = log("enrollment_rows")
    # The GPA margin is more predictive with more prior grades and more courses in the semester.
    confidence = prior_grade_count / (prior_grade_count + 2)
    return [
        margin,
        previous_gpa,
        pass_rate,
        load,
        confidence,
        margin * confidence,
        margin * confidence * load,
    ]


def _dropout_features() -> list[Column]:
    history_window = cumulative_window(year_window())
    load = log("enrollment_rows")
    fall_load = log1p("fall_rows")
    enrolled_in_fall = (col("fall_rows") > 0).cast("double")
    pass_rate = col("passed_rows") / col("enrollment_rows")
    gpa = coalesce(gpa_over(history_window), lit(PROBATION_GPA))
    tenure = log(count("*").over(history_window))
    progress = least(
        F.sum("new_credits").over(history_window) / GRADUATION_CREDITS, lit(1.0)
    )
    credits_complete = (progress == 1).cast("double")
    features = [
        load,
        fall_load,
        enrolled_in_fall,
        pass_rate,
        gpa,
        tenure,
        progress,
        credits_complete,
    ]
    # Degree and non-degree students leave for different reasons, so add per-level interactions.
    level_flags = [col(name).cast("double") for name in _DEGREE_LEVELS]
    return [
        *features,
        *level_flags,
        *(flag * feature for flag in level_flags for feature in features),
    ]


def _load_or_train_model(
    examples: DataFrame, label_col: str, output: str | None
) -> _LogisticModel:
    spark = examples.sparkSession
    folder = Folder(spark, output or scratch_folder(spark, "risk-model"))
    if not folder.has(_MODEL_FILE):
        folder.create_text(
            _MODEL_FILE, json.dumps(_train(examples, label_col)._asdict())
        )
    return _LogisticModel(**json.loads(folder.read_text(_MODEL_FILE)))


def _train(examples: DataFrame, label_col: str) -> _LogisticModel:
    """Fit to convergence or raise. Return an intercept-only model if either class is missing."""
    num_positives, num_examples = examples.agg(count_if(label_col), count("*")).first()
    if num_positives in (0, num_examples):
        return _LogisticModel(
            math.log((num_positives + 1) / (num_examples - num_positives + 1)), []
        )
    training_df = examples.select(
        array_to_vector(col("signs")).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=_MAX_ITERATIONS, tol=1e-7).fit(
        training_df
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"the risk model did not converge in {_MAX_ITERATIONS} iterations"
        )
    return _LogisticModel(model.intercept, model.coefficients.toArray().tolist())


def _with_risk(examples: DataFrame, model: _LogisticModel) -> DataFrame:
    terms = (col("signs")[index] * weight for index, weight in enumerate(model.weights))
    return examples.withColumn("risk", 1 / (1 + exp(-sum(terms, lit(model.intercept)))))
