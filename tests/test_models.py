"""Tests for approximations and models against exact results, baselines and holdout years."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from rollbook import Records, analytics, curriculum, models
from tests.support.college import FALL_23, SPRING_24, values
from tests.support.comparison import run_sql
from tests.support.stops import get_file_mtimes

_ENTRIES_SQL = """
    SELECT
        student_id, offering_id, term_id, year, semester, quality_point, seq,
        grades.grade_id, courses.course_id, programs.program_id
    FROM enrollments
    JOIN students USING (student_id)
    JOIN offerings USING (offering_id)
    JOIN terms USING (term_id)
    LEFT JOIN grades ON grades.grade_id = enrollments.grade_id
    LEFT JOIN courses ON courses.course_id = offerings.course_id
    LEFT JOIN programs ON programs.program_id = students.program_id
    LEFT JOIN (
        SELECT
            year, semester,
            rank() OVER (ORDER BY min(start_date) NULLS FIRST, year, semester) AS seq
        FROM terms GROUP BY year, semester
    ) USING (year, semester)
"""


@pytest.fixture(scope="module")
def entries(medium_sample) -> pd.DataFrame:
    """Enrollment rows with a matching student and term; other ids are null where unmatched."""
    return run_sql(_ENTRIES_SQL, medium_sample).to_pandas()


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def compute_mse(errors: pd.Series) -> float:
    return (errors**2).mean()


def load_records_with_inverted_grades(spark, folder: str, from_year: int) -> Records:
    """Load the sample with the letter grade scale inverted from ``from_year`` onward."""
    records = Records.from_folder(spark, folder)
    offering_years_df = (
        records["offerings"]
        .join(records["terms"], "term_id")
        .select("offering_id", "year")
    )
    should_invert = (col("year") >= from_year) & col("grade_id").between(1, 8)
    return records.replacing(
        enrollments=records["enrollments"]
        .join(offering_years_df, "offering_id", "left")
        .withColumn(
            "grade_id",
            when(should_invert, 9 - col("grade_id")).otherwise(col("grade_id")),
        )
        .drop("year")
    )


def test_probation_risk_generalizes_to_holdout_semesters(spark, medium_sample, entries):
    key_cols = ["student_id", "year", "semester"]
    graded = entries.dropna(subset=["quality_point", "seq"])
    semesters = (
        graded.groupby(["seq", *key_cols])
        .quality_point.agg(["sum", "count"])
        .reset_index()
    )
    totals = semesters[["sum", "count"]]
    prior_totals = totals.groupby(semesters.student_id).cumsum() - totals
    semesters["low"] = semesters["sum"] / semesters["count"] < 2
    examples = semesters.assign(
        earlier_gpa=prior_totals["sum"] / prior_totals["count"]
    ).dropna()

    predictions = models.probation_risk_model(spark, medium_sample).toPandas()

    holdout = examples[examples.year > 2022].merge(
        predictions, on=key_cols, how="outer", validate="1:1"
    )
    base_rate = examples[examples.year <= 2022].low.mean()
    assert (holdout.low == holdout.low_gpa).all() and holdout.risk.between(0, 1).all()
    baseline_auc = compute_roc_auc(holdout.low, -holdout.earlier_gpa)
    assert compute_roc_auc(holdout.low, holdout.risk) >= baseline_auc - 0.02
    assert compute_mse(holdout.low - holdout.risk) < compute_mse(
        holdout.low - base_rate
    )


def test_dropout_risk_outperforms_course_load_baseline(spark, medium_sample, entries):
    yearly_load = (
        entries.dropna(subset="grade_id").groupby(["student_id", "year"]).size()
    )
    examples = yearly_load.reset_index(name="load")
    examples["left"] = [
        (student, year + 1) not in yearly_load for student, year in yearly_load.index
    ]

    predictions = models.dropout_risk_model(spark, medium_sample).toPandas()

    holdout = examples[examples.year == 2023].merge(
        predictions, how="outer", validate="1:1"
    )
    base_rate = examples[examples.year < 2023].left.mean()
    assert (holdout.left == holdout.departed).all() and holdout.risk.between(0, 1).all()
    assert compute_roc_auc(holdout.left, holdout.risk) > compute_roc_auc(
        holdout.left, -holdout.load
    )
    assert compute_mse(holdout.left - holdout.risk) < compute_mse(
        holdout.left - base_rate
    )


def test_saved_model_scores_without_retraining(spark, small_sample, output):
    initial_rows = values(
        models.probation_risk_model(spark, small_sample, output=output)
    )
    model_mtimes = get_file_mtimes(output)

    rescored_df = models.probation_risk_model(
        spark, small_sample, output=output, train_through=2023
    )

    assert values(rescored_df) == [row for row in initial_rows if row[1] == 2024] != []
    assert get_file_mtimes(output) == model_mtimes


@pytest.mark.parametrize(
    ("job", "from_year", "rows", "columns"),
    [
        (
            models.probation_risk_model,
            2023,
            "year = 2023 AND semester = 'Spring'",
            ["risk"],
        ),
        (models.dropout_risk_model, 2024, "true", ["risk"]),
        (models.grade_prediction, 2024, "true", ["course_id", "predicted_points"]),
    ],
)
def test_future_grades_do_not_leak_into_predictions(
    spark, small_sample, job, from_year, rows, columns
):
    original, perturbed = (
        np.array(values(job(spark, source).where(rows), "student_id", *columns))
        for source in (
            small_sample,
            load_records_with_inverted_grades(spark, small_sample, from_year),
        )
    )

    assert len(original) > 0
    assert perturbed == pytest.approx(original, abs=1e-6)


def test_grade_prediction_outperforms_mean_baseline(spark, medium_sample, entries):
    graded = entries.dropna(subset=["quality_point", "course_id"])
    key_cols = ["student_id", "course_id"]
    actual = graded[graded.year == 2024].groupby(key_cols).quality_point.mean()

    predictions = (
        models.grade_prediction(spark, medium_sample).toPandas().sort_values(key_cols)
    )

    assert predictions.actual_points.tolist() == actual.tolist()
    assert predictions.predicted_points.between(0, 4).all()
    model_mse = compute_mse(predictions.actual_points - predictions.predicted_points)
    baseline_mse = compute_mse(actual - graded[graded.year < 2024].quality_point.mean())
    assert (model_mse / baseline_mse) ** 0.5 <= 0.92


def test_recommendations_outperform_popularity_baseline(spark, medium_sample, entries):
    enrollments = entries.dropna(subset="course_id")
    history = (
        enrollments[enrollments.year < 2024].groupby("student_id").course_id.agg(set)
    )
    holdout_pairs = set(
        enrollments[enrollments.year == 2024][["student_id", "course_id"]].itertuples(
            index=False
        )
    )
    offered_courses_sql = """
        SELECT DISTINCT course_id
        FROM offerings JOIN terms USING (term_id) JOIN courses USING (course_id) WHERE year = 2024
    """
    offered_courses = set(
        run_sql(offered_courses_sql, medium_sample)["course_id"].to_pylist()
    )
    student_counts = Counter(course for courses in history for course in courses)
    popular_courses = sorted(
        offered_courses, key=lambda course: (-student_counts[course], course)
    )
    students = sorted(set(enrollments[enrollments.year == 2023].student_id))
    baseline_pairs = {
        (student, course)
        for student in students
        for course in islice(
            (c for c in popular_courses if c not in history[student]), 5
        )
    }

    recommendations = values(models.course_recommendations(spark, medium_sample))

    recommended_pairs = {(student, course) for student, _, course in recommendations}
    assert [row[:2] for row in recommendations] == [
        (s, rank) for s in students for rank in range(1, 6)
    ]
    assert len(recommended_pairs) == len(recommendations)
    assert all(
        course in offered_courses and course not in history[s]
        for s, course in recommended_pairs
    )
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


def test_all_eligible_courses_are_recommended_when_few_remain(spark, college):
    courses = [college.course() for _ in range(12)]
    for course in courses:
        college.offering(SPRING_24, course)
    college.student(1, program_id=None)
    for student, taken_courses in {1: courses[:10], 2: courses}.items():
        for course in taken_courses:
            college.enroll(student, college.offering(FALL_23, course))

    recommendations_df = models.course_recommendations(spark, college.save())

    assert values(recommendations_df) == [(1, 1, courses[10]), (1, 2, courses[11])]


def test_segments_are_compact_clusters_ordered_by_gpa(spark, medium_sample):
    profiles_sql = """
        SELECT
            student_id, count(*) AS graded_rows, avg(quality_point) AS gpa,
            stddev_pop(quality_point) AS grade_spread,
            avg(if(quality_point < 2, 1, 0)) AS fail_share
        FROM enrollments JOIN students USING (student_id) JOIN grades USING (grade_id)
        WHERE quality_point IS NOT NULL GROUP BY student_id ORDER BY student_id
    """
    students = (
        models.student_segments(spark, medium_sample).orderBy("student_id").toPandas()
    )

    segment = students.pop("segment")
    pd.testing.assert_frame_equal(
        students, run_sql(profiles_sql, medium_sample).to_pandas()
    )
    features = students[["gpa", "grade_spread", "fail_share"]].assign(
        n=np.log(students.graded_rows)
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        centroids.index.tolist() == [1, 2, 3, 4, 5]
        and centroids.gpa.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) + 1 == segment).mean() >= 0.95
    assert (
        distances[students.index, segment - 1].sum()
        <= 0.45 * (scaled_features**2).sum().sum()
    )


def test_adjusted_grades_match_alternating_least_squares(spark, small_sample):
    grades_sql = """
        SELECT student_id, course_id, quality_point AS points
        FROM enrollments JOIN students USING (student_id) JOIN grades USING (grade_id)
        JOIN offerings USING (offering_id) JOIN courses USING (course_id)
        WHERE quality_point IS NOT NULL
    """
    grades = run_sql(grades_sql, small_sample).to_pandas()
    student_idx, course_idx = (
        pd.factorize(grades[key], sort=True)[0] for key in ("student_id", "course_id")
    )
    centered = grades.points - grades.points.mean()
    course_bias = np.zeros(course_idx.max() + 1)
    for _ in range(500):
        student_bias = np.bincount(student_idx, centered - course_bias[course_idx]) / (
            np.bincount(student_idx) + 5
        )
        course_bias = np.bincount(course_idx, centered - student_bias[student_idx]) / (
            np.bincount(course_idx) + 5
        )

    fitted = (
        analytics.adjusted_course_grades(spark, small_sample)
        .orderBy("course_id")
        .toPandas()
    )

    assert fitted.graded_rows.tolist() == np.bincount(course_idx).tolist()
    assert (
        fitted.raw_mean.tolist() == grades.groupby("course_id").points.mean().tolist()
    )
    assert fitted.adjusted_mean.tolist() == pytest.approx(
        grades.points.mean() + course_bias, abs=1e-6
    )


def test_approx_subject_reach_is_close_to_exact_distinct_counts(spark, medium_sample):
    enrollments_sql = """
        SELECT subject_id, year, student_id
        FROM enrollments JOIN offerings USING (offering_id) JOIN terms USING (term_id)
        JOIN courses USING (course_id) JOIN subjects USING (subject_id)
    """
    enrollments = run_sql(enrollments_sql, medium_sample).to_pandas().dropna()

    reach = values(analytics.approx_subject_reach(spark, medium_sample))

    group_sizes = enrollments.groupby(["subject_id", "year"]).size()
    assert [row[:3] for row in reach] == [
        (*key, size) for key, size in group_sizes.items()
    ]
    for subject, year, _, yearly, cumulative in reach:
        subject_rows = enrollments[enrollments.subject_id == subject]
        for estimate, year_mask in (
            (yearly, subject_rows.year == year),
            (cumulative, subject_rows.year <= year),
        ):
            assert estimate == pytest.approx(
                subject_rows[year_mask].student_id.nunique(), rel=0.05, abs=3
            )


def test_approx_gpa_percentiles_are_observed_values_within_rank_tolerance(
    spark, medium_sample, entries
):
    key_cols = ["program_id", "year", "semester"]
    gpas = entries.groupby([*key_cols, "student_id"]).quality_point.mean().dropna()
    gpas_by_group = {
        group: np.sort(group_gpas) for group, group_gpas in gpas.groupby(key_cols)
    }

    percentile_rows = values(analytics.approx_gpa_percentiles(spark, medium_sample))

    assert [row[:4] for row in percentile_rows] == [
        (*group, len(gpas)) for group, gpas in gpas_by_group.items()
    ]
    for row in percentile_rows:
        sorted_gpas = gpas_by_group[row[:3]]
        estimates = list(row[4:])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.1, 0.25, 0.5, 0.75, 0.9), estimates):
            ranks = np.flatnonzero(sorted_gpas == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_gpas)).min()
                <= 0.01 * len(sorted_gpas) + 1
            )


def test_each_exam_gets_earliest_conflict_free_slot(spark, medium_sample, entries):
    conflicts = defaultdict(set)
    for schedule in entries.groupby(["student_id", "term_id"]).offering_id.agg(set):
        for offering in schedule:
            conflicts[offering] |= schedule - {offering}
    offerings_sql = "SELECT offering_id, term_id FROM offerings JOIN terms USING (term_id) ORDER BY 1"

    timetable = values(curriculum.exam_slots(spark, medium_sample))

    expected = [
        tuple(row.values()) for row in run_sql(offerings_sql, medium_sample).to_pylist()
    ]
    assert [row[:2] for row in timetable] == expected
    slots = {offering: slot for offering, *_, slot in timetable}
    for offering, _, conflict_count, slot in timetable:
        occupied_slots = {slots[other] for other in conflicts[offering]}
        assert conflict_count == len(conflicts[offering])
        assert slot not in occupied_slots and occupied_slots >= set(range(1, slot))
