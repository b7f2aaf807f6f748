"""Prediction, forecasting and segmentation models for academic advising and planning."""

from rollbook.models.advice import course_recommendations, grade_prediction
from rollbook.models.forecasts import graduation_outlook, subject_demand_forecast
from rollbook.models.risk import dropout_risk_model, probation_risk_model
from rollbook.models.segments import student_segments

__all__ = [
    "probation_risk_model",
    "dropout_risk_model",
    "grade_prediction",
    "course_recommendations",
    "student_segments",
    "graduation_outlook",
    "subject_demand_forecast",
]
