"""Registry of available reports, keyed by published name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rosterlake.models import (
    attrition_forecast,
    engagement_profiles,
    pay_equity,
    risk_weights,
)
from rosterlake.reports import (
    attrition,
    compensation,
    composition,
    departments,
    engagement,
    performance,
    quality,
)
from rosterlake.sources.warehouse import Source

Report = Callable[[SparkSession, Source], DataFrame]


def get_standard_reports(as_of: date) -> dict[str, Report]:
    """Return the 50 standard reports, with `as_of` bound for those that take a date."""
    return {
        "q01_rolling_12m_attrition": attrition.rolling_year_attrition,
        "q02_performance_rank_in_role": partial(
            performance.performance_rank_in_role, as_of=as_of
        ),
        "q03_cohort_retention": partial(attrition.cohort_retention, as_of=as_of),
        "q04_attrition_risk_score": partial(
            attrition.attrition_risk_scores, as_of=as_of
        ),
        "q05_performance_trend": partial(performance.performance_trend, as_of=as_of),
        "q06_performance_by_dept_role": performance.performance_by_department_and_role,
        "q07_attrition_by_dept_gender": attrition.attrition_by_department_and_gender,
        "q08_top_departments": performance.top_departments,
        "q09_longest_tenure": composition.longest_serving,
        "q10_monthly_new_hires": partial(composition.monthly_new_hires, as_of=as_of),
        "q11_performance_by_tenure": performance.performance_by_tenure,
        "q12_attrition_by_overtime": attrition.attrition_by_overtime,
        "q13_income_by_dept_role": compensation.top_paid_department_roles,
        "q14_performance_distribution": performance.performance_distribution,
        "q15_attrition_by_marital_status": attrition.attrition_by_marital_status,
        "q16_worklife_by_dept": departments.worklife_balance_by_department,
        "q17_count_by_education_field": composition.headcount_by_education_field,
        "q18_distance_by_dept": departments.commute_by_department,
        "q19_job_satisfaction_distribution": engagement.job_satisfaction_distribution,
        "q20_income_by_marital_status": compensation.income_by_marital_status,
        "q21_count_by_dept_level": composition.headcount_by_department_and_level,
        "q22_involvement_by_dept": departments.involvement_by_department,
        "q23_attrition_by_education_field": attrition.attrition_by_education_field,
        "q24_hourly_rate_by_role": compensation.top_hourly_rate_roles,
        "q25_stock_options_by_dept": departments.stock_options_by_department,
        "q26_training_by_dept": departments.training_by_department,
        "q27_salary_hike_by_dept": departments.salary_hike_by_department,
        "q28_count_by_travel": composition.headcount_by_travel,
        "q29_relationship_by_dept": departments.relationship_satisfaction_by_department,
        "q30_environment_distribution": engagement.environment_satisfaction_distribution,
        "q31_distance_by_overtime": engagement.commute_by_overtime,
        "q32_promotion_gap_by_dept": departments.promotion_gap_by_department,
        "q33_count_by_marital_attrition": attrition.headcount_by_marital_status_and_attrition,
        "q34_experience_by_dept": departments.experience_by_department,
        "q35_role_tenure_by_dept": departments.role_tenure_by_department,
        "q36_count_by_stock_level": compensation.stock_level_distribution,
        "q37_manager_tenure_by_dept": departments.manager_tenure_by_department,
        "q38_training_by_attrition": engagement.training_by_attrition,
        "q39_count_by_gender_role": composition.headcount_by_gender_and_role,
        "q40_daily_rate_by_dept": departments.daily_rate_by_department,
        "q41_hourly_rate_by_marital_status": compensation.hourly_rate_by_marital_status,
        "q42_count_by_education_attrition": attrition.headcount_by_education_and_attrition,
        "q43_job_satisfaction_by_dept": departments.job_satisfaction_by_department,
        "q44_count_by_stock_attrition": attrition.headcount_by_stock_level_and_attrition,
        "q45_salary_hike_by_education_field": compensation.salary_hike_by_education_field,
        "q46_count_by_travel_attrition": attrition.headcount_by_travel_and_attrition,
        "q47_rating_by_dept": departments.rating_by_department,
        "q48_attrition_by_role_tenure": attrition.attrition_by_role_tenure,
        "q49_distance_attrition_corr": attrition.commute_attrition_correlation,
        "q50_rolling_3m_avg_exits": attrition.smoothed_monthly_exits,
    }


def get_optional_reports(as_of: date) -> dict[str, Report]:
    """Return the additional analyses and model reports, published only when requested by name."""
    return {
        "department_scorecard": departments.department_scorecard,
        "quarterly_department_trend": departments.quarterly_department_trend,
        "rated_employee_estimates": departments.rated_employee_estimates,
        "attrition_by_all_segments": attrition.attrition_by_all_segments,
        "attribute_attrition_correlations": attrition.attribute_attrition_correlations,
        "retention_watchlist": partial(attrition.retention_watchlist, as_of=as_of),
        "cohort_retention_curve": partial(
            attrition.cohort_retention_curve, as_of=as_of
        ),
        "headcount_bridge": composition.headcount_bridge,
        "pay_bands": compensation.pay_bands,
        "rule_violations": quality.rule_violations,
        "unfit_staging_values": quality.unfit_staging_values,
        "dimension_drift": quality.dimension_drift,
        "fit_risk_weights": risk_weights.fit_risk_weights,
        "adjusted_pay_equity": pay_equity.adjusted_pay_equity,
        "predict_attrition": attrition_forecast.predict_attrition,
        "attrition_model_quality": attrition_forecast.attrition_model_quality,
        "engagement_segments": engagement_profiles.engagement_segments,
    }
