from (
    select 'q01_rolling_12m_attrition', count()
    from (${reports/rolling_year_attrition})
    union all select 'q02_performance_rank_in_role', count()
    from (${reports/performance_rank_in_role})
    union all select 'q03_cohort_retention', count()
    from (${reports/cohort_retention})
    union all select 'q04_attrition_risk_score', count()
    from (${reports/attrition_risk_scores})
    union all select 'q05_performance_trend', count()
    from (${reports/performance_trend})
    union all select 'q06_performance_by_dept_role', count()
    from (${reports/performance_by_department_and_role})
    union all select 'q07_attrition_by_dept_gender', count()
    from (${reports/attrition_by_department_and_gender})
    union all select 'q08_top_departments', count()
    from (${reports/top_departments})
    union all select 'q09_longest_tenure', count()
    from (${reports/longest_serving})
    union all select 'q10_monthly_new_hires', count()
    from (${reports/monthly_new_hires})
    union all select 'q11_performance_by_tenure', count()
    from (${reports/performance_by_tenure})
    union all select 'q12_attrition_by_overtime', count()
    from (${reports/attrition_by_overtime})
    union all select 'q13_income_by_dept_role', count()
    from (${reports/top_paid_department_roles})
    union all select 'q14_performance_distribution', count()
    from (${reports/performance_distribution})
    union all select 'q15_attrition_by_marital_status', count()
    from (${reports/attrition_by_marital_status})
    union all select 'q16_worklife_by_dept', count()
    from (${reports/worklife_balance_by_department})
    union all select 'q17_count_by_education_field', count()
    from (${reports/headcount_by_education_field})
    union all select 'q18_distance_by_dept', count()
    from (${reports/commute_by_department})
    union all select 'q19_job_satisfaction_distribution', count()
    from (${reports/job_satisfaction_distribution})
    union all select 'q20_income_by_marital_status', count()
    from (${reports/income_by_marital_status})
    union all select 'q21_count_by_dept_level', count()
    from (${reports/headcount_by_department_and_level})
    union all select 'q22_involvement_by_dept', count()
    from (${reports/involvement_by_department})
    union all select 'q23_attrition_by_education_field', count()
    from (${reports/attrition_by_education_field})
    union all select 'q24_hourly_rate_by_role', count()
    from (${reports/top_hourly_rate_roles})
    union all select 'q25_stock_options_by_dept', count()
    from (${reports/stock_options_by_department})
    union all select 'q26_training_by_dept', count()
    from (${reports/training_by_department})
    union all select 'q27_salary_hike_by_dept', count()
    from (${reports/salary_hike_by_department})
    union all select 'q28_count_by_travel', count()
    from (${reports/headcount_by_travel})
    union all select 'q29_relationship_by_dept', count()
    from (${reports/relationship_satisfaction_by_department})
    union all select 'q30_environment_distribution', count()
    from (${reports/environment_satisfaction_distribution})
    union all select 'q31_distance_by_overtime', count()
    from (${reports/commute_by_overtime})
    union all select 'q32_promotion_gap_by_dept', count()
    from (${reports/promotion_gap_by_department})
    union all select 'q33_count_by_marital_attrition', count()
    from (${reports/headcount_by_marital_status_and_attrition})
    union all select 'q34_experience_by_dept', count()
    from (${reports/experience_by_department})
    union all select 'q35_role_tenure_by_dept', count()
    from (${reports/role_tenure_by_department})
    union all select 'q36_count_by_stock_level', count()
    from (${reports/stock_level_distribution})
    union all select 'q37_manager_tenure_by_dept', count()
    from (${reports/manager_tenure_by_department})
    union all select 'q38_training_by_attrition', count()
    from (${reports/training_by_attrition})
    union all select 'q39_count_by_gender_role', count()
    from (${reports/headcount_by_gender_and_role})
    union all select 'q40_daily_rate_by_dept', count()
    from (${reports/daily_rate_by_department})
    union all select 'q41_hourly_rate_by_marital_status', count()
    from (${reports/hourly_rate_by_marital_status})
    union all select 'q42_count_by_education_attrition', count()
    from (${reports/headcount_by_education_and_attrition})
    union all select 'q43_job_satisfaction_by_dept', count()
    from (${reports/job_satisfaction_by_department})
    union all select 'q44_count_by_stock_attrition', count()
    from (${reports/headcount_by_stock_level_and_attrition})
    union all select 'q45_salary_hike_by_education_field', count()
    from (${reports/salary_hike_by_education_field})
    union all select 'q46_count_by_travel_attrition', count()
    from (${reports/headcount_by_travel_and_attrition})
    union all select 'q47_rating_by_dept', count()
    from (${reports/rating_by_department})
    union all select 'q48_attrition_by_role_tenure', count()
    from (${reports/attrition_by_role_tenure})
    union all select 'q49_distance_attrition_corr', count()
    from (${reports/commute_attrition_correlation})
    union all select 'q50_rolling_3m_avg_exits', count()
    from (${reports/smoothed_monthly_exits})
) counts(report, row_count)
