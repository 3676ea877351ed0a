select
    Department,
    count() as employee_count,
    round(10000 * count() filter (Attrition = 'Yes') / count()) / 100 as attrition_rate_percent,
    sum(StockOptionLevel)::bigint as total_stock_options,
    round(100 * sum(columns('^avg_')) / count(columns('^avg_'))) / 100
from (
    select
        *,
        WorkLifeBalance as avg_worklife_balance,
        DistanceFromHome as avg_distance_from_home,
        JobInvolvement as avg_job_involvement,
        TrainingTimesLastYear as avg_training_times,
        PercentSalaryHike as avg_salary_hike_percent,
        RelationshipSatisfaction as avg_relationship_satisfaction,
        YearsSinceLastPromotion as avg_years_since_promotion,
        TotalWorkingYears as avg_total_working_years,
        YearsInCurrentRole as avg_years_in_current_role,
        YearsWithCurrManager as avg_years_with_manager,
        DailyRate as avg_daily_rate,
        JobSatisfaction as avg_job_satisfaction,
        PerformanceRating as avg_performance_rating
    from staging_hr_employee
)
group by Department
