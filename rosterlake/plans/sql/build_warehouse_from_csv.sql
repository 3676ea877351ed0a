select
    EmployeeNumber as employee_id,
    Gender as gender,
    Department as department,
    JobRole as role,
    (${plans/estimated_hire_date}) as hire_date,
    extract_date as date_key,
    dayofweek(extract_date)::int as day_of_week,
    PerformanceRating as performance_score,
    extract_date as event_date,
    if(Attrition = 'Yes', 'exit', 'hire') as event_type
from (select *, date '2025-08-31' as extract_date from (${plans/load_staging_csv}))
where (${plans/is_fit})
