with daily as (
    select employee_id, date_key, arg_max(performance_score, perf_id) as performance_score
    from performance_fact
    where performance_score is not null and date_key between date '2025-02-28' and date '2025-08-31'
    group by all
),
today as (
    select *, lag(performance_score) over (partition by employee_id order by date_key) as earlier
    from daily
    qualify date_key = date '2025-08-31'
)
select
    employee_id,
    stored.department,
    role,
    performance_score,
    rank() over (partition by role order by performance_score desc) as role_performance_rank,
    try(performance_score - earlier) as score_change,
    50 * (performance_score < 3)::int + 30 * (YearsAtCompany < 2 is true)::int as churn_risk_score
from today
join dim_employee stored using (employee_id)
join staging_hr_employee on EmployeeNumber = employee_id
where Attrition is distinct from 'Yes'
qualify churn_risk_score > 0 or score_change < 0
