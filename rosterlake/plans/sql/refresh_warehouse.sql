with staged as (
    select *, (${plans/is_fit}) as fit, (${plans/estimated_hire_date}) as estimate
    from (select *, date '2025-08-31' as extract_date from staging_hr_employee)
),
employees as (
    select employee_id, gender, department, role, hire_date from dim_employee
    union all
    select EmployeeNumber, Gender, Department, JobRole, null
    from staged
    where fit and EmployeeNumber not in (select employee_id from dim_employee)
),
scores as (
    select employee_id as id, performance_score from performance_fact
    union all
    select EmployeeNumber, PerformanceRating from staged where fit
),
events as (
    select employee_id as id, event_type from retention_fact
    union all
    select EmployeeNumber, if(Attrition = 'Yes', 'exit', 'hire') from staged where fit
)
select
    employee_id,
    gender,
    department,
    role,
    coalesce(hire_date, (select estimate from staged where EmployeeNumber = employee_id))
        as hire_date,
    (select count() from scores where id = employee_id) as score_rows,
    (select coalesce(sum(performance_score), 0)::bigint from scores where id = employee_id)
        as score_sum,
    (select count() from events where id = employee_id and event_type = 'hire') as hire_events,
    (select count() from events where id = employee_id and event_type = 'exit') as exit_events
from employees
