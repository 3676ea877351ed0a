with cohort_years as (
    select
        employee_id,
        coalesce(year(hire_date), 2025)::int as hire_year,
        unnest(range(greatest(2025 - hire_year, 0) + 1))::int as years_after
    from dim_employee
)
select
    hire_year,
    years_after,
    count() as total_hired,
    count() filter (not has_left) as retained,
    round(10000 * retained / total_hired) / 100 as retention_rate_percent
from (
    select *, exists (
        from retention_fact event
        where event.employee_id = cohort_years.employee_id
            and event_type = 'exit'
            and year(event_date) between hire_year and hire_year + years_after
    ) as has_left
    from cohort_years
)
group by 1, 2
