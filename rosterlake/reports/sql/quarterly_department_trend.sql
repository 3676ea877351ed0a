with facts as (
    from (
        select employee_id, date_key, performance_score from performance_fact
        union all by name
        select employee_id, event_date as date_key, event_type from retention_fact
    )
    join dim_employee using (employee_id)
    join dim_time using (date_key)
),
first_exits as (
    select employee_id, min(date_key) as first_exit from facts where event_type = 'exit' group by 1
)
select
    year,
    quarter,
    department,
    round(100 * sum(performance_score) / count(performance_score)) / 100 as avg_performance_score,
    count(distinct employee_id) filter (event_type is not null) as employees_on_record,
    count(distinct employee_id) filter (date_key = first_exit) as new_leavers,
    round(10000 * new_leavers / nullif(employees_on_record, 0)) / 100 as attrition_rate_percent
from facts
left join first_exits using (employee_id)
group by 1, 2, 3
