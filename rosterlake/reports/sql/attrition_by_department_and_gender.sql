select
    department,
    gender,
    count() as total_employees,
    count(event_type) as total_exits,
    round(10000 * total_exits / total_employees) / 100 as attrition_rate_percent
from dim_employee
left join (from retention_fact where event_type = 'exit') using (employee_id)
group by 1, 2
order by 1 nulls last, 2 nulls last
