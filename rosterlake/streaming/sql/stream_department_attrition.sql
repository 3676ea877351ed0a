select
    Department,
    count() as total_employees,
    count() filter (Attrition = 'Yes') as attrition_count,
    round(10000 * attrition_count / total_employees) / 100 as attrition_rate_percent
from (
    select distinct on (EmployeeNumber) Department, Attrition
    from extract_history
    where EmployeeNumber is not null
    order by extract_date desc, record_id desc
)
group by 1
