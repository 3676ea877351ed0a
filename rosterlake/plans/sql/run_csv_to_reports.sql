select
    department,
    gender,
    count() as total_employees,
    count() filter (event_type = 'exit') as total_exits,
    round(10000 * total_exits / total_employees) / 100 as attrition_rate_percent
from (${plans/build_warehouse_from_csv})
group by 1, 2
