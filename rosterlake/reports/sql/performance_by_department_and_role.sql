select
    department,
    role,
    round(100 * sum(performance_score) / count(performance_score)) / 100 as avg_performance_score,
    count(distinct employee_id) as employee_count
from performance_fact
join dim_employee using (employee_id)
group by all
order by 3 desc nulls first, 4 desc, 1 nulls last, 2 nulls last
