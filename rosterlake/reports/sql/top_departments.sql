select
    department,
    round(100 * sum(performance_score) / count(performance_score)) / 100 as avg_performance_score
from performance_fact
join dim_employee using (employee_id)
group by all
order by 2 desc nulls first, 1 nulls last
limit 5
