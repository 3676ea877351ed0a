select employee_id, role, performance_score, rank() over best_first as role_performance_rank
from performance_fact
join dim_employee using (employee_id)
where date_key = date '2025-08-31' and performance_score is not null
window best_first as (partition by role order by performance_score desc)
