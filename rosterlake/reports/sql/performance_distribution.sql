select performance_score, count() as employee_count
from performance_fact
group by all
order by 1 desc nulls first
