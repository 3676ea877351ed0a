select EnvironmentSatisfaction, count() as employee_count
from staging_hr_employee
group by all
order by 1 desc nulls first
