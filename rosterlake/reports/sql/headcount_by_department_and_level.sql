select Department, JobLevel, count() as employee_count
from staging_hr_employee
group by all
order by 1 nulls last, 2 nulls last
