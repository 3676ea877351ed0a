select Gender, JobRole, count() as employee_count
from staging_hr_employee
group by all
order by 1 nulls last, 3 desc, 2 nulls last
