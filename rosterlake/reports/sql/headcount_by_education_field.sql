select EducationField, count() as employee_count
from staging_hr_employee
group by all
order by 2 desc, 1 nulls last
