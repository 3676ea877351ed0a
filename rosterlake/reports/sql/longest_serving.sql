select EmployeeNumber as employee_id, Department as department, JobRole as role, YearsAtCompany
from staging_hr_employee
order by 4 desc nulls first, 1
limit 10
