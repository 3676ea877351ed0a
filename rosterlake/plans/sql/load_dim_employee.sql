from dim_employee
union all by name
select EmployeeNumber as employee_id, Gender as gender, Department as department, JobRole as role
from staging_hr_employee
where (${plans/is_fit}) and EmployeeNumber not in (select employee_id from dim_employee)
