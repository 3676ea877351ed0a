select dim_employee.* replace (coalesce(hire_date, (${plans/estimated_hire_date})) as hire_date)
from dim_employee
left join (select *, date '2025-08-31' as extract_date from staging_hr_employee)
    on EmployeeNumber = employee_id
