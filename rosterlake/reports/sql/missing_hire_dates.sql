select count() - count(hire_date) as missing_hire_dates from dim_employee
