select make_date(hire_year, 8, 1) as month, count() as new_hires
from (select 2025 - YearsAtCompany::bigint as hire_year from staging_hr_employee)
where hire_year between 1 and 9999
group by hire_year
order by 1
