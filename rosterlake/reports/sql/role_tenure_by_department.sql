select
    Department,
    round(100 * sum(YearsInCurrentRole) / count(YearsInCurrentRole)) / 100
        as avg_years_in_current_role
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
