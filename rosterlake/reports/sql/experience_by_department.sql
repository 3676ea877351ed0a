select
    Department,
    round(100 * sum(TotalWorkingYears) / count(TotalWorkingYears)) / 100 as avg_total_working_years
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
