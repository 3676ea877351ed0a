select
    Department,
    round(100 * sum(PercentSalaryHike) / count(PercentSalaryHike)) / 100 as avg_salary_hike_percent
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
