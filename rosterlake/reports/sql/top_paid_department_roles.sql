select
    Department as department,
    JobRole,
    round(100 * sum(MonthlyIncome) / count(MonthlyIncome)) / 100 as avg_monthly_income
from staging_hr_employee
group by all
order by 3 desc nulls first, 1 nulls last, 2 nulls last
limit 15
