select
    MaritalStatus,
    round(100 * sum(MonthlyIncome) / count(MonthlyIncome)) / 100 as avg_monthly_income
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
