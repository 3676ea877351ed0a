select
    Department as department,
    round(100 * sum(WorkLifeBalance) / count(WorkLifeBalance)) / 100 as avg_worklife_balance
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
