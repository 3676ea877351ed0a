select
    Department,
    round(100 * sum(YearsWithCurrManager) / count(YearsWithCurrManager)) / 100
        as avg_years_with_manager
from staging_hr_employee
group by all
order by 2 desc nulls first, 1 nulls last
